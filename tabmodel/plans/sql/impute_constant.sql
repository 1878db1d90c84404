-- Numeric features as double with null and NaN set to 0.
SELECT obs_id, coalesce(CAST(tenure_months AS DOUBLE), 0.0::DOUBLE) AS tenure_months, CASE WHEN monthly_charge IS NULL OR isnan(monthly_charge) THEN 0.0::DOUBLE ELSE CAST(monthly_charge AS DOUBLE) END AS monthly_charge, CASE WHEN total_charges IS NULL OR isnan(total_charges) THEN 0.0::DOUBLE ELSE CAST(total_charges AS DOUBLE) END AS total_charges, coalesce(CAST(num_services AS DOUBLE), 0.0::DOUBLE) AS num_services, coalesce(CAST(support_calls_90d AS DOUBLE), 0.0::DOUBLE) AS support_calls_90d, coalesce(CAST(late_payments_12m AS DOUBLE), 0.0::DOUBLE) AS late_payments_12m, CASE WHEN autopay_flag THEN 1.0::DOUBLE WHEN NOT autopay_flag THEN 0.0::DOUBLE ELSE 0.0::DOUBLE END AS autopay_flag, coalesce(CAST(email_opt_in AS DOUBLE), 0.0::DOUBLE) AS email_opt_in, coalesce(CAST(device_count AS DOUBLE), 0.0::DOUBLE) AS device_count, CASE WHEN promo_amt IS NULL OR isnan(promo_amt) THEN 0.0::DOUBLE ELSE CAST(promo_amt AS DOUBLE) END AS promo_amt, CASE WHEN outage_hours_90d IS NULL OR isnan(outage_hours_90d) THEN 0.0::DOUBLE ELSE CAST(outage_hours_90d AS DOUBLE) END AS outage_hours_90d, coalesce(CAST(speed_tier_mbps AS DOUBLE), 0.0::DOUBLE) AS speed_tier_mbps, coalesce(CAST(balance_due AS DOUBLE), 0.0::DOUBLE) AS balance_due FROM dev_accounts
