-- Columns of labelled development rows missing at most 75% of the time.
WITH l AS (SELECT * FROM dev_accounts WHERE target IS NOT NULL), p AS (
SELECT 'obs_id' AS column_name, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE account_id IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'household_key' AS column_name, CAST(count(*) FILTER (WHERE household_key IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE household_key IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'snapshot_date' AS column_name, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'load_ts' AS column_name, CAST(count(*) FILTER (WHERE load_ts IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE load_ts IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'market' AS column_name, CAST(count(*) FILTER (WHERE market IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE market IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'plan_tier' AS column_name, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'contract_type' AS column_name, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE channel IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'region_zone' AS column_name, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'credit_band' AS column_name, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'tenure_months' AS column_name, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'monthly_charge' AS column_name, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'total_charges' AS column_name, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'num_services' AS column_name, CAST(count(*) FILTER (WHERE num_services IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE num_services IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'support_calls_90d' AS column_name, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'late_payments_12m' AS column_name, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'autopay_flag' AS column_name, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'email_opt_in' AS column_name, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'device_count' AS column_name, CAST(count(*) FILTER (WHERE device_count IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE device_count IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'avg_data_gb' AS column_name, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'promo_amt' AS column_name, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'outage_hours_90d' AS column_name, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'speed_tier_mbps' AS column_name, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'balance_due' AS column_name, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'recent_products' AS column_name, CAST(count(*) FILTER (WHERE recent_products IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE recent_products IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l
UNION ALL SELECT 'remarks' AS column_name, CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE remarks IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM l)
SELECT column_name, missing_fraction FROM p WHERE missing_fraction <= 0.75
