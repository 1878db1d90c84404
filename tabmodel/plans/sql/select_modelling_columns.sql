-- Kept feature columns with role and missing fraction over train rows.
WITH train AS (SELECT * FROM dev_accounts WHERE target IS NOT NULL AND CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000), p AS (
SELECT 'market' AS column_name, CAST(count(*) FILTER (WHERE market IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE market IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'plan_tier' AS column_name, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'contract_type' AS column_name, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE channel IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'region_zone' AS column_name, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'credit_band' AS column_name, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'tenure_months' AS column_name, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'monthly_charge' AS column_name, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'total_charges' AS column_name, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'num_services' AS column_name, CAST(count(*) FILTER (WHERE num_services IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE num_services IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'support_calls_90d' AS column_name, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'late_payments_12m' AS column_name, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'autopay_flag' AS column_name, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'email_opt_in' AS column_name, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'device_count' AS column_name, CAST(count(*) FILTER (WHERE device_count IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE device_count IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'avg_data_gb' AS column_name, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'promo_amt' AS column_name, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'outage_hours_90d' AS column_name, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'speed_tier_mbps' AS column_name, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'balance_due' AS column_name, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train
UNION ALL SELECT 'remarks' AS column_name, CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE remarks IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM train),
k AS (SELECT * FROM p WHERE missing_fraction <= 0.75)
SELECT column_name, CASE WHEN column_name IN ('market', 'plan_tier', 'contract_type', 'channel', 'region_zone', 'credit_band', 'household_key', 'remarks') THEN 'categorical' ELSE 'numeric' END AS role, missing_fraction, CAST(row_number() OVER (ORDER BY CASE column_name WHEN 'obs_id' THEN 0 WHEN 'account_id' THEN 1 WHEN 'household_key' THEN 2 WHEN 'snapshot_date' THEN 3 WHEN 'load_ts' THEN 4 WHEN 'market' THEN 5 WHEN 'plan_tier' THEN 6 WHEN 'contract_type' THEN 7 WHEN 'channel' THEN 8 WHEN 'region_zone' THEN 9 WHEN 'credit_band' THEN 10 WHEN 'tenure_months' THEN 11 WHEN 'monthly_charge' THEN 12 WHEN 'total_charges' THEN 13 WHEN 'num_services' THEN 14 WHEN 'support_calls_90d' THEN 15 WHEN 'late_payments_12m' THEN 16 WHEN 'autopay_flag' THEN 17 WHEN 'email_opt_in' THEN 18 WHEN 'device_count' THEN 19 WHEN 'avg_data_gb' THEN 20 WHEN 'promo_amt' THEN 21 WHEN 'outage_hours_90d' THEN 22 WHEN 'speed_tier_mbps' THEN 23 WHEN 'balance_due' THEN 24 WHEN 'recent_products' THEN 25 WHEN 'remarks' THEN 26 WHEN 'target' THEN 27 END) AS INTEGER) AS position FROM k
