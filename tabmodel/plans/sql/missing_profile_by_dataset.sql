-- Missing counts and shares per source table.
SELECT 'dev' AS source, 'obs_id' AS column_name, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE account_id IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'household_key' AS column_name, CAST(count(*) FILTER (WHERE household_key IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE household_key IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'snapshot_date' AS column_name, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'load_ts' AS column_name, CAST(count(*) FILTER (WHERE load_ts IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE load_ts IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'market' AS column_name, CAST(count(*) FILTER (WHERE market IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE market IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'plan_tier' AS column_name, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'contract_type' AS column_name, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE channel IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'region_zone' AS column_name, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'credit_band' AS column_name, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'tenure_months' AS column_name, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'monthly_charge' AS column_name, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'total_charges' AS column_name, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'num_services' AS column_name, CAST(count(*) FILTER (WHERE num_services IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE num_services IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'support_calls_90d' AS column_name, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'late_payments_12m' AS column_name, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'autopay_flag' AS column_name, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'email_opt_in' AS column_name, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'device_count' AS column_name, CAST(count(*) FILTER (WHERE device_count IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE device_count IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'avg_data_gb' AS column_name, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'promo_amt' AS column_name, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'outage_hours_90d' AS column_name, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'speed_tier_mbps' AS column_name, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'balance_due' AS column_name, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'recent_products' AS column_name, CAST(count(*) FILTER (WHERE recent_products IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE recent_products IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'remarks' AS column_name, CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE remarks IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'dev' AS source, 'target' AS column_name, CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE target IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM dev_accounts
UNION ALL SELECT 'oot1' AS source, 'obs_id' AS column_name, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE account_id IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'household_key' AS column_name, CAST(count(*) FILTER (WHERE household_key IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE household_key IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'snapshot_date' AS column_name, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'load_ts' AS column_name, CAST(count(*) FILTER (WHERE load_ts IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE load_ts IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'market' AS column_name, CAST(count(*) FILTER (WHERE market IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE market IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'plan_tier' AS column_name, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'contract_type' AS column_name, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE channel IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'region_zone' AS column_name, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'credit_band' AS column_name, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'tenure_months' AS column_name, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'monthly_charge' AS column_name, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'total_charges' AS column_name, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'num_services' AS column_name, CAST(count(*) FILTER (WHERE num_services IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE num_services IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'support_calls_90d' AS column_name, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'late_payments_12m' AS column_name, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'autopay_flag' AS column_name, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'email_opt_in' AS column_name, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'device_count' AS column_name, CAST(count(*) FILTER (WHERE device_count IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE device_count IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'avg_data_gb' AS column_name, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'promo_amt' AS column_name, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'outage_hours_90d' AS column_name, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'speed_tier_mbps' AS column_name, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'balance_due' AS column_name, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'recent_products' AS column_name, CAST(count(*) FILTER (WHERE recent_products IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE recent_products IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'remarks' AS column_name, CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE remarks IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot1' AS source, 'target' AS column_name, CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE target IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot1_accounts
UNION ALL SELECT 'oot2' AS source, 'obs_id' AS column_name, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE obs_id IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE account_id IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'household_key' AS column_name, CAST(count(*) FILTER (WHERE household_key IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE household_key IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'snapshot_date' AS column_name, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE snapshot_date IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'load_ts' AS column_name, CAST(count(*) FILTER (WHERE load_ts IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE load_ts IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'market' AS column_name, CAST(count(*) FILTER (WHERE market IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE market IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'plan_tier' AS column_name, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE plan_tier IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'contract_type' AS column_name, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE contract_type IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE channel IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'region_zone' AS column_name, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE region_zone IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'credit_band' AS column_name, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE credit_band IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'tenure_months' AS column_name, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE tenure_months IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'monthly_charge' AS column_name, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE monthly_charge IS NULL OR isnan(monthly_charge)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'total_charges' AS column_name, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE total_charges IS NULL OR isnan(total_charges)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'num_services' AS column_name, CAST(count(*) FILTER (WHERE num_services IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE num_services IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'support_calls_90d' AS column_name, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE support_calls_90d IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'late_payments_12m' AS column_name, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE late_payments_12m IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'autopay_flag' AS column_name, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE autopay_flag IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'email_opt_in' AS column_name, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE email_opt_in IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'device_count' AS column_name, CAST(count(*) FILTER (WHERE device_count IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE device_count IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'avg_data_gb' AS column_name, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE avg_data_gb IS NULL OR isnan(avg_data_gb)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'promo_amt' AS column_name, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE promo_amt IS NULL OR isnan(promo_amt)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'outage_hours_90d' AS column_name, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE outage_hours_90d IS NULL OR isnan(outage_hours_90d)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'speed_tier_mbps' AS column_name, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE speed_tier_mbps IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'balance_due' AS column_name, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE balance_due IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'recent_products' AS column_name, CAST(count(*) FILTER (WHERE recent_products IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE recent_products IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'remarks' AS column_name, CAST(count(*) FILTER (WHERE remarks IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE remarks IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
UNION ALL SELECT 'oot2' AS source, 'target' AS column_name, CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS missing_count, CAST(count(*) FILTER (WHERE target IS NULL) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS missing_fraction FROM oot2_accounts
