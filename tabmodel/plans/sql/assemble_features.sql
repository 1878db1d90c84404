-- Prepared rows with the features packed into one list in table order.
WITH train AS (SELECT * FROM dev_accounts WHERE target IS NOT NULL AND CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000),
dict AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS frequency, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1 AS DOUBLE) AS idx FROM (UNPIVOT (SELECT market, plan_tier, contract_type, channel, region_zone, credit_band FROM train) ON market, plan_tier, contract_type, channel, region_zone, credit_band INTO NAME column_name VALUE value) GROUP BY column_name, value),
dsize AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS size FROM dict GROUP BY column_name),
raw AS (SELECT *, 'dev' AS source FROM dev_accounts UNION ALL BY NAME SELECT *, 'oot1' AS source FROM oot1_accounts UNION ALL BY NAME SELECT *, 'oot2' AS source FROM oot2_accounts),
lab AS (SELECT *, CASE WHEN source <> 'dev' THEN source ELSE CASE WHEN CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000 THEN 'train' WHEN CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000 THEN 'valid' ELSE 'test' END END AS dataset FROM raw WHERE target IS NOT NULL),
prep AS (SELECT obs_id, dataset, target, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'market' AND d.value = x.market), (SELECT s.size FROM dsize s WHERE s.column_name = 'market'), 0.0::DOUBLE) AS market, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'plan_tier' AND d.value = x.plan_tier), (SELECT s.size FROM dsize s WHERE s.column_name = 'plan_tier'), 0.0::DOUBLE) AS plan_tier, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'contract_type' AND d.value = x.contract_type), (SELECT s.size FROM dsize s WHERE s.column_name = 'contract_type'), 0.0::DOUBLE) AS contract_type, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'channel' AND d.value = x.channel), (SELECT s.size FROM dsize s WHERE s.column_name = 'channel'), 0.0::DOUBLE) AS channel, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'region_zone' AND d.value = x.region_zone), (SELECT s.size FROM dsize s WHERE s.column_name = 'region_zone'), 0.0::DOUBLE) AS region_zone, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'credit_band' AND d.value = x.credit_band), (SELECT s.size FROM dsize s WHERE s.column_name = 'credit_band'), 0.0::DOUBLE) AS credit_band, coalesce(CAST(tenure_months AS DOUBLE), 0.0::DOUBLE) AS tenure_months, CASE WHEN monthly_charge IS NULL OR isnan(monthly_charge) THEN 0.0::DOUBLE ELSE CAST(monthly_charge AS DOUBLE) END AS monthly_charge, CASE WHEN total_charges IS NULL OR isnan(total_charges) THEN 0.0::DOUBLE ELSE CAST(total_charges AS DOUBLE) END AS total_charges, coalesce(CAST(num_services AS DOUBLE), 0.0::DOUBLE) AS num_services, coalesce(CAST(support_calls_90d AS DOUBLE), 0.0::DOUBLE) AS support_calls_90d, coalesce(CAST(late_payments_12m AS DOUBLE), 0.0::DOUBLE) AS late_payments_12m, CASE WHEN autopay_flag THEN 1.0::DOUBLE WHEN NOT autopay_flag THEN 0.0::DOUBLE ELSE 0.0::DOUBLE END AS autopay_flag, coalesce(CAST(email_opt_in AS DOUBLE), 0.0::DOUBLE) AS email_opt_in, coalesce(CAST(device_count AS DOUBLE), 0.0::DOUBLE) AS device_count, CASE WHEN promo_amt IS NULL OR isnan(promo_amt) THEN 0.0::DOUBLE ELSE CAST(promo_amt AS DOUBLE) END AS promo_amt, CASE WHEN outage_hours_90d IS NULL OR isnan(outage_hours_90d) THEN 0.0::DOUBLE ELSE CAST(outage_hours_90d AS DOUBLE) END AS outage_hours_90d, coalesce(CAST(speed_tier_mbps AS DOUBLE), 0.0::DOUBLE) AS speed_tier_mbps, coalesce(CAST(balance_due AS DOUBLE), 0.0::DOUBLE) AS balance_due FROM lab x)
SELECT obs_id, dataset, target, [market, plan_tier, contract_type, channel, region_zone, credit_band, tenure_months, monthly_charge, total_charges, num_services, support_calls_90d, late_payments_12m, autopay_flag, email_opt_in, device_count, promo_amt, outage_hours_90d, speed_tier_mbps, balance_due] AS features FROM prep
