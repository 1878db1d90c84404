-- First out-of-time table with string features replaced by indices.
WITH train AS (SELECT * FROM dev_accounts WHERE target IS NOT NULL AND CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000),
dict AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS frequency, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1 AS DOUBLE) AS idx FROM (UNPIVOT (SELECT market, plan_tier, contract_type, channel, region_zone, credit_band FROM train) ON market, plan_tier, contract_type, channel, region_zone, credit_band INTO NAME column_name VALUE value) GROUP BY column_name, value),
dsize AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS size FROM dict GROUP BY column_name)
SELECT obs_id, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'market' AND d.value = x.market), (SELECT s.size FROM dsize s WHERE s.column_name = 'market'), 0.0::DOUBLE) AS market, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'plan_tier' AND d.value = x.plan_tier), (SELECT s.size FROM dsize s WHERE s.column_name = 'plan_tier'), 0.0::DOUBLE) AS plan_tier, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'contract_type' AND d.value = x.contract_type), (SELECT s.size FROM dsize s WHERE s.column_name = 'contract_type'), 0.0::DOUBLE) AS contract_type, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'channel' AND d.value = x.channel), (SELECT s.size FROM dsize s WHERE s.column_name = 'channel'), 0.0::DOUBLE) AS channel, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'region_zone' AND d.value = x.region_zone), (SELECT s.size FROM dsize s WHERE s.column_name = 'region_zone'), 0.0::DOUBLE) AS region_zone, coalesce((SELECT d.idx FROM dict d WHERE d.column_name = 'credit_band' AND d.value = x.credit_band), (SELECT s.size FROM dsize s WHERE s.column_name = 'credit_band'), 0.0::DOUBLE) AS credit_band FROM oot1_accounts x
