-- Dictionaries of the string features learned on train rows.
WITH train AS (SELECT * FROM dev_accounts WHERE target IS NOT NULL AND CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000),
dict AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS frequency, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1 AS DOUBLE) AS idx FROM (UNPIVOT (SELECT market, plan_tier, contract_type, channel, region_zone, credit_band FROM train) ON market, plan_tier, contract_type, channel, region_zone, credit_band INTO NAME column_name VALUE value) GROUP BY column_name, value),
dsize AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS size FROM dict GROUP BY column_name)
SELECT column_name, value, frequency, idx FROM dict
