-- Null and never-seen string values per out-of-time table and column.
WITH train AS (SELECT * FROM dev_accounts WHERE target IS NOT NULL AND CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000),
dict AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS frequency, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1 AS DOUBLE) AS idx FROM (UNPIVOT (SELECT market, plan_tier, contract_type, channel, region_zone, credit_band FROM train) ON market, plan_tier, contract_type, channel, region_zone, credit_band INTO NAME column_name VALUE value) GROUP BY column_name, value),
dsize AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS size FROM dict GROUP BY column_name)
SELECT 'oot1' AS source, 'market' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.market IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.market IS NOT NULL AND x.market NOT IN (SELECT value FROM dict WHERE column_name = 'market')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.market) FILTER (WHERE x.market NOT IN (SELECT value FROM dict WHERE column_name = 'market')) AS BIGINT) AS unseen_values FROM oot1_accounts x
UNION ALL SELECT 'oot1' AS source, 'plan_tier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.plan_tier IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.plan_tier IS NOT NULL AND x.plan_tier NOT IN (SELECT value FROM dict WHERE column_name = 'plan_tier')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.plan_tier) FILTER (WHERE x.plan_tier NOT IN (SELECT value FROM dict WHERE column_name = 'plan_tier')) AS BIGINT) AS unseen_values FROM oot1_accounts x
UNION ALL SELECT 'oot1' AS source, 'contract_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.contract_type IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.contract_type IS NOT NULL AND x.contract_type NOT IN (SELECT value FROM dict WHERE column_name = 'contract_type')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.contract_type) FILTER (WHERE x.contract_type NOT IN (SELECT value FROM dict WHERE column_name = 'contract_type')) AS BIGINT) AS unseen_values FROM oot1_accounts x
UNION ALL SELECT 'oot1' AS source, 'channel' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.channel IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.channel IS NOT NULL AND x.channel NOT IN (SELECT value FROM dict WHERE column_name = 'channel')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.channel) FILTER (WHERE x.channel NOT IN (SELECT value FROM dict WHERE column_name = 'channel')) AS BIGINT) AS unseen_values FROM oot1_accounts x
UNION ALL SELECT 'oot1' AS source, 'region_zone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.region_zone IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.region_zone IS NOT NULL AND x.region_zone NOT IN (SELECT value FROM dict WHERE column_name = 'region_zone')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.region_zone) FILTER (WHERE x.region_zone NOT IN (SELECT value FROM dict WHERE column_name = 'region_zone')) AS BIGINT) AS unseen_values FROM oot1_accounts x
UNION ALL SELECT 'oot1' AS source, 'credit_band' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.credit_band IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.credit_band IS NOT NULL AND x.credit_band NOT IN (SELECT value FROM dict WHERE column_name = 'credit_band')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.credit_band) FILTER (WHERE x.credit_band NOT IN (SELECT value FROM dict WHERE column_name = 'credit_band')) AS BIGINT) AS unseen_values FROM oot1_accounts x
UNION ALL SELECT 'oot2' AS source, 'market' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.market IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.market IS NOT NULL AND x.market NOT IN (SELECT value FROM dict WHERE column_name = 'market')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.market) FILTER (WHERE x.market NOT IN (SELECT value FROM dict WHERE column_name = 'market')) AS BIGINT) AS unseen_values FROM oot2_accounts x
UNION ALL SELECT 'oot2' AS source, 'plan_tier' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.plan_tier IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.plan_tier IS NOT NULL AND x.plan_tier NOT IN (SELECT value FROM dict WHERE column_name = 'plan_tier')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.plan_tier) FILTER (WHERE x.plan_tier NOT IN (SELECT value FROM dict WHERE column_name = 'plan_tier')) AS BIGINT) AS unseen_values FROM oot2_accounts x
UNION ALL SELECT 'oot2' AS source, 'contract_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.contract_type IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.contract_type IS NOT NULL AND x.contract_type NOT IN (SELECT value FROM dict WHERE column_name = 'contract_type')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.contract_type) FILTER (WHERE x.contract_type NOT IN (SELECT value FROM dict WHERE column_name = 'contract_type')) AS BIGINT) AS unseen_values FROM oot2_accounts x
UNION ALL SELECT 'oot2' AS source, 'channel' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.channel IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.channel IS NOT NULL AND x.channel NOT IN (SELECT value FROM dict WHERE column_name = 'channel')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.channel) FILTER (WHERE x.channel NOT IN (SELECT value FROM dict WHERE column_name = 'channel')) AS BIGINT) AS unseen_values FROM oot2_accounts x
UNION ALL SELECT 'oot2' AS source, 'region_zone' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.region_zone IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.region_zone IS NOT NULL AND x.region_zone NOT IN (SELECT value FROM dict WHERE column_name = 'region_zone')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.region_zone) FILTER (WHERE x.region_zone NOT IN (SELECT value FROM dict WHERE column_name = 'region_zone')) AS BIGINT) AS unseen_values FROM oot2_accounts x
UNION ALL SELECT 'oot2' AS source, 'credit_band' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE x.credit_band IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE x.credit_band IS NOT NULL AND x.credit_band NOT IN (SELECT value FROM dict WHERE column_name = 'credit_band')) AS BIGINT) AS unseen_rows, CAST(count(DISTINCT x.credit_band) FILTER (WHERE x.credit_band NOT IN (SELECT value FROM dict WHERE column_name = 'credit_band')) AS BIGINT) AS unseen_values FROM oot2_accounts x
