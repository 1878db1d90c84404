-- Gains table per model, dataset and market.
WITH mk AS (SELECT obs_id, any_value(market) AS market FROM (SELECT obs_id, market FROM dev_accounts UNION ALL SELECT obs_id, market FROM oot1_accounts UNION ALL SELECT obs_id, market FROM oot2_accounts) GROUP BY obs_id),
s AS (SELECT sr.obs_id, model_type, dataset, mk.market, target, probability[2] AS score, prediction FROM scored_rows sr JOIN mk ON sr.obs_id = mk.obs_id), r AS (SELECT *, row_number() OVER (PARTITION BY model_type, dataset, market ORDER BY score DESC, obs_id ASC) AS rnk, count(*) OVER (PARTITION BY model_type, dataset, market) AS n FROM s), d AS (SELECT *, CAST(CASE WHEN rnk <= (n % 10) * (n // 10 + 1) THEN (rnk - 1) // (n // 10 + 1) + 1 ELSE (n % 10) + (rnk - 1 - (n % 10) * (n // 10 + 1)) // greatest(n // 10, 1) + 1 END AS INTEGER) AS decile FROM r), a AS (SELECT model_type, dataset, market, decile, CAST(count(*) AS BIGINT) AS count, CAST(sum(target) AS BIGINT) AS target FROM d GROUP BY model_type, dataset, market, decile), g AS (SELECT model_type, dataset, market, decile, count, target, count - target AS non_target, 100.0::DOUBLE * target / count AS pct_target, CAST(sum(target) OVER c AS BIGINT) AS cum_target, CAST(sum(count - target) OVER c AS BIGINT) AS cum_non_target, sum(target) OVER p AS tot_p, sum(count - target) OVER p AS tot_n FROM a WINDOW c AS (PARTITION BY model_type, dataset, market ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), p AS (PARTITION BY model_type, dataset, market)),
gg AS (SELECT model_type, dataset, market, decile, count, target, non_target, pct_target, cum_target, cum_non_target, CASE WHEN tot_p <> 0 THEN 100.0::DOUBLE * cum_target / tot_p END AS dist_target, CASE WHEN tot_n <> 0 THEN 100.0::DOUBLE * cum_non_target / tot_n END AS dist_non_target FROM g),
gains AS (SELECT *, abs(dist_target - dist_non_target) AS spread FROM gg)
SELECT * FROM gains
