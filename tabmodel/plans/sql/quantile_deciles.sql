-- Quantile-cut deciles of the ascending rank.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), qr AS (SELECT *, row_number() OVER (PARTITION BY model_type, dataset ORDER BY score ASC, obs_id ASC) AS rnk, count(*) OVER (PARTITION BY model_type, dataset) AS n FROM s),
qd AS (SELECT *, CAST(CASE WHEN n <= 1 THEN 1 ELSE 11 - greatest(1, (10 * (rnk - 1) + (n - 1) - 1) // (n - 1)) END AS INTEGER) AS decile FROM qr)
SELECT obs_id, model_type, dataset, score, decile FROM qd
