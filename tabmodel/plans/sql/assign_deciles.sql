-- Equal-count deciles by descending score.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), r AS (SELECT *, row_number() OVER (PARTITION BY model_type, dataset ORDER BY score DESC, obs_id ASC) AS rnk, count(*) OVER (PARTITION BY model_type, dataset) AS n FROM s), d AS (SELECT *, CAST(CASE WHEN rnk <= (n % 10) * (n // 10 + 1) THEN (rnk - 1) // (n // 10 + 1) + 1 ELSE (n % 10) + (rnk - 1 - (n % 10) * (n // 10 + 1)) // greatest(n // 10, 1) + 1 END AS INTEGER) AS decile FROM r)
SELECT obs_id, model_type, dataset, score, decile FROM d
