-- Rows, AUC, accuracy and decile KS per model and dataset.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), r AS (SELECT *, row_number() OVER (PARTITION BY model_type, dataset ORDER BY score DESC, obs_id ASC) AS rnk, count(*) OVER (PARTITION BY model_type, dataset) AS n FROM s), d AS (SELECT *, CAST(CASE WHEN rnk <= (n % 10) * (n // 10 + 1) THEN (rnk - 1) // (n // 10 + 1) + 1 ELSE (n % 10) + (rnk - 1 - (n % 10) * (n // 10 + 1)) // greatest(n // 10, 1) + 1 END AS INTEGER) AS decile FROM r), a AS (SELECT model_type, dataset, decile, CAST(count(*) AS BIGINT) AS count, CAST(sum(target) AS BIGINT) AS target FROM d GROUP BY model_type, dataset, decile), g AS (SELECT model_type, dataset, decile, count, target, count - target AS non_target, 100.0::DOUBLE * target / count AS pct_target, CAST(sum(target) OVER c AS BIGINT) AS cum_target, CAST(sum(count - target) OVER c AS BIGINT) AS cum_non_target, sum(target) OVER p AS tot_p, sum(count - target) OVER p AS tot_n FROM a WINDOW c AS (PARTITION BY model_type, dataset ORDER BY decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), p AS (PARTITION BY model_type, dataset)),
gg AS (SELECT model_type, dataset, decile, count, target, non_target, pct_target, cum_target, cum_non_target, CASE WHEN tot_p <> 0 THEN 100.0::DOUBLE * cum_target / tot_p END AS dist_target, CASE WHEN tot_n <> 0 THEN 100.0::DOUBLE * cum_non_target / tot_n END AS dist_non_target FROM g),
gains AS (SELECT *, abs(dist_target - dist_non_target) AS spread FROM gg), ks AS (SELECT model_type, dataset, floor(max(spread) * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE AS ks FROM gains GROUP BY model_type, dataset), h AS (SELECT model_type, dataset, score, sum(target) AS p, count(*) - sum(target) AS k FROM s GROUP BY model_type, dataset, score),
hb AS (SELECT *, coalesce(sum(k) OVER (PARTITION BY model_type, dataset ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM h),
roc AS (SELECT model_type, dataset, CASE WHEN sum(p) > 0 AND sum(k) > 0 THEN CAST(sum(p * (2 * b + k)) AS DOUBLE) / (2.0::DOUBLE * sum(p) * sum(k)) END AS roc FROM hb GROUP BY model_type, dataset), acc AS (SELECT model_type, dataset, CAST(count(*) AS BIGINT) AS rows, CAST(sum(CASE WHEN prediction = CAST(target AS DOUBLE) THEN 1 ELSE 0 END) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS accuracy FROM s GROUP BY model_type, dataset), ev AS (SELECT acc.model_type, acc.dataset, acc.rows, roc.roc, acc.accuracy, ks.ks FROM acc LEFT JOIN roc USING (model_type, dataset) LEFT JOIN ks USING (model_type, dataset))
SELECT * FROM ev
