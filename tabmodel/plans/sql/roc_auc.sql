-- Exact AUC with ties counted half.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), h AS (SELECT model_type, dataset, score, sum(target) AS p, count(*) - sum(target) AS k FROM s GROUP BY model_type, dataset, score),
hb AS (SELECT *, coalesce(sum(k) OVER (PARTITION BY model_type, dataset ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b FROM h),
roc AS (SELECT model_type, dataset, CASE WHEN sum(p) > 0 AND sum(k) > 0 THEN CAST(sum(p * (2 * b + k)) AS DOUBLE) / (2.0::DOUBLE * sum(p) * sum(k)) END AS roc FROM hb GROUP BY model_type, dataset)
SELECT * FROM roc
