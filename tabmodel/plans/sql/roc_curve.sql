-- ROC points per distinct score plus the origin.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), h AS (SELECT model_type, dataset, score AS threshold, sum(target) AS p, count(*) - sum(target) AS k FROM s GROUP BY model_type, dataset, score),
cum AS (SELECT *, sum(p) OVER w AS cp, sum(k) OVER w AS ck, sum(p) OVER t AS tp_all, sum(k) OVER t AS tk_all FROM h WINDOW w AS (PARTITION BY model_type, dataset ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), t AS (PARTITION BY model_type, dataset))
SELECT model_type, dataset, threshold, CASE WHEN tk_all <> 0 THEN CAST(ck AS DOUBLE) / CAST(tk_all AS DOUBLE) END AS fpr, CASE WHEN tp_all <> 0 THEN CAST(cp AS DOUBLE) / CAST(tp_all AS DOUBLE) END AS tpr FROM cum
UNION ALL SELECT DISTINCT model_type, dataset, CAST(NULL AS DOUBLE), 0.0::DOUBLE, 0.0::DOUBLE FROM s
