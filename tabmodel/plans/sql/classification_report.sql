-- Confusion counts with accuracy, precision, recall and F1.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), c AS (SELECT model_type, dataset, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE target = 1 AND prediction = 1.0) AS BIGINT) AS tp, CAST(count(*) FILTER (WHERE target = 0 AND prediction = 1.0) AS BIGINT) AS fp, CAST(count(*) FILTER (WHERE target = 1 AND prediction = 0.0) AS BIGINT) AS fn, CAST(count(*) FILTER (WHERE target = 0 AND prediction = 0.0) AS BIGINT) AS tn FROM s GROUP BY model_type, dataset),
cr AS (SELECT model_type, dataset, rows, tp, fp, fn, tn, CASE WHEN rows = 0 THEN 0.0::DOUBLE ELSE CAST(tp + tn AS DOUBLE) / CAST(rows AS DOUBLE) END AS accuracy, CASE WHEN tp + fp = 0 THEN 0.0::DOUBLE ELSE CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS precision, CASE WHEN tp + fn = 0 THEN 0.0::DOUBLE ELSE CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END AS recall, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0::DOUBLE ELSE CAST(2 * tp AS DOUBLE) / CAST(2 * tp + fp + fn AS DOUBLE) END AS f1 FROM c)
SELECT * FROM cr
