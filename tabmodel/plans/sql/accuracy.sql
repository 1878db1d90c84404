-- Share of rows whose stored prediction equals the label.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), acc AS (SELECT model_type, dataset, CAST(count(*) AS BIGINT) AS rows, CAST(sum(CASE WHEN prediction = CAST(target AS DOUBLE) THEN 1 ELSE 0 END) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS accuracy FROM s GROUP BY model_type, dataset)
SELECT * FROM acc
