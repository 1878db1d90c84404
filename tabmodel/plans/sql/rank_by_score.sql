-- Row number by descending score, ties by key.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows), r AS (SELECT *, row_number() OVER (PARTITION BY model_type, dataset ORDER BY score DESC, obs_id ASC) AS rnk, count(*) OVER (PARTITION BY model_type, dataset) AS n FROM s)
SELECT model_type, dataset, CAST(rnk AS BIGINT) AS rank, obs_id, score FROM r
