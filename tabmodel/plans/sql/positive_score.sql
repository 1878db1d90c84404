-- Class-1 probability of every scored row.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows)
SELECT obs_id, model_type, dataset, score FROM s
