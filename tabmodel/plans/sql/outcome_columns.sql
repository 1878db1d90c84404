-- Predicted class, non-event flag and correctness per scored row.
WITH s AS (SELECT obs_id, model_type, dataset, target, probability[2] AS score, prediction FROM scored_rows)
SELECT obs_id, model_type, dataset, target, score, CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted, CAST(1 - target AS INTEGER) AS non_target, (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = target AS correct FROM s
