-- The 30 most important features of each build.
SELECT run_id, feature_name, importance, rank FROM (SELECT run_id, feature_name, importance, CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature_name ASC) AS INTEGER) AS rank FROM run_importance) WHERE rank <= 30
