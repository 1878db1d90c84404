-- Place and selection mark of each model within its build.
WITH board AS (SELECT run_id, model_type, max(CASE WHEN metric = 'roc' AND dataset = 'train' THEN CAST(value AS DOUBLE) END) AS roc_train, max(CASE WHEN metric = 'accuracy' AND dataset = 'train' THEN CAST(value AS DOUBLE) END) AS accuracy_train, max(CASE WHEN metric = 'ks' AND dataset = 'train' THEN CAST(value AS DOUBLE) END) AS ks_train, max(CASE WHEN metric = 'roc' AND dataset = 'valid' THEN CAST(value AS DOUBLE) END) AS roc_valid, max(CASE WHEN metric = 'accuracy' AND dataset = 'valid' THEN CAST(value AS DOUBLE) END) AS accuracy_valid, max(CASE WHEN metric = 'ks' AND dataset = 'valid' THEN CAST(value AS DOUBLE) END) AS ks_valid, max(CASE WHEN metric = 'roc' AND dataset = 'test' THEN CAST(value AS DOUBLE) END) AS roc_test, max(CASE WHEN metric = 'accuracy' AND dataset = 'test' THEN CAST(value AS DOUBLE) END) AS accuracy_test, max(CASE WHEN metric = 'ks' AND dataset = 'test' THEN CAST(value AS DOUBLE) END) AS ks_test, max(CASE WHEN metric = 'roc' AND dataset = 'oot1' THEN CAST(value AS DOUBLE) END) AS roc_oot1, max(CASE WHEN metric = 'accuracy' AND dataset = 'oot1' THEN CAST(value AS DOUBLE) END) AS accuracy_oot1, max(CASE WHEN metric = 'ks' AND dataset = 'oot1' THEN CAST(value AS DOUBLE) END) AS ks_oot1, max(CASE WHEN metric = 'roc' AND dataset = 'oot2' THEN CAST(value AS DOUBLE) END) AS roc_oot2, max(CASE WHEN metric = 'accuracy' AND dataset = 'oot2' THEN CAST(value AS DOUBLE) END) AS accuracy_oot2, max(CASE WHEN metric = 'ks' AND dataset = 'oot2' THEN CAST(value AS DOUBLE) END) AS ks_oot2 FROM run_metrics GROUP BY run_id, model_type),
cnt AS (SELECT *, CAST((CASE WHEN ks_train IS NULL OR ks_train IS NULL OR abs(ks_train - ks_train) > 3.0::DOUBLE THEN 1 ELSE 0 END) + (CASE WHEN ks_train IS NULL OR ks_valid IS NULL OR abs(ks_train - ks_valid) > 3.0::DOUBLE THEN 1 ELSE 0 END) + (CASE WHEN ks_train IS NULL OR ks_test IS NULL OR abs(ks_train - ks_test) > 3.0::DOUBLE THEN 1 ELSE 0 END) + (CASE WHEN ks_train IS NULL OR ks_oot1 IS NULL OR abs(ks_train - ks_oot1) > 3.0::DOUBLE THEN 1 ELSE 0 END) + (CASE WHEN ks_train IS NULL OR ks_oot2 IS NULL OR abs(ks_train - ks_oot2) > 3.0::DOUBLE THEN 1 ELSE 0 END) AS INTEGER) AS counter FROM board),
pl AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY counter ASC, ks_train DESC NULLS LAST, model_type ASC) AS INTEGER) AS place FROM cnt)
SELECT run_id, model_type, counter, place, CASE WHEN place = 1 THEN 'Champion' WHEN place = 2 THEN 'Challenger' ELSE '' END AS selected_model FROM pl
