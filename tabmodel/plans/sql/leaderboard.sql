-- One row per build and model with its 15 logged metric values.
WITH board AS (SELECT run_id, model_type, max(CASE WHEN metric = 'roc' AND dataset = 'train' THEN CAST(value AS DOUBLE) END) AS roc_train, max(CASE WHEN metric = 'accuracy' AND dataset = 'train' THEN CAST(value AS DOUBLE) END) AS accuracy_train, max(CASE WHEN metric = 'ks' AND dataset = 'train' THEN CAST(value AS DOUBLE) END) AS ks_train, max(CASE WHEN metric = 'roc' AND dataset = 'valid' THEN CAST(value AS DOUBLE) END) AS roc_valid, max(CASE WHEN metric = 'accuracy' AND dataset = 'valid' THEN CAST(value AS DOUBLE) END) AS accuracy_valid, max(CASE WHEN metric = 'ks' AND dataset = 'valid' THEN CAST(value AS DOUBLE) END) AS ks_valid, max(CASE WHEN metric = 'roc' AND dataset = 'test' THEN CAST(value AS DOUBLE) END) AS roc_test, max(CASE WHEN metric = 'accuracy' AND dataset = 'test' THEN CAST(value AS DOUBLE) END) AS accuracy_test, max(CASE WHEN metric = 'ks' AND dataset = 'test' THEN CAST(value AS DOUBLE) END) AS ks_test, max(CASE WHEN metric = 'roc' AND dataset = 'oot1' THEN CAST(value AS DOUBLE) END) AS roc_oot1, max(CASE WHEN metric = 'accuracy' AND dataset = 'oot1' THEN CAST(value AS DOUBLE) END) AS accuracy_oot1, max(CASE WHEN metric = 'ks' AND dataset = 'oot1' THEN CAST(value AS DOUBLE) END) AS ks_oot1, max(CASE WHEN metric = 'roc' AND dataset = 'oot2' THEN CAST(value AS DOUBLE) END) AS roc_oot2, max(CASE WHEN metric = 'accuracy' AND dataset = 'oot2' THEN CAST(value AS DOUBLE) END) AS accuracy_oot2, max(CASE WHEN metric = 'ks' AND dataset = 'oot2' THEN CAST(value AS DOUBLE) END) AS ks_oot2 FROM run_metrics GROUP BY run_id, model_type)
SELECT run_id, model_type, roc_train, accuracy_train, ks_train, roc_valid, accuracy_valid, ks_valid, roc_test, accuracy_test, ks_test, roc_oot1, accuracy_oot1, ks_oot1, roc_oot2, accuracy_oot2, ks_oot2 FROM board
