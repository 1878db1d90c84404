-- Checks of the three modelling tables and the table to score.
SELECT 'dev_accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS unlabelled, CAST(count(*) FILTER (WHERE target IS NOT NULL AND target NOT IN (0, 1)) AS BIGINT) AS bad_target, CAST(count(*) - count(DISTINCT obs_id) AS BIGINT) AS repeated_rows, CAST((SELECT count(*) FROM information_schema.columns d WHERE d.table_name = 'dev_accounts' AND lower(d.column_name) <> 'target' AND lower(d.column_name) NOT IN (SELECT lower(o.column_name) FROM information_schema.columns o WHERE o.table_name = 'dev_accounts')) AS INTEGER) AS missing_columns, CAST((SELECT count(*) FROM information_schema.columns o WHERE o.table_name = 'dev_accounts' AND (o.data_type LIKE '%[]' OR o.data_type LIKE 'STRUCT%' OR o.data_type LIKE 'MAP%' OR o.data_type = 'BLOB')) AS INTEGER) AS unsupported_columns FROM dev_accounts
UNION ALL SELECT 'oot1_accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS unlabelled, CAST(count(*) FILTER (WHERE target IS NOT NULL AND target NOT IN (0, 1)) AS BIGINT) AS bad_target, CAST(count(*) - count(DISTINCT obs_id) AS BIGINT) AS repeated_rows, CAST((SELECT count(*) FROM information_schema.columns d WHERE d.table_name = 'dev_accounts' AND lower(d.column_name) <> 'target' AND lower(d.column_name) NOT IN (SELECT lower(o.column_name) FROM information_schema.columns o WHERE o.table_name = 'oot1_accounts')) AS INTEGER) AS missing_columns, CAST((SELECT count(*) FROM information_schema.columns o WHERE o.table_name = 'oot1_accounts' AND (o.data_type LIKE '%[]' OR o.data_type LIKE 'STRUCT%' OR o.data_type LIKE 'MAP%' OR o.data_type = 'BLOB')) AS INTEGER) AS unsupported_columns FROM oot1_accounts
UNION ALL SELECT 'oot2_accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE target IS NULL) AS BIGINT) AS unlabelled, CAST(count(*) FILTER (WHERE target IS NOT NULL AND target NOT IN (0, 1)) AS BIGINT) AS bad_target, CAST(count(*) - count(DISTINCT obs_id) AS BIGINT) AS repeated_rows, CAST((SELECT count(*) FROM information_schema.columns d WHERE d.table_name = 'dev_accounts' AND lower(d.column_name) <> 'target' AND lower(d.column_name) NOT IN (SELECT lower(o.column_name) FROM information_schema.columns o WHERE o.table_name = 'oot2_accounts')) AS INTEGER) AS missing_columns, CAST((SELECT count(*) FROM information_schema.columns o WHERE o.table_name = 'oot2_accounts' AND (o.data_type LIKE '%[]' OR o.data_type LIKE 'STRUCT%' OR o.data_type LIKE 'MAP%' OR o.data_type = 'BLOB')) AS INTEGER) AS unsupported_columns FROM oot2_accounts
UNION ALL SELECT 'score_accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS unlabelled, CAST(0 AS BIGINT) AS bad_target, CAST(count(*) - count(DISTINCT obs_id) AS BIGINT) AS repeated_rows, CAST((SELECT count(*) FROM information_schema.columns d WHERE d.table_name = 'dev_accounts' AND lower(d.column_name) <> 'target' AND lower(d.column_name) NOT IN (SELECT lower(o.column_name) FROM information_schema.columns o WHERE o.table_name = 'score_accounts')) AS INTEGER) AS missing_columns, CAST((SELECT count(*) FROM information_schema.columns o WHERE o.table_name = 'score_accounts' AND (o.data_type LIKE '%[]' OR o.data_type LIKE 'STRUCT%' OR o.data_type LIKE 'MAP%' OR o.data_type = 'BLOB')) AS INTEGER) AS unsupported_columns FROM score_accounts
