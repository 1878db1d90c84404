-- Columns left after removing dates, timestamps and the target.
WITH s AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns WHERE table_name = 'dev_accounts'), k AS (SELECT lower(column_name) AS column_name, ordinal_position FROM s WHERE NOT (data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'TIMESTAMP_NS', 'TIMESTAMP_MS', 'TIMESTAMP_S')) AND lower(column_name) <> 'target')
SELECT column_name, CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position FROM k WHERE TRUE
