-- Name, Spark type name and place of every development column.
WITH s AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns WHERE table_name = 'dev_accounts')
SELECT lower(column_name) AS col_name, CASE WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'DATE' THEN 'date' WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz' WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'FLOAT' THEN 'float' WHEN data_type = 'BOOLEAN' THEN 'boolean' WHEN data_type = 'VARCHAR[]' THEN 'array<string>' ELSE lower(replace(data_type, ' ', '')) END AS data_type, CAST(ordinal_position AS INTEGER) AS position FROM s
