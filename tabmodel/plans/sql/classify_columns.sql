-- Modelling role of every development column.
WITH s AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns WHERE table_name = 'dev_accounts')
SELECT column_name, CASE WHEN data_type = 'VARCHAR' THEN 'categorical' WHEN (data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'TIMESTAMP_NS', 'TIMESTAMP_MS', 'TIMESTAMP_S')) THEN 'temporal' WHEN data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT', 'BOOLEAN', 'HUGEINT') OR data_type LIKE 'DECIMAL%' THEN 'numeric' ELSE 'unsupported' END AS role FROM s
