-- Candidates with prefix avg, promo or late or suffix _key, minus name promo_amt, prefix avg and suffix _key.
WITH s AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns WHERE table_name = 'dev_accounts'), k AS (SELECT lower(column_name) AS column_name, ordinal_position FROM s WHERE NOT (data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE', 'TIMESTAMP_NS', 'TIMESTAMP_MS', 'TIMESTAMP_S')) AND lower(column_name) <> 'target'),
i AS (SELECT * FROM k WHERE starts_with(column_name, 'avg') OR starts_with(column_name, 'promo') OR starts_with(column_name, 'late') OR ends_with(column_name, '_key'))
SELECT column_name, CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position FROM i WHERE NOT (column_name = 'promo_amt' OR starts_with(column_name, 'avg') OR ends_with(column_name, '_key'))
