-- Train, valid or test for each labelled development row.
SELECT obs_id, CAST(CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS INTEGER) AS bucket, CASE WHEN CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 4000 THEN 'train' WHEN CAST(('0x' || substr(md5('12345:' || CAST(obs_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000 THEN 'valid' ELSE 'test' END AS dataset FROM dev_accounts WHERE target IS NOT NULL
