-- All rows of the three modelling tables with their source.
SELECT *, 'dev' AS source FROM dev_accounts UNION ALL BY NAME SELECT *, 'oot1' AS source FROM oot1_accounts UNION ALL BY NAME SELECT *, 'oot2' AS source FROM oot2_accounts
