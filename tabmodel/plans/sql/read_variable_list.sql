-- Cleaned names of the kept-variable list and whether the wide table has them.
WITH v AS (SELECT DISTINCT regexp_replace(lower(regexp_replace(variable, '^\s+|\s+$', '', 'g')), '_index$', '') AS variable FROM variable_list)
SELECT variable, variable IN (SELECT lower(column_name) FROM information_schema.columns WHERE table_name = 'wide_accounts') AS in_table FROM v WHERE variable <> ''
