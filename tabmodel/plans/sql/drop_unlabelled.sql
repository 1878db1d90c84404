-- Development rows with a label.
SELECT * FROM dev_accounts WHERE target IS NOT NULL
