-- The development table projected to four features and the target.
SELECT tenure_months, monthly_charge, plan_tier, contract_type, target FROM dev_accounts
