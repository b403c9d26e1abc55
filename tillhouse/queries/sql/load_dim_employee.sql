SELECT * EXCLUDE (row_id, batch_date, age, tenure_days, tenure_years), batch_date AS updated_date
FROM stage_employees
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY tenant_id, employee_code)
