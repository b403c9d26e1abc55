SELECT
    tenant_id, date_key, employee_code, full_name, revenue, orders, top_product_name, year_key, month_key,
    rank() OVER (PARTITION BY tenant_id, month_key ORDER BY revenue DESC, employee_code, date_key) AS monthly_rank,
    rank() OVER (PARTITION BY tenant_id, year_key ORDER BY revenue DESC, employee_code, date_key) AS yearly_rank
FROM refresh_employee_performance JOIN calendar_days USING (date_key)
