SELECT
    tenant_id, full_date, employee_code, full_name, shift, revenue, orders, margin_pct, top_product_name, month_key,
    day_name, day_of_week, is_weekend
FROM refresh_employee_performance JOIN calendar_days USING (date_key)
