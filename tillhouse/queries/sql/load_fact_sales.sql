SELECT
    s.tenant_id, invoice_number, s.product_code, row_id, line_number, sale_date,
    strftime(sale_date, '%Y%m%d')::INT AS date_key, s.store_code, c.customer_code, e.employee_code, quantity,
    unit_price, discount, gross, gross - discount AS net, quantity * cost_price::DECIMAL(38, 2) AS cost,
    gross - discount - cost AS profit, payment_method, channel, sales_group, is_return, return_reason
FROM stage_sales AS s
JOIN load_dim_product AS p ON p.product_code = s.product_code AND p.is_current
JOIN load_dim_store AS st ON st.tenant_id = s.tenant_id AND st.store_code = s.store_code
LEFT JOIN load_dim_customer AS c ON c.tenant_id = s.tenant_id AND c.customer_code = s.customer_code AND c.is_current
LEFT JOIN load_dim_employee AS e ON e.tenant_id = s.tenant_id AND e.employee_code = s.employee_code AND e.is_active
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY s.tenant_id, invoice_number, s.product_code)
