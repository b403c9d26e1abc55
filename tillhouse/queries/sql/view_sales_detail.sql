SELECT
    tenant_id, invoice_number, product_code, sale_date, store_code, customer_code, employee_code, quantity, net, profit,
    is_return, day_name, year_month, is_weekend, is_holiday, product_name, brand, category, store_name, store_type,
    st.city AS store_city, region, c.full_name AS customer_name, customer_type, loyalty_tier,
    e.full_name AS employee_name, job_title, shift
FROM load_fact_sales
JOIN calendar_days USING (date_key)
JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
JOIN load_dim_store AS st USING (tenant_id, store_code)
LEFT JOIN (FROM load_dim_customer WHERE is_current) AS c USING (tenant_id, customer_code)
LEFT JOIN load_dim_employee AS e USING (tenant_id, employee_code)
