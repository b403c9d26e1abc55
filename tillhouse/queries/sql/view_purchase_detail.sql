SELECT
    tenant_id, order_number, product_code, line_number, order_date, supplier_code, store_code, quantity, received_qty,
    net_cost, tax, payment_status, quality_status, due_date, month_key, quarter_key, product_name, brand, category,
    supplier_name, contact_name, su.city AS supplier_city, store_name, st.city AS store_city
FROM load_fact_purchases
JOIN calendar_days USING (date_key)
JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
JOIN load_dim_supplier AS su USING (supplier_code)
JOIN load_dim_store AS st USING (tenant_id, store_code)
