SELECT
    tenant_id, full_date, supplier_code, store_code, category, supplier_name, net_cost, orders, fill_rate_pct,
    overdue_amount, week_of_year, fiscal_year, fiscal_quarter, store_name, city AS store_city
FROM refresh_purchase_summary JOIN calendar_days USING (date_key) JOIN load_dim_store USING (tenant_id, store_code)
