SELECT
    tenant_id, full_date, store_code, category, brand, revenue, profit, orders, quantity, margin_pct, month_name,
    day_name, is_weekend, is_holiday, store_name, store_type, city AS store_city, region
FROM refresh_sales_summary JOIN calendar_days USING (date_key) JOIN load_dim_store USING (tenant_id, store_code)
