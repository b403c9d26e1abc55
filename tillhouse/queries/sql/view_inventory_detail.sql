SELECT
    tenant_id, store_code, product_code, snapshot_date, opening_qty, received_qty, sold_qty, closing_qty, closing_value,
    reorder_level, days_of_stock, stock_status, movement_type, month_key, month_name, product_name, brand, category,
    store_name, city AS store_city, region
FROM load_fact_inventory
JOIN calendar_days USING (date_key)
JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
JOIN load_dim_store USING (tenant_id, store_code)
