SELECT
    tenant_id, store_code, product_code, snapshot_date, closing_qty, closing_value, reorder_level, days_of_stock,
    stock_status, product_name, brand, category, cost_price, store_name, city AS store_city, region
FROM load_fact_inventory
JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
JOIN load_dim_store USING (tenant_id, store_code)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY tenant_id, store_code, product_code)
