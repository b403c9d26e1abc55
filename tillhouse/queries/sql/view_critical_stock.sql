SELECT
    tenant_id, store_code, product_code, snapshot_date, product_name, category, closing_qty, reorder_level,
    max_stock_level, alert_level, suggested_order_qty, days_since_last_sale, store_name, city AS store_city, region
FROM refresh_inventory_alerts JOIN load_dim_store USING (tenant_id, store_code)
WHERE closing_qty <= reorder_level
