SELECT
    tenant_id, store_code, product_code, snapshot_date, opening_qty, received_qty, f.sold_qty, returned_qty,
    adjusted_qty, f.closing_qty, alert_level, alert_message, suggested_order_qty, month_name, store_name,
    city AS store_city, region
FROM refresh_inventory_alerts
JOIN load_fact_inventory AS f USING (tenant_id, store_code, product_code, snapshot_date)
JOIN calendar_days USING (date_key)
JOIN load_dim_store USING (tenant_id, store_code)
