SELECT
    tenant_id, store_code, product_code, snapshot_date, closing_qty, reorder_level, stock_status AS alert_level,
    2 * reorder_level - closing_qty AS suggested_order_qty
FROM view_latest_inventory
WHERE closing_qty <= reorder_level
