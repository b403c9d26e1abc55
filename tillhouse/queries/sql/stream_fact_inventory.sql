SELECT
    tenant_id, store_code, product_code, snapshot_date, row_id, closing_qty, closing_value, reorder_level,
    days_of_stock, stock_status, movement_type
FROM load_fact_inventory
