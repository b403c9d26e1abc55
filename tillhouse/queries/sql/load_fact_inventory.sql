WITH counts AS (
    SELECT
        *, opening_qty + received_qty - sold_qty + returned_qty + adjusted_qty AS c, unit_cost::DECIMAL(38, 2) AS cost
    FROM stage_inventory
    SEMI JOIN load_dim_product USING (product_code)
    SEMI JOIN load_dim_store USING (tenant_id, store_code)
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY tenant_id, store_code, product_code, snapshot_date)
)
SELECT
    tenant_id, store_code, product_code, snapshot_date, row_id, strftime(snapshot_date, '%Y%m%d')::INT AS date_key,
    opening_qty, received_qty, sold_qty, returned_qty, adjusted_qty, c AS closing_qty, unit_cost,
    opening_qty * cost AS opening_value, received_qty * cost AS received_value, sold_qty * cost AS sold_value,
    c * cost AS closing_value, reorder_level,
    if(sold_qty > 0, half_away(opening_qty + received_qty, sold_qty, 2), 999)::DECIMAL(18, 2) AS days_of_stock,
    CASE WHEN c = 0 THEN 'Out of Stock' WHEN c <= reorder_level THEN 'Low' WHEN c > 5 * reorder_level THEN 'Overstock'
        ELSE 'Normal' END AS stock_status,
    movement_type
FROM counts
