WITH cells AS MATERIALIZED (
    SELECT
        row_id, tenant_id, batch_date, cleaned(store_code) AS store_code, cleaned(product_code) AS product_code,
        time_in(snapshot_date) AS counted_at, whole_in(opening_qty) AS opening_qty,
        whole_in(received_qty) AS received_qty, whole_in(sold_qty) AS sold_qty, whole_in(returned_qty) AS returned_qty,
        whole_in(adjusted_qty) AS adjusted_qty, money_in(unit_cost) AS unit_cost,
        greatest(whole_in(reorder_level), 1) AS r, cleaned(movement_type) AS movement
    FROM inventory_feed
), counts AS (
    SELECT *, opening_qty + received_qty - sold_qty - returned_qty + adjusted_qty AS c
    FROM cells
    WHERE store_code || product_code IS NOT NULL AND counted_at > '2020-01-01' AND opening_qty >= 0 AND unit_cost >= 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tenant_id, batch_date, store_code, product_code, counted_at::DATE)
)
SELECT
    row_id, tenant_id, batch_date, store_code, product_code, counted_at::DATE AS snapshot_date, opening_qty,
    received_qty, sold_qty, returned_qty, adjusted_qty, unit_cost, r AS reorder_level,
    coalesce(stock_movement_label(movement), movement) AS movement_type,
    c AS closing_qty,
    if(c < 0, 0, c * unit_cost::DECIMAL(38, 2)) AS stock_value,
    CASE WHEN c < r THEN 'Critical' WHEN c < 2 * r THEN 'Low' WHEN c > 5 * r THEN 'Overstock' ELSE 'Normal' END
        AS alert_level,
    CASE WHEN c <= 0 THEN 'OutOfStock' WHEN c < r THEN 'LowStock' WHEN c > 5 * r THEN 'Overstock' ELSE 'InStock' END
        AS stock_status,
    if(c > 0 AND sold_qty > 0, half_even(c, sold_qty, 1), -1)::DECIMAL(18, 1) AS days_of_stock
FROM counts
