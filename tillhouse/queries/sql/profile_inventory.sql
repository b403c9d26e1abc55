SELECT
    tenant_id, count(*) AS row_count, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    sum(closing_qty)::BIGINT AS closing_qty, sum(stock_value) AS stock_value, avg(closing_qty) AS avg_closing_qty,
    coalesce(avg(nullif(unit_cost, 0)), 0) AS avg_unit_cost,
    count(*) FILTER (alert_level = 'Critical') AS critical_rows, count(*) FILTER (alert_level = 'Low') AS low_rows,
    count(*) FILTER (alert_level = 'Normal') AS normal_rows,
    count(*) FILTER (alert_level = 'Overstock') AS overstock_rows,
    count(*) FILTER (stock_status = 'OutOfStock') AS out_of_stock_rows,
    count(DISTINCT store_code) AS stores, count(DISTINCT product_code) AS products
FROM stage_inventory
GROUP BY ALL
