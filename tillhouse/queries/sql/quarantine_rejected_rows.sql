WITH arrived AS MATERIALIZED (
    SELECT
        'sales' AS source, row_id, tenant_id, batch_date, [cleaned(invoice_number), cleaned(product_code)] AS line,
        cleaned(invoice_number) || cleaned(product_code) || cleaned(store_code) AS codes,
        time_in(sale_date) AS event_at, whole_in(quantity) <= 0 AS bad_amount
    FROM sales_feed
    UNION ALL
    SELECT
        'inventory', row_id, tenant_id, batch_date,
        [cleaned(store_code), cleaned(product_code), time_in(snapshot_date)::DATE::TEXT],
        cleaned(product_code) || cleaned(store_code), time_in(snapshot_date),
        whole_in(opening_qty) < 0 OR money_in(unit_cost) < 0
    FROM inventory_feed
    UNION ALL
    SELECT
        'purchase', row_id, tenant_id, batch_date,
        [cleaned(order_number), cleaned(product_code), greatest(whole_in(line_number), 1)::TEXT],
        cleaned(order_number) || cleaned(product_code) || cleaned(store_code), time_in(order_date), false
    FROM purchase_feed
), staged AS (
    SELECT 'sales' AS source, row_id, tenant_id, batch_date, [invoice_number, product_code] AS line FROM stage_sales
    UNION ALL
    SELECT 'inventory', row_id, tenant_id, batch_date, [store_code, product_code, snapshot_date::TEXT]
    FROM stage_inventory
    UNION ALL
    SELECT 'purchase', row_id, tenant_id, batch_date, [order_number, product_code, line_number::TEXT]
    FROM stage_purchases
)
SELECT
    source, dropped.row_id, tenant_id, batch_date,
    CASE WHEN codes IS NULL THEN 'MISSING_CODE' WHEN event_at IS NULL THEN 'BAD_DATE'
        WHEN event_at <= '2020-01-01' THEN 'OLD_DATE' WHEN bad_amount THEN 'BAD_AMOUNT' ELSE 'DUPLICATE' END AS reason,
    if(reason = 'DUPLICATE', staged.row_id, NULL) AS kept_row_id
FROM (FROM arrived ANTI JOIN staged USING (source, row_id)) AS dropped
LEFT JOIN staged USING (source, tenant_id, batch_date, line)
