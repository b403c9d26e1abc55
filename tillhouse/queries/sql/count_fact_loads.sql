WITH staged AS (
    SELECT
        'sales' AS fact, tenant_id, batch_date, invoice_number AS document, product_code, store_code,
        true AS has_supplier
    FROM stage_sales
    UNION ALL
    SELECT 'inventory', tenant_id, batch_date, snapshot_date || store_code, product_code, store_code, true
    FROM stage_inventory
    UNION ALL
    SELECT 'purchase', tenant_id, batch_date, order_number, product_code, store_code, supplier_name IS NOT NULL
    FROM stage_purchases LEFT JOIN load_dim_supplier USING (supplier_code)
), judged AS (
    SELECT
        fact, tenant_id, batch_date, has_supplier AND product_name || store_name IS NOT NULL AS loadable,
        rank() OVER (PARTITION BY fact, tenant_id, document, product_code, loadable ORDER BY batch_date) > 1 AS known
    FROM staged
    LEFT JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
    LEFT JOIN load_dim_store USING (tenant_id, store_code)
), errors AS (
    SELECT source AS fact, tenant_id, batch_date, count(*) AS logged FROM log_lookup_errors GROUP BY ALL
)
SELECT
    fact, tenant_id, batch_date, count(*) AS rows_staged,
    count(*) FILTER (loadable AND NOT known) AS rows_inserted,
    count(*) FILTER (loadable AND known AND fact = 'inventory') AS rows_updated,
    count(*) FILTER (loadable AND known AND fact <> 'inventory') AS rows_skipped,
    coalesce(max(logged), 0) AS rows_failed,
    rows_inserted + rows_updated + rows_skipped + rows_failed AS rows_processed
FROM judged LEFT JOIN errors USING (fact, tenant_id, batch_date)
GROUP BY fact, tenant_id, batch_date
