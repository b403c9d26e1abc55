WITH arrived AS MATERIALIZED (
    SELECT 'sales' AS source_type, row_id, tenant_id, time_in(sale_date) AS dated FROM sales_feed
    UNION ALL
    SELECT 'inventory', row_id, tenant_id, time_in(snapshot_date) FROM inventory_feed
    UNION ALL
    SELECT 'purchase', row_id, tenant_id, time_in(order_date) FROM purchase_feed
)
SELECT
    source_type AS source, row_id, tenant_id, to_timestamp(epoch(dated)) AS event_at,
    if(last_status = 'SUCCESS', watermark, TIMESTAMPTZ '2020-01-01 00:00:00+00') AS extract_from
FROM arrived LEFT JOIN update_watermarks USING (tenant_id, source_type)
WHERE event_at > extract_from
