WITH due AS (
    SELECT *, unnest(['sales', 'inventory', 'purchase', 'customer', 'employee', 'store']) AS source_type
    FROM tenants
    WHERE is_active
)
SELECT
    tenant_id, source_type, tenant_name, watermark, last_status, last_run_at, rows_extracted,
    if(last_status = 'SUCCESS', watermark, TIMESTAMPTZ '2020-01-01 00:00:00+00') AS extract_from,
    if(last_status = 'SUCCESS', 'FOUND', 'DEFAULT') AS origin
FROM due LEFT JOIN update_watermarks USING (tenant_id, source_type)
