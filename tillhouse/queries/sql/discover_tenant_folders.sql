WITH folders AS (
    SELECT
        split_part(file_path, '/', 1) AS tenant_id, count(*) AS file_count, sum(octet_length(content)) AS total_bytes,
        max(delivered_at) AS last_delivered_at, list(DISTINCT regexp_extract(file_path, '^[^/]+/([a-z]+)_', 1)) AS sent
    FROM drop_files
    WHERE file_path LIKE '%/%' AND file_path[1] NOT IN ('/', '.')
    GROUP BY ALL
)
SELECT
    tenant_id, tenant_name,
    CASE WHEN is_active THEN 'active' WHEN NOT is_active THEN 'inactive' ELSE 'unregistered' END AS state,
    coalesce(file_count, 0) AS file_count, coalesce(total_bytes, 0)::BIGINT AS total_bytes, last_delivered_at,
    coalesce(array_to_string(list_filter(
        ['customer', 'employee', 'inventory', 'purchase', 'sales', 'store'],
        lambda source: list_contains(sent, source) IS NOT TRUE), ','), '') AS missing_sources
FROM folders FULL JOIN tenants USING (tenant_id)
