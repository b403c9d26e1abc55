SELECT
    t.tenant_id AS viewer_id, run_id, row_number() OVER (PARTITION BY t.tenant_id ORDER BY run_id DESC) AS list_rank,
    r.tenant_id, procedure_name,
    coalesce(MAP {'SUCCESS': 'Success', 'FAILED': 'Failed', 'RUNNING': 'Running'}[status], status) AS status_label,
    rows_processed, rows_failed, start_time, duration_seconds
FROM tenants AS t JOIN run_log AS r ON r.tenant_id IN (t.tenant_id, 'SHARED')
