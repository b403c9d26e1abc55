SELECT
    error_id, tenant_id, row_number() OVER (PARTITION BY tenant_id ORDER BY logged_at DESC, error_id DESC) AS list_rank,
    source_table, error_type, error_message, source_key, batch_date, logged_at,
    if(is_resolved, 'Resolved', 'Pending') AS status_label, resolved_by, resolved_at
FROM error_log
