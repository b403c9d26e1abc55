SELECT error_id, tenant_id, source_table, error_type, source_key, raw_data, batch_date, logged_at, is_resolved
FROM error_log
WHERE logged_at >= TIMESTAMPTZ '2025-04-02 00:00:00+00' AND NOT is_resolved
