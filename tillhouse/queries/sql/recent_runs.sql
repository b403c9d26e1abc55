SELECT
    run_id, row_number() OVER (ORDER BY start_time DESC, run_id DESC) AS list_rank, tenant_id, procedure_name, status,
    rows_processed, start_time, end_time, duration_seconds, error_message
FROM run_log
QUALIFY list_rank <= 20
