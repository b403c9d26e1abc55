WITH updates AS (
    SELECT
        *, coalesce(end_time, start_time) AS updated_at,
        row_number() OVER (PARTITION BY tenant_id, source_type ORDER BY updated_at, run_id) AS turn
    FROM run_log
    WHERE source_type IS NOT NULL AND status IN ('RUNNING', 'SUCCESS', 'FAILED')
)
SELECT
    tenant_id, source_type,
    coalesce(arg_max(updated_at, turn) FILTER (status = 'SUCCESS'), TIMESTAMPTZ '2020-01-01 00:00:00+00') AS watermark,
    arg_max(status, turn) AS last_status,
    arg_max(updated_at, turn) AS last_run_at,
    arg_max(rows_extracted, turn) FILTER (status <> 'FAILED' OR turn = 1) AS rows_extracted,
    arg_max(duration_seconds, turn) AS duration_seconds,
    arg_max(error_message, turn) AS notes
FROM updates
GROUP BY ALL
