WITH counts AS (
    SELECT field, cleaned(cell) AS spelling, count(*) AS row_count
    FROM purchase_feed UNPIVOT INCLUDE NULLS (cell FOR field IN (payment_method, quality_status, payment_status))
    GROUP BY ALL
)
SELECT
    field,
    coalesce(spelling, '') AS value,
    CASE field
        WHEN 'payment_method' THEN coalesce(purchase_payment_label(spelling), spelling)
        WHEN 'quality_status' THEN coalesce(quality_status_label(spelling), spelling)
        WHEN 'payment_status' THEN coalesce(payment_status_label(spelling), spelling)
    END AS label,
    row_count
FROM counts
