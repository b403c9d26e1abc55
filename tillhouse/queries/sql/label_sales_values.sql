WITH counts AS (
    SELECT field, cleaned(cell) AS spelling, count(*) AS row_count
    FROM sales_feed UNPIVOT INCLUDE NULLS (cell FOR field IN (payment_method, channel, sales_group))
    GROUP BY ALL
)
SELECT
    field,
    coalesce(spelling, '') AS value,
    CASE field
        WHEN 'payment_method' THEN coalesce(sales_payment_label(spelling), spelling)
        WHEN 'channel' THEN coalesce(sales_channel_label(spelling), spelling)
        WHEN 'sales_group' THEN coalesce(sales_group_label(spelling), 'Bán lẻ')
    END AS label,
    row_count
FROM counts
