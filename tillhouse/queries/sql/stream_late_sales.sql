WITH first_lines AS (
    SELECT row_id, (batch_date - sale_date)::INT AS delay
    FROM stage_sales
    QUALIFY batch_date = min(batch_date) OVER (PARTITION BY tenant_id, invoice_number, product_code)
), invalid AS (
    SELECT row_id, reason FROM quarantine_rejected_rows WHERE source = 'sales' AND reason <> 'DUPLICATE'
)
SELECT
    tenant_id, batch_date, count(*) AS rows_read, count(reason) AS invalid_rows,
    count(*) FILTER (reason IS NULL AND delay IS NULL) AS repeated_rows, count(delay) AS new_rows,
    count(*) FILTER (delay > 1) AS late_rows, max(delay) AS max_delay_days
FROM sales_feed LEFT JOIN first_lines USING (row_id) LEFT JOIN invalid USING (row_id)
GROUP BY ALL
