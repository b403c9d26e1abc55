WITH counted AS (
    FROM stage_sales QUALIFY batch_date = min(batch_date) OVER (PARTITION BY tenant_id, invoice_number, product_code)
)
SELECT
    tenant_id, sale_date, count(*) AS line_count, sum(quantity)::BIGINT AS quantity, sum(gross) AS gross,
    sum(discount) AS discount, sum(gross - discount) AS net, sum(quantity * is_return::INT)::BIGINT AS returned_qty
FROM counted
GROUP BY ALL
