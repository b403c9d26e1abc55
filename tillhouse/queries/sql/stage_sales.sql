WITH cells AS MATERIALIZED (
    SELECT
        row_id, tenant_id, batch_date, cleaned(invoice_number) AS invoice_number,
        greatest(whole_in(line_number), 1) AS line_number, time_in(sale_date) AS sold_at,
        cleaned(product_code) AS product_code, cleaned(store_code) AS store_code,
        cleaned(customer_code) AS customer_code, cleaned(employee_code) AS employee_code,
        whole_in(quantity) AS quantity, greatest(money_in(unit_price), 0) AS unit_price,
        greatest(money_in(discount), 0) AS discount, cleaned(payment_method) AS paid_by, cleaned(channel) AS sold_by,
        cleaned(sales_group) AS sold_as, cleaned(return_reason) AS return_reason, number_in(return_flag) AS flag
    FROM sales_feed
)
SELECT
    row_id, tenant_id, batch_date, invoice_number, line_number, sold_at::DATE AS sale_date, product_code, store_code,
    customer_code, employee_code, quantity, unit_price, discount,
    coalesce(sales_payment_label(paid_by), paid_by) AS payment_method,
    coalesce(sales_channel_label(sold_by), sold_by) AS channel,
    coalesce(sales_group_label(sold_as), 'Bán lẻ') AS sales_group,
    return_reason,
    quantity * unit_price::DECIMAL(38, 2) AS gross,
    greatest(gross - discount, 0) AS net,
    coalesce(flag <> 0, false) AS is_return,
    net > 10000000 AS is_high_value,
    discount > 0 AS is_discounted,
    channel IN ('Online', 'SOCIAL MEDIA') AS is_online
FROM cells
WHERE invoice_number || product_code || store_code IS NOT NULL AND sold_at > '2020-01-01' AND quantity > 0
QUALIFY row_id = min(row_id) OVER (PARTITION BY tenant_id, batch_date, invoice_number, product_code)
