WITH cells AS MATERIALIZED (
    SELECT
        row_id, tenant_id, batch_date, cleaned(order_number) AS order_number,
        greatest(whole_in(line_number), 1) AS line_number, time_in(order_date) AS ordered_at,
        cleaned(store_code) AS store_code, cleaned(supplier_code) AS supplier_code,
        cleaned(product_code) AS product_code, greatest(whole_in(quantity), 1) AS quantity,
        greatest(money_in(unit_cost), 0) AS unit_cost, greatest(money_in(discount), 0) AS discount,
        greatest(money_in(tax), 0) AS tax, cleaned(grn_number) AS grn_number, time_in(grn_date)::DATE AS grn_date,
        whole_in(received_qty) AS received_qty, time_in(received_date)::DATE AS received_date,
        cleaned(quality_status) AS quality, cleaned(payment_status) AS payment, cleaned(payment_method) AS paid_by,
        time_in(due_date)::DATE AS due_date, cleaned(notes) AS notes
    FROM purchase_feed
)
SELECT
    row_id, tenant_id, batch_date, order_number, line_number, ordered_at::DATE AS order_date, store_code,
    supplier_code, product_code, quantity, unit_cost, discount, tax, grn_number, grn_date, received_qty, received_date,
    coalesce(quality_status_label(quality), quality) AS quality_status,
    coalesce(payment_status_label(payment), payment) AS payment_status,
    coalesce(purchase_payment_label(paid_by), paid_by) AS payment_method,
    due_date, notes,
    quantity * unit_cost::DECIMAL(38, 2) AS total_cost,
    greatest(total_cost - discount, 0) AS net_cost,
    net_cost + tax AS gross_cost
FROM cells
WHERE order_number || product_code || store_code IS NOT NULL AND ordered_at > '2020-01-01'
QUALIFY row_id = max(row_id) OVER (PARTITION BY tenant_id, batch_date, order_number, product_code, line_number)
