SELECT
    tenant_id, order_number, product_code, line_number, row_id, order_date, store_code, supplier_code, quantity,
    received_qty, total_cost, net_cost, payment_status
FROM load_fact_purchases
