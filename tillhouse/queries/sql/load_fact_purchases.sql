SELECT
    tenant_id, order_number, product_code, line_number, row_id, order_date,
    strftime(order_date, '%Y%m%d')::INT AS date_key, store_code, supplier_code, quantity, unit_cost, total_cost,
    discount, total_cost - discount AS net_cost, tax, grn_number, grn_date, received_qty, received_date,
    quality_status, payment_status, payment_method, due_date, notes
FROM stage_purchases
SEMI JOIN load_dim_product USING (product_code)
SEMI JOIN load_dim_supplier USING (supplier_code)
SEMI JOIN load_dim_store USING (tenant_id, store_code)
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY tenant_id, order_number, product_code)
