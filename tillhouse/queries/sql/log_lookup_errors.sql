SELECT
    'sales' AS source, row_id, 'product' AS missing, tenant_id, batch_date, 'DIMENSION_NOT_FOUND' AS error_type,
    product_code AS source_key, invoice_number AS document_number
FROM stage_sales ANTI JOIN load_dim_product USING (product_code)
UNION ALL
SELECT 'sales', row_id, 'store', tenant_id, batch_date, 'STORE_NOT_FOUND', store_code, invoice_number
FROM stage_sales ANTI JOIN load_dim_store USING (tenant_id, store_code)
UNION ALL
SELECT 'purchase', row_id, 'product', tenant_id, batch_date, 'DIMENSION_NOT_FOUND', product_code, order_number
FROM stage_purchases ANTI JOIN load_dim_product USING (product_code)
UNION ALL
SELECT 'purchase', row_id, 'supplier', tenant_id, batch_date, 'DIMENSION_NOT_FOUND', product_code, order_number
FROM stage_purchases SEMI JOIN load_dim_product USING (product_code) ANTI JOIN load_dim_supplier USING (supplier_code)
