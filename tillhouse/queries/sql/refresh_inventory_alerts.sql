WITH last_sales AS (
    SELECT tenant_id, store_code, product_code, max(sale_date) AS last_sale
    FROM load_fact_sales
    WHERE NOT is_return
    GROUP BY ALL
)
SELECT
    tenant_id, store_code, product_code, snapshot_date, product_name, category, brand, closing_qty, sold_qty,
    closing_value, reorder_level, 5 * reorder_level AS max_stock_level, days_of_stock, stock_status AS alert_level,
    'Sản phẩm [' || product_name || '] ' || CASE stock_status
        WHEN 'Out of Stock' THEN 'đã hết hàng tại cửa hàng. Cần nhập ngay!'
        WHEN 'Low' THEN format('sắp hết ({}). Cần nhập thêm.', reorder_level)
        WHEN 'Overstock' THEN format('quá tồn ({} > {}). Cần giảm nhập.', closing_qty, max_stock_level)
    END AS alert_message,
    if(closing_qty > reorder_level, 0, 2 * reorder_level - closing_qty) AS suggested_order_qty,
    if(sold_qty > 0, 0, snapshot_date - last_sale)::INT AS days_since_last_sale
FROM load_fact_inventory
JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
LEFT JOIN last_sales USING (tenant_id, store_code, product_code)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY tenant_id, store_code, product_code)
