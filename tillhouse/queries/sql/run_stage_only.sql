WITH arrived (source, tenant_id, batch_date, is_staged) AS (
    SELECT 'sales', tenant_id, batch_date, row_id IN (SELECT row_id FROM stage_sales) FROM sales_feed
    UNION ALL
    SELECT 'inventory', tenant_id, batch_date, row_id IN (SELECT row_id FROM stage_inventory) FROM inventory_feed
    UNION ALL
    SELECT 'purchase', tenant_id, batch_date, row_id IN (SELECT row_id FROM stage_purchases) FROM purchase_feed
    UNION ALL
    SELECT 'customer', tenant_id, batch_date, row_id IN (SELECT row_id FROM stage_customers) FROM customer_feed
    UNION ALL
    SELECT 'employee', tenant_id, batch_date, row_id IN (SELECT row_id FROM stage_employees) FROM employee_feed
    UNION ALL
    SELECT 'store', tenant_id, batch_date, row_id IN (SELECT row_id FROM stage_stores) FROM store_feed
    UNION ALL
    SELECT 'product', 'SHARED', batch_date, row_id IN (SELECT row_id FROM stage_products) FROM product_feed
    UNION ALL
    SELECT 'supplier', 'SHARED', batch_date, row_id IN (SELECT row_id FROM stage_suppliers) FROM supplier_feed
)
SELECT
    source, tenant_id, batch_date, count(*) AS rows_read, count(*) FILTER (is_staged) AS rows_staged,
    count(*) FILTER (NOT is_staged) AS rows_filtered
FROM arrived
WHERE source IN ('product', 'supplier') OR tenant_id IN (SELECT tenant_id FROM tenants WHERE is_active)
GROUP BY ALL
