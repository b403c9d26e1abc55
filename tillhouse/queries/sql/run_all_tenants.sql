WITH written AS (
    SELECT 'stage_sales' AS job, histogram(tenant_id) AS rows_of FROM stage_sales
    UNION ALL SELECT 'stage_inventory', histogram(tenant_id) FROM stage_inventory
    UNION ALL SELECT 'stage_purchases', histogram(tenant_id) FROM stage_purchases
    UNION ALL SELECT 'stage_customers', histogram(tenant_id) FROM stage_customers
    UNION ALL SELECT 'stage_employees', histogram(tenant_id) FROM stage_employees
    UNION ALL SELECT 'stage_stores', histogram(tenant_id) FROM stage_stores
    UNION ALL SELECT 'log_lookup_errors', histogram(tenant_id) FROM log_lookup_errors
    UNION ALL SELECT 'load_fact_sales', histogram(tenant_id) FROM load_fact_sales
    UNION ALL SELECT 'load_fact_inventory', histogram(tenant_id) FROM load_fact_inventory
    UNION ALL SELECT 'load_fact_purchases', histogram(tenant_id) FROM load_fact_purchases
    UNION ALL SELECT 'load_dim_store', histogram(tenant_id) FROM load_dim_store
    UNION ALL SELECT 'load_dim_customer', histogram(tenant_id) FROM load_dim_customer
    UNION ALL SELECT 'load_dim_employee', histogram(tenant_id) FROM load_dim_employee
    UNION ALL SELECT 'refresh_sales_summary', histogram(tenant_id) FROM refresh_sales_summary
    UNION ALL SELECT 'refresh_inventory_alerts', histogram(tenant_id) FROM refresh_inventory_alerts
    UNION ALL SELECT 'refresh_customer_rfm', histogram(tenant_id) FROM refresh_customer_rfm
    UNION ALL SELECT 'refresh_employee_performance', histogram(tenant_id) FROM refresh_employee_performance
    UNION ALL SELECT 'refresh_purchase_summary', histogram(tenant_id) FROM refresh_purchase_summary
)
SELECT tenant_id, job, coalesce(rows_of[tenant_id], 0)::BIGINT AS row_count
FROM (SELECT *, unnest((SELECT list(tenant_id) FROM tenants WHERE is_active)) AS tenant_id FROM written)
UNION ALL SELECT 'SHARED', 'stage_products', count(*) FROM stage_products
UNION ALL SELECT 'SHARED', 'stage_suppliers', count(*) FROM stage_suppliers
UNION ALL SELECT 'SHARED', 'load_dim_date', count(*) FROM calendar_days
UNION ALL SELECT 'SHARED', 'load_dim_product', count(*) FROM load_dim_product
UNION ALL SELECT 'SHARED', 'load_dim_supplier', count(*) FROM load_dim_supplier
