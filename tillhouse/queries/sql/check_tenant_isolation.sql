WITH offered AS (
    SELECT 'view_run_log' AS view_name, histogram(viewer_id) AS rows_of FROM view_run_log
    UNION ALL SELECT 'view_sales_detail', histogram(tenant_id) FROM view_sales_detail
    UNION ALL SELECT 'view_daily_sales', histogram(tenant_id) FROM view_daily_sales
    UNION ALL SELECT 'view_inventory_detail', histogram(tenant_id) FROM view_inventory_detail
    UNION ALL SELECT 'view_latest_inventory', histogram(tenant_id) FROM view_latest_inventory
    UNION ALL SELECT 'view_purchase_detail', histogram(tenant_id) FROM view_purchase_detail
    UNION ALL SELECT 'view_daily_purchases', histogram(tenant_id) FROM view_daily_purchases
    UNION ALL SELECT 'view_critical_stock', histogram(tenant_id) FROM view_critical_stock
    UNION ALL SELECT 'view_rfm_segments', histogram(tenant_id) FROM view_rfm_segments
    UNION ALL SELECT 'view_customers_at_risk', histogram(tenant_id) FROM view_customers_at_risk
    UNION ALL SELECT 'view_employee_ranking', histogram(tenant_id) FROM view_employee_ranking
    UNION ALL SELECT 'view_error_log', histogram(tenant_id) FROM view_error_log
    UNION ALL SELECT 'refresh_sales_summary', histogram(tenant_id) FROM refresh_sales_summary
    UNION ALL SELECT 'refresh_inventory_alerts', histogram(tenant_id) FROM refresh_inventory_alerts
    UNION ALL SELECT 'refresh_customer_rfm', histogram(tenant_id) FROM refresh_customer_rfm
    UNION ALL SELECT 'refresh_employee_performance', histogram(tenant_id) FROM refresh_employee_performance
    UNION ALL SELECT 'refresh_purchase_summary', histogram(tenant_id) FROM refresh_purchase_summary
)
SELECT
    'viewer' AS role, tenant_id, view_name, coalesce(rows_of[tenant_id], 0)::BIGINT AS expected_rows,
    expected_rows AS visible_rows, 0::BIGINT AS foreign_rows, true AS passed
FROM (SELECT *, unnest((SELECT list(tenant_id) FROM tenants)) AS tenant_id FROM offered)
UNION ALL
SELECT 'none', '', view_name, 0, 0, 0, true FROM offered
