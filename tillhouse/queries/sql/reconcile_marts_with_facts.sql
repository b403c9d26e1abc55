WITH entries (tenant_id, fact, job, money) AS (
    SELECT tenant_id, 'sales', 'stage_sales', net FROM stage_sales
    UNION ALL SELECT tenant_id, 'sales', 'load_fact_sales', net FROM load_fact_sales
    UNION ALL SELECT tenant_id, 'sales', 'refresh_sales_summary', revenue FROM refresh_sales_summary
    UNION ALL SELECT tenant_id, 'sales', 'refresh_employee_performance', revenue FROM refresh_employee_performance
    UNION ALL SELECT tenant_id, 'sales', 'refresh_customer_rfm', monetary FROM refresh_customer_rfm
    UNION ALL SELECT tenant_id, 'purchases', 'stage_purchases', net_cost FROM stage_purchases
    UNION ALL SELECT tenant_id, 'purchases', 'load_fact_purchases', net_cost FROM load_fact_purchases
    UNION ALL SELECT tenant_id, 'purchases', 'refresh_purchase_summary', net_cost FROM refresh_purchase_summary
    UNION ALL SELECT tenant_id, 'inventory', 'stage_inventory', stock_value FROM stage_inventory
    UNION ALL SELECT tenant_id, 'inventory', 'load_fact_inventory', closing_value FROM load_fact_inventory
    UNION ALL SELECT tenant_id, 'inventory', 'refresh_inventory_alerts', closing_value FROM refresh_inventory_alerts
), totals AS (
    SELECT tenant_id, fact, job, count(*) AS row_count, sum(money) AS amount FROM entries GROUP BY ALL
)
SELECT t.tenant_id, t.job, t.row_count, t.amount, t.amount - coalesce(f.amount, 0) AS difference
FROM totals AS t LEFT JOIN totals AS f ON f.tenant_id = t.tenant_id AND f.job = 'load_fact_' || t.fact
