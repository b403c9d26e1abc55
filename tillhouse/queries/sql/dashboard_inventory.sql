SELECT tenant_id, 'alert_count' AS chart, alert_level AS label, product_code AS sublabel, count(*)::DOUBLE AS value
FROM view_critical_stock GROUP BY ALL
UNION ALL
SELECT tenant_id, 'alert_stock', alert_level, product_code, sum(closing_qty) FROM view_critical_stock GROUP BY ALL
UNION ALL
SELECT tenant_id, 'stock_by_store', store_code, '', sum(closing_qty) FROM load_fact_inventory GROUP BY ALL
UNION ALL
SELECT tenant_id, 'avg_days_of_stock', '', '', avg(days_of_stock) FROM refresh_inventory_alerts GROUP BY ALL
