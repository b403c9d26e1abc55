SELECT tenant_id, 'cost' AS chart, '' AS label, sum(total_cost) AS value FROM refresh_purchase_summary GROUP BY ALL
UNION ALL
SELECT tenant_id, 'orders', '', sum(orders)::DECIMAL(38, 2) FROM refresh_purchase_summary GROUP BY ALL
UNION ALL
SELECT tenant_id, 'cost_by_supplier', supplier_code, sum(total_cost) FROM refresh_purchase_summary GROUP BY ALL
UNION ALL
SELECT tenant_id, 'cost_by_day', date_key::TEXT, sum(total_cost) FROM refresh_purchase_summary GROUP BY ALL
