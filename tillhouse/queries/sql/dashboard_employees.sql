SELECT tenant_id, 'revenue_by_employee' AS chart, employee_code AS label, '' AS sublabel, sum(revenue)::DOUBLE AS value
FROM refresh_employee_performance GROUP BY ALL
UNION ALL
SELECT tenant_id, 'avg_basket', '', '', avg(avg_order_value) FROM refresh_employee_performance GROUP BY ALL
UNION ALL
SELECT tenant_id, 'orders_by_day', date_key::TEXT, employee_code, orders FROM refresh_employee_performance
