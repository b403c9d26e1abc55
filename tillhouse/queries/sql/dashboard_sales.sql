SELECT tenant_id, 'revenue' AS chart, '' AS label, sum(revenue) AS value FROM refresh_sales_summary GROUP BY ALL
UNION ALL
SELECT tenant_id, 'profit', '', sum(profit) FROM refresh_sales_summary GROUP BY ALL
UNION ALL
SELECT tenant_id, 'orders', '', sum(orders)::DECIMAL(38, 2) FROM refresh_sales_summary GROUP BY ALL
UNION ALL
SELECT tenant_id, 'revenue_by_day', date_key::TEXT, sum(revenue) FROM refresh_sales_summary GROUP BY ALL
UNION ALL
SELECT tenant_id, 'revenue_by_category', category, sum(revenue) FROM refresh_sales_summary GROUP BY ALL
