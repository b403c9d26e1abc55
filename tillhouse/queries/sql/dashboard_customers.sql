SELECT tenant_id, 'customers_by_segment' AS chart, segment AS label, '' AS sublabel, count(*)::DOUBLE AS value
FROM refresh_customer_rfm GROUP BY ALL
UNION ALL
SELECT tenant_id, 'avg_monetary_by_segment', segment, '', avg(monetary) FROM refresh_customer_rfm GROUP BY ALL
UNION ALL
SELECT tenant_id, 'heatmap', recency_days::TEXT, rfm_score::TEXT, count(*) FROM refresh_customer_rfm GROUP BY ALL
