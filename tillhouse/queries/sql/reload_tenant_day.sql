WITH facts AS (
    SELECT tenant_id, 'sales' AS fact, date_key, net AS amount FROM load_fact_sales
    UNION ALL SELECT tenant_id, 'inventory', date_key, closing_value FROM load_fact_inventory
    UNION ALL SELECT tenant_id, 'purchase', date_key, net_cost FROM load_fact_purchases
), busiest AS (
    SELECT tenant_id, date_key
    FROM load_fact_sales
    GROUP BY tenant_id, date_key
    QUALIFY rank() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, date_key) = 1
)
SELECT
    tenant_id, fact, b.date_key,
    count(*) FILTER (f.date_key = b.date_key) AS rows_deleted,
    coalesce(sum(amount) FILTER (f.date_key = b.date_key), 0) AS amount_deleted,
    count(*) FILTER (f.date_key <> b.date_key) AS rows_after_clear,
    count(amount) AS rows_after_reload
FROM (SELECT *, unnest(['sales', 'inventory', 'purchase']) AS fact FROM busiest) AS b
LEFT JOIN facts AS f USING (tenant_id, fact)
GROUP BY ALL
