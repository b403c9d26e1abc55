WITH totals AS (
    SELECT
        tenant_id, customer_code, DATE '2025-07-01' AS today,
        coalesce(min(sale_date), '2025-07-01') AS first_purchase_date,
        coalesce(max(sale_date), '2025-07-01') AS last_purchase_date,
        count(DISTINCT invoice_number) AS frequency,
        coalesce(sum(net), 0) AS monetary,
        coalesce(sum(net) FILTER (sale_date >= '2025-04-02'), 0) AS revenue_90_days,
        coalesce(sum(net) FILTER (sale_date >= '2025-06-01'), 0) AS revenue_30_days
    FROM load_dim_customer LEFT JOIN (FROM load_fact_sales WHERE NOT is_return) USING (tenant_id, customer_code)
    WHERE is_current
    GROUP BY ALL
)
SELECT
    tenant_id, customer_code, first_purchase_date, last_purchase_date,
    (today - last_purchase_date)::INT AS recency_days, (today - first_purchase_date)::INT AS lifetime_days,
    frequency, monetary, if(frequency > 0, half_away(monetary, frequency, 2), 0)::DECIMAL(38, 2) AS avg_order_value,
    revenue_90_days, revenue_30_days
FROM totals
