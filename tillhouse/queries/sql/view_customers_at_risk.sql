SELECT
    tenant_id, customer_code,
    row_number() OVER (PARTITION BY tenant_id ORDER BY churn_risk DESC, recency_days DESC, customer_code) AS list_rank,
    full_name, coalesce(city, 'Khác') AS city, loyalty_tier, phone, email, last_purchase_date, recency_days, frequency,
    monetary, grade, segment, churn_risk
FROM refresh_customer_rfm
NATURAL JOIN customer_purchase_history
JOIN load_dim_customer USING (tenant_id, customer_code)
WHERE churn_risk > 30 AND is_current
