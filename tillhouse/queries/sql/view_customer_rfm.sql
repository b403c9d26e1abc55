SELECT
    tenant_id, customer_code, full_name, coalesce(city, 'Khác') AS city, customer_type, loyalty_tier, points,
    member_since, grade, segment, churn_risk, first_purchase_date, last_purchase_date, avg_order_value,
    revenue_90_days, revenue_30_days
FROM refresh_customer_rfm
JOIN customer_purchase_history USING (tenant_id, customer_code)
JOIN load_dim_customer USING (tenant_id, customer_code)
WHERE is_current
