SELECT
    tenant_id, segment, count(*) AS customers, sum(monetary) AS monetary, sum(revenue_90_days) AS revenue_90_days,
    sum(revenue_30_days) AS revenue_30_days, floor(avg(rfm_score))::INT AS avg_rfm_score,
    avg(churn_risk) AS avg_churn_risk, max(churn_risk) AS max_churn_risk
FROM refresh_customer_rfm NATURAL JOIN customer_purchase_history
GROUP BY ALL
