WITH below AS (
    SELECT
        tenant_id, customer_code, recency_days, frequency, monetary,
        rank() OVER (PARTITION BY tenant_id ORDER BY recency_days) - 1 AS r,
        rank() OVER (PARTITION BY tenant_id ORDER BY frequency) - 1 AS f,
        rank() OVER (PARTITION BY tenant_id ORDER BY monetary) - 1 AS m,
        greatest(count(*) OVER (PARTITION BY tenant_id) - 1, 1) AS peers
    FROM customer_purchase_history
), banded AS (
    SELECT *, list_transform(
        [half_away(r, peers, 4), half_away(f, peers, 4), half_away(m, peers, 4)],
        lambda p: greatest(ceil(5 * p), 1)::INT) AS bands
    FROM below
)
SELECT
    tenant_id, customer_code, recency_days, frequency, monetary,
    6 - bands[1] AS recency_score, bands[2] AS frequency_score, bands[3] AS monetary_score,
    recency_score + frequency_score + monetary_score AS rfm_score,
    (100 * recency_score + 10 * frequency_score + monetary_score)::TEXT AS grade,
    CASE WHEN grade ~ '[45]{3}' THEN 'Champions' WHEN grade ~ '[345][345].' THEN 'Loyal Customers'
        WHEN grade ~ '[345]..' THEN 'Potential Loyalists' WHEN grade ~ '2[345].' THEN 'At Risk'
        WHEN grade ~ '.[345].' THEN 'Can''t Lose Them' ELSE 'Lost Customers' END AS segment,
    CASE WHEN recency_days <= 14 THEN 0 WHEN recency_days <= 30 THEN 15 WHEN recency_days <= 60 THEN 30
        WHEN recency_days <= 90 THEN 50 WHEN recency_days <= 180 THEN 70 ELSE 90 END AS churn_risk
FROM banded
