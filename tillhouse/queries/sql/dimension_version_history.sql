WITH all_versions AS (
    SELECT
        'product' AS dimension, 'SHARED' AS tenant_id, product_code AS code, effective_date, expiration_date, is_current
    FROM load_dim_product
    UNION ALL
    SELECT 'customer', tenant_id, customer_code, effective_date, expiration_date, is_current FROM load_dim_customer
)
SELECT
    dimension, tenant_id, code, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    min(effective_date) AS first_effective, max(effective_date) AS latest_effective,
    max(expiration_date) AS latest_expiration
FROM all_versions
GROUP BY ALL
HAVING versions > 1
