WITH listed AS (
    SELECT 'product' AS dimension, 'SHARED' AS tenant_id, product_code AS code, batch_date, true AS is_active
    FROM stage_products
    UNION ALL SELECT 'customer', tenant_id, customer_code, batch_date, true FROM stage_customers
    UNION ALL SELECT 'supplier', 'SHARED', supplier_code, batch_date, true FROM stage_suppliers
    UNION ALL SELECT 'store', tenant_id, store_code, batch_date, is_active FROM stage_stores
    UNION ALL SELECT 'employee', tenant_id, employee_code, batch_date, is_active FROM stage_employees
), versions AS (
    SELECT 'product' AS dimension, 'SHARED' AS tenant_id, product_code AS code, effective_date
    FROM load_dim_product
    UNION ALL
    SELECT 'customer', tenant_id, customer_code, effective_date FROM load_dim_customer
), known_after AS (
    SELECT
        dimension, tenant_id, b.batch_date, code, min(l.batch_date) = b.batch_date AS is_new,
        max(l.batch_date) = b.batch_date AS is_listed, arg_max(is_active, l.batch_date) AS is_active
    FROM (SELECT DISTINCT dimension, tenant_id, batch_date FROM listed) AS b
    JOIN listed AS l USING (dimension, tenant_id)
    WHERE l.batch_date <= b.batch_date
    GROUP BY dimension, tenant_id, b.batch_date, code
), judged AS (
    SELECT k.*, k.dimension NOT IN ('product', 'customer') OR v.code IS NOT NULL AS changes
    FROM known_after AS k
    LEFT JOIN versions AS v
        ON (v.dimension, v.tenant_id, v.code, v.effective_date) = (k.dimension, k.tenant_id, k.code, k.batch_date)
)
SELECT
    dimension, tenant_id, batch_date,
    count(*) FILTER (is_new) AS rows_new,
    count(*) FILTER (is_listed AND NOT is_new AND changes) AS rows_updated,
    count(*) FILTER (is_listed AND NOT changes) AS rows_unchanged,
    count(*) FILTER (NOT is_listed) AS codes_absent,
    count(*) AS codes_after,
    count(*) FILTER (NOT is_active) AS inactive_after
FROM judged
GROUP BY ALL
