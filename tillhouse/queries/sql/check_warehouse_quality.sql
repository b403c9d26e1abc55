WITH active AS (
    SELECT
        (SELECT count(DISTINCT store_code) FROM load_dim_store WHERE tenant_id = t.tenant_id) AS stores,
        (SELECT count(DISTINCT customer_code) FROM load_dim_customer WHERE tenant_id = t.tenant_id) AS customers,
        (SELECT count(DISTINCT employee_code) FROM load_dim_employee WHERE tenant_id = t.tenant_id) AS employees
    FROM tenants AS t
    WHERE is_active
), units (check_name, holds) AS (
    SELECT 'calendar', count(*) = 1 FROM calendar_days GROUP BY full_date
    UNION ALL SELECT 'product_current', count(*) FILTER (is_current) = 1 FROM load_dim_product GROUP BY product_code
    UNION ALL SELECT 'customer_current', count(*) FILTER (is_current) = 1
        FROM load_dim_customer GROUP BY tenant_id, customer_code
    UNION ALL SELECT 'product_dates', expiration_date IS NULL FROM load_dim_product WHERE is_current
    UNION ALL SELECT 'customer_dates', expiration_date IS NULL FROM load_dim_customer WHERE is_current
    UNION ALL SELECT 'product_price', cost_price BETWEEN 0 AND list_price FROM load_dim_product
    UNION ALL SELECT 'supplier_unique', count(*) = 1 FROM load_dim_supplier GROUP BY supplier_code
    UNION ALL SELECT 'store_unique', count(*) = 1 FROM load_dim_store GROUP BY tenant_id, store_code
    UNION ALL SELECT 'employee_unique', count(*) = 1 FROM load_dim_employee GROUP BY tenant_id, employee_code
    UNION ALL SELECT 'min_stores', stores >= 2 FROM active
    UNION ALL SELECT 'min_customers', customers >= 10 FROM active
    UNION ALL SELECT 'min_employees', employees >= 6 FROM active
), checks AS (
    SELECT unnest([
        'calendar', 'product_current', 'customer_current', 'product_dates', 'customer_dates', 'product_price',
        'supplier_unique', 'store_unique', 'employee_unique', 'min_stores', 'min_customers', 'min_employees'
    ]) AS check_name
)
SELECT check_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN units USING (check_name)
GROUP BY check_name
