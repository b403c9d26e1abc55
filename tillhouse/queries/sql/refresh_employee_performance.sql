WITH totals AS (
    SELECT
        tenant_id, date_key, employee_code, sum(net) AS revenue, sum(profit) AS profit,
        count(DISTINCT invoice_number) AS orders, sum(quantity)::BIGINT AS quantity,
        sum(quantity * is_return::INT)::BIGINT AS returned_qty
    FROM load_fact_sales
    GROUP BY ALL
), best_sellers AS (
    SELECT DISTINCT ON (tenant_id, date_key, employee_code)
        tenant_id, date_key, employee_code, product_code, sum(quantity)::BIGINT AS units
    FROM load_fact_sales
    WHERE NOT is_return
    GROUP BY tenant_id, date_key, employee_code, product_code
    ORDER BY units DESC, product_code
)
SELECT
    tenant_id, date_key, employee_code, full_name, job_title, department, shift, revenue, profit, orders, quantity,
    returned_qty,
    half_away(revenue, orders, 2)::DECIMAL(38, 2) AS avg_order_value,
    if(revenue > 0, half_away(100 * profit, revenue, 4), 0) AS margin_pct,
    product_code AS top_product_code, product_name AS top_product_name, units AS top_product_qty
FROM totals
JOIN load_dim_employee USING (tenant_id, employee_code)
LEFT JOIN best_sellers USING (tenant_id, date_key, employee_code)
LEFT JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
