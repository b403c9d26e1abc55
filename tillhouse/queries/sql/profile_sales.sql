SELECT
    tenant_id, count(*) AS row_count, min(sale_date) AS first_date, max(sale_date) AS last_date, sum(gross) AS gross,
    sum(discount) AS discount, sum(net) AS net, count(*) FILTER (is_return) AS return_rows,
    count(*) FILTER (is_high_value) AS high_value_rows, count(*) FILTER (is_discounted) AS discounted_rows,
    count(*) FILTER (is_online) AS online_rows, count(DISTINCT invoice_number) AS invoices,
    count(DISTINCT product_code) AS products, count(DISTINCT customer_code) AS customers,
    count(DISTINCT store_code) AS stores
FROM stage_sales
GROUP BY ALL
