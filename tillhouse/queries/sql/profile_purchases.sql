SELECT
    tenant_id, count(*) AS row_count, min(order_date) AS first_date, max(order_date) AS last_date,
    sum(total_cost) AS total_cost, sum(discount) AS discount, sum(net_cost) AS net_cost, sum(tax) AS tax,
    sum(gross_cost) AS gross_cost,
    count(*) FILTER (quality_status = 'Passed') AS quality_passed,
    count(*) FILTER (quality_status = 'Failed') AS quality_failed,
    count(*) FILTER (quality_status = 'Pending') AS quality_pending,
    count(*) FILTER (payment_status = 'Paid') AS payment_paid,
    count(*) FILTER (payment_status = 'Pending') AS payment_pending,
    count(*) FILTER (payment_status = 'Overdue') AS payment_overdue,
    count(DISTINCT supplier_code) AS suppliers, count(DISTINCT product_code) AS products,
    count(DISTINCT store_code) AS stores, count(DISTINCT order_number) AS orders
FROM stage_purchases
GROUP BY ALL
