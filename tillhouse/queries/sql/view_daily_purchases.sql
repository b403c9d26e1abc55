WITH totals AS (
    SELECT
        tenant_id, order_date, count(DISTINCT order_number) AS orders, sum(total_cost) AS total_cost,
        sum(net_cost) AS net_cost, sum(discount) AS discount, sum(tax) AS tax, sum(quantity)::BIGINT AS quantity,
        sum(received_qty)::BIGINT AS received_qty,
        sum(net_cost * (payment_status = 'Pending')::INT) AS pending_amount,
        sum(net_cost * (payment_status = 'Paid')::INT) AS paid_amount,
        sum(net_cost * (payment_status = 'Overdue')::INT) AS overdue_amount
    FROM load_fact_purchases
    GROUP BY ALL
)
SELECT
    * EXCLUDE (pending_amount, paid_amount, overdue_amount),
    half_away(100 * received_qty::HUGEINT, quantity, 4) AS fill_rate_pct,
    pending_amount, paid_amount, overdue_amount
FROM totals
