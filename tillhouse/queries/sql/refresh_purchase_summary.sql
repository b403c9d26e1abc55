WITH totals AS (
    SELECT
        tenant_id, date_key, supplier_code, store_code, category, supplier_name, sum(total_cost) AS total_cost,
        sum(net_cost) AS net_cost, sum(discount) AS discount, sum(tax) AS tax, count(DISTINCT order_number) AS orders,
        sum(quantity)::BIGINT AS quantity, sum(received_qty)::BIGINT AS received_qty,
        sum(abs(received_qty - quantity))::BIGINT AS rejected_qty,
        sum(net_cost * (payment_status = 'Pending')::INT) AS pending_amount,
        sum(net_cost * (payment_status = 'Paid')::INT) AS paid_amount,
        sum(net_cost * (payment_status = 'Overdue')::INT) AS overdue_amount
    FROM load_fact_purchases
    JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
    JOIN load_dim_supplier USING (supplier_code)
    GROUP BY ALL
)
SELECT
    totals.* EXCLUDE (pending_amount, paid_amount, overdue_amount),
    half_away(net_cost, quantity, 2)::DECIMAL(38, 2) AS avg_unit_cost,
    half_away(100 * received_qty::HUGEINT, quantity, 4) AS fill_rate_pct,
    pending_amount, paid_amount, overdue_amount, year_key, quarter_key, month_key
FROM totals JOIN calendar_days USING (date_key)
