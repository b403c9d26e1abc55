WITH totals AS (
    SELECT
        tenant_id, sale_date, is_weekend, is_holiday, count(DISTINCT invoice_number) AS orders,
        sum(quantity)::BIGINT AS quantity, sum(gross) AS gross, sum(net) AS net, sum(cost) AS cost,
        sum(profit) AS profit, sum(discount) AS discount, sum(quantity * is_return::INT)::BIGINT AS returned_qty,
        sum(net * is_return::INT) AS returned_amount
    FROM load_fact_sales JOIN calendar_days USING (date_key)
    GROUP BY ALL
)
SELECT
    *,
    half_away(net, orders, 2)::DECIMAL(38, 2) AS avg_order_value,
    if(net > 0, half_away(100 * profit, net, 4), 0) AS margin_pct
FROM totals
