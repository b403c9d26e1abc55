WITH totals AS (
    SELECT
        tenant_id, date_key, store_code, category, brand, sum(net) AS revenue, sum(profit) AS profit,
        sum(cost) AS cost, sum(discount) AS discount, count(DISTINCT invoice_number) AS orders,
        sum(quantity)::BIGINT AS quantity, sum(quantity * is_return::INT)::BIGINT AS returned_qty
    FROM load_fact_sales JOIN (FROM load_dim_product WHERE is_current) USING (product_code)
    GROUP BY ALL
)
SELECT
    totals.*,
    half_away(revenue, orders, 2)::DECIMAL(38, 2) AS avg_order_value,
    half_away(quantity, orders, 2)::DECIMAL(38, 2) AS avg_qty_per_order,
    if(revenue > 0, half_away(100 * profit, revenue, 4), 0) AS margin_pct,
    year_key, quarter_key, month_key
FROM totals JOIN calendar_days USING (date_key)
