SELECT
    batch_date, count(*) AS row_count,
    coalesce(avg(nullif(cost_price, 0)), 0) AS avg_cost_price,
    coalesce(avg(nullif(list_price, 0)), 0) AS avg_list_price,
    coalesce(avg(nullif(margin_pct, 0)), 0) AS avg_margin_pct,
    count(*) FILTER (price_valid) AS valid_prices, count(*) FILTER (is_promotion) AS promotions,
    count(DISTINCT category) AS categories, count(DISTINCT brand) AS brands
FROM stage_products
GROUP BY ALL
