WITH cells AS MATERIALIZED (
    SELECT
        row_id, batch_date, cleaned(product_code) AS product_code, cleaned(product_name) AS product_name,
        cleaned(brand) AS brand, cleaned(category) AS category, cleaned(subcategory) AS subcategory,
        greatest(money_in(cost_price), 0) AS cost_price, greatest(money_in(list_price), 0) AS list_price,
        cleaned(sku) AS sku, cleaned(barcode) AS barcode
    FROM product_feed
)
SELECT
    * REPLACE (coalesce(product_category_label(category), titled(category)) AS category),
    if(list_price = 0, 0, half_even(cost_price, list_price, 4))::DECIMAL(20, 4) AS price_ratio,
    if(list_price > cost_price, half_even(100 * list_price - 100 * cost_price, list_price, 2), 0)::DECIMAL(5, 2)
        AS margin_pct,
    list_price > cost_price AS price_valid,
    100 * list_price <= 105 * cost_price AS is_promotion
FROM cells
QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_date, product_code) AND product_code || product_name IS NOT NULL
