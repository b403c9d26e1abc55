WITH versions AS (
    SELECT *, [product_name, brand, category, subcategory, cost_price::TEXT, list_price::TEXT, sku, barcode] AS tracked
    FROM stage_products
    QUALIFY brand IS NULL OR tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_code ORDER BY batch_date)
)
SELECT
    product_code, batch_date AS effective_date, product_name, coalesce(brand, 'Khác') AS brand, category, subcategory,
    cost_price, list_price, sku, barcode,
    lead(batch_date) OVER (PARTITION BY product_code ORDER BY batch_date) - 1 AS expiration_date,
    expiration_date IS NULL AS is_current
FROM versions
