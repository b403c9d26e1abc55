WITH cells AS (
    SELECT row_id, field, cleaned(cell) AS cleaned
    FROM customer_feed UNPIVOT INCLUDE NULLS (cell FOR field IN (customer_code, full_name, address, city))
)
SELECT *, titled(cleaned) AS title FROM cells
