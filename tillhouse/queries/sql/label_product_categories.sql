WITH counts AS (SELECT cleaned(category) AS spelling, count(*) AS row_count FROM product_feed GROUP BY ALL)
SELECT coalesce(spelling, '') AS value, coalesce(product_category_label(spelling), titled(spelling)) AS label, row_count
FROM counts
