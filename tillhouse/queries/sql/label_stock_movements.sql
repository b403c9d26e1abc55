WITH counts AS (SELECT cleaned(movement_type) AS spelling, count(*) AS row_count FROM inventory_feed GROUP BY ALL)
SELECT coalesce(spelling, '') AS value, coalesce(stock_movement_label(spelling), spelling) AS label, row_count
FROM counts
