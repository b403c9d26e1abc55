SELECT row_id, field, number_in(cell) IS NOT NULL AS is_readable, whole_in(cell) AS whole, money_in(cell) AS money
FROM purchase_feed UNPIVOT INCLUDE NULLS (cell FOR field IN (quantity, unit_cost, discount, tax))
