WITH counts AS (
    SELECT field, cleaned(cell) AS spelling, count(*) AS row_count
    FROM customer_feed UNPIVOT INCLUDE NULLS (cell FOR field IN (city, gender, customer_type))
    GROUP BY ALL
)
SELECT
    field,
    coalesce(spelling, '') AS value,
    CASE field
        WHEN 'city' THEN coalesce(customer_city_label(spelling), titled(spelling))
        WHEN 'gender' THEN gender_label(spelling)
        WHEN 'customer_type' THEN coalesce(customer_type_label(spelling), 'Khách lẻ')
    END AS label,
    row_count
FROM counts
