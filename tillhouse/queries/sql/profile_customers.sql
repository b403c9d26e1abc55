WITH totals AS (
    SELECT
        tenant_id, batch_date, count(*)::DOUBLE AS "rows", sum(points)::DOUBLE AS total_points,
        coalesce(avg(nullif(age, 0)), 0) AS avg_age, coalesce(avg(nullif(points, 0)), 0) AS avg_points,
        count(*) FILTER (gender = 'Nam')::DOUBLE AS male, count(*) FILTER (gender = 'Nữ')::DOUBLE AS female,
        count(*) FILTER (gender IS NULL)::DOUBLE AS unknown_gender
    FROM stage_customers
    GROUP BY ALL
)
SELECT tenant_id, batch_date, metric, '' AS label, value
FROM totals UNPIVOT (value FOR metric IN ("rows", total_points, avg_age, avg_points, male, female, unknown_gender))
UNION ALL
SELECT tenant_id, batch_date, metric, label, count(*)
FROM stage_customers UNPIVOT (label FOR metric IN (loyalty_tier, customer_type))
GROUP BY ALL
