WITH counts AS (
    SELECT field, cleaned(cell) AS spelling, count(*) AS row_count
    FROM employee_feed UNPIVOT INCLUDE NULLS (cell FOR field IN (department, shift))
    GROUP BY ALL
)
SELECT
    field,
    coalesce(spelling, '') AS value,
    CASE field
        WHEN 'department' THEN coalesce(department_label(spelling), titled(spelling))
        WHEN 'shift' THEN coalesce(shift_label(spelling), titled(spelling))
    END AS label,
    row_count
FROM counts
