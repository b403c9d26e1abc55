WITH totals AS (
    SELECT
        tenant_id, batch_date, count(*)::DOUBLE AS "rows", count(*) FILTER (is_active)::DOUBLE AS active,
        count(*) FILTER (NOT is_active)::DOUBLE AS inactive, coalesce(avg(nullif(age, 0)), 0) AS avg_age,
        coalesce(avg(nullif(tenure_years, 0)), 0) AS avg_tenure_years
    FROM stage_employees
    GROUP BY ALL
)
SELECT tenant_id, batch_date, metric, '' AS label, value
FROM totals UNPIVOT (value FOR metric IN ("rows", active, inactive, avg_age, avg_tenure_years))
UNION ALL
SELECT tenant_id, batch_date, metric, label, count(*)
FROM stage_employees UNPIVOT (label FOR metric IN (gender, job_title, department))
GROUP BY tenant_id, batch_date, metric, label
QUALIFY rank() OVER (PARTITION BY tenant_id, batch_date, metric ORDER BY count(*) DESC, label) <= 10
