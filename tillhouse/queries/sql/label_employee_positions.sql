WITH counts AS (SELECT cleaned(job_title) AS spelling, count(*) AS row_count FROM employee_feed GROUP BY ALL)
SELECT coalesce(spelling, '') AS value, coalesce(position_label(spelling), titled(spelling)) AS label, row_count
FROM counts
