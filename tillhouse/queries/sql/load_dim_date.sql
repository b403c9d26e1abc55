SELECT d.*, (SELECT count(*) FROM stage_sales WHERE sale_date = d.full_date) AS sales_lines
FROM calendar_days AS d
