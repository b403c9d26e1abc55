WITH days AS (
    SELECT unnest(generate_series(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT
    strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, dayname(d) AS day_name,
    (dayofweek(d) + 1)::INT AS day_of_week, day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
    strftime(d, '%U')::INT + (dayname(date_trunc('year', d)) <> 'Sunday')::INT AS week_of_year,
    strftime(d, '%Y%m')::INT AS month_key, monthname(d) AS month_name, month(d)::INT AS month_of_year,
    quarter(d)::INT AS quarter_key, 'Q' || quarter(d) AS quarter_name, year(d)::INT AS year_key,
    strftime(d, '%Y-%m') AS year_month, isodow(d) > 5 AS is_weekend, holiday_name IS NOT NULL AS is_holiday,
    holiday_name, (year(d) + (month(d) > 9)::INT)::INT AS fiscal_year, (quarter(d) % 4 + 1)::INT AS fiscal_quarter
FROM (SELECT d, holiday_on(d) AS holiday_name FROM days)
