WITH times AS (SELECT row_id, time_in(sale_date) AS parsed_at FROM sales_feed)
SELECT *, strftime(parsed_at, '%Y%m%d')::INT AS date_key FROM times
