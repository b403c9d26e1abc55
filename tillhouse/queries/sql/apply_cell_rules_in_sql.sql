WITH cells AS MATERIALIZED (
    SELECT
        row_id, batch_date, cleaned(customer_code) AS customer_code, cleaned(city) AS town,
        name_in(full_name) AS full_name, phone_in(phone) AS phone, email_in(email) AS email,
        time_in(birth_date)::DATE AS birth_date, time_in(member_since)::DATE AS member_since,
        whole_in(points) AS points_whole, money_in(points) AS points_money
    FROM customer_feed
)
SELECT
    row_id, customer_code, titled(town) AS city, full_name, phone, email, birth_date, member_since,
    strftime(member_since, '%Y%m%d')::INT AS member_date_key, points_whole, points_money,
    greatest(year(batch_date) - year(birth_date) - (strftime(batch_date, '%m%d') < strftime(birth_date, '%m%d'))::INT,
        0)::INT AS age,
    if(batch_date - member_since BETWEEN 0 AND 36500, batch_date - member_since, 0)::INT AS tenure_days
FROM cells
