WITH cells AS MATERIALIZED (
    SELECT
        row_id, tenant_id, batch_date, cleaned(customer_code) AS customer_code, name_in(full_name) AS full_name,
        cleaned(gender) AS sex, time_in(birth_date)::DATE AS birth_date, phone_in(phone) AS phone,
        email_in(email) AS email, cleaned(address) AS address, cleaned(city) AS town, cleaned(customer_type) AS kind,
        greatest(whole_in(points), 0) AS points, time_in(member_since)::DATE AS member_since
    FROM customer_feed
)
SELECT
    row_id, tenant_id, batch_date, customer_code, full_name, gender_label(sex) AS gender, birth_date, phone, email,
    address,
    coalesce(customer_city_label(town), titled(town)) AS city,
    coalesce(customer_type_label(kind), 'Khách lẻ') AS customer_type,
    points,
    CASE WHEN points < 100000 THEN 'Bronze' WHEN points < 500000 THEN 'Silver' WHEN points < 2000000 THEN 'Gold'
        ELSE 'Platinum' END AS loyalty_tier,
    member_since,
    coalesce(year(batch_date) - year(birth_date) - (strftime(batch_date, '%m%d') < strftime(birth_date, '%m%d'))::INT,
        0)::INT AS age,
    least(greatest(4 * (batch_date - member_since) // 1461, 0), 50)::INT AS membership_years
FROM cells
QUALIFY row_id = max(row_id) OVER (PARTITION BY tenant_id, batch_date, customer_code)
    AND customer_code || full_name IS NOT NULL AND (birth_date > batch_date) IS NOT TRUE
