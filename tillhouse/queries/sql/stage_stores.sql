WITH cells AS MATERIALIZED (
    SELECT
        row_id, tenant_id, batch_date, cleaned(store_code) AS store_code, cleaned(store_name) AS store_name,
        cleaned(store_type) AS store_type, cleaned(address) AS address, cleaned(ward) AS ward,
        cleaned(district) AS district, cleaned(city) AS city, cleaned(region) AS region, cleaned(phone) AS phone,
        cleaned(email) AS email, cleaned(manager_name) AS manager_name, time_in(open_date)::DATE AS open_date,
        time_in(close_date)::DATE AS close_date
    FROM store_feed
)
SELECT
    * REPLACE (coalesce(store_city_label(city), titled(city)) AS city),
    if(open_date IS NULL, NULL, greatest(batch_date - open_date, 0))::INT AS age_days,
    close_date IS NULL AS is_active
FROM cells
QUALIFY row_id = max(row_id) OVER (PARTITION BY tenant_id, batch_date, store_code)
    AND store_code || store_name || cells.city IS NOT NULL
