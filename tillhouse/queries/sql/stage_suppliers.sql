WITH cells AS MATERIALIZED (
    SELECT
        row_id, batch_date, cleaned(supplier_code) AS supplier_code, cleaned(supplier_name) AS supplier_name,
        cleaned(contact_name) AS contact_name, cleaned(contact_title) AS contact_title, cleaned(phone) AS phone,
        cleaned(email) AS email, cleaned(address) AS address, cleaned(city) AS city, cleaned(country) AS country,
        cleaned(tax_code) AS tax_code, cleaned(payment_terms) AS payment_terms
    FROM supplier_feed
)
SELECT * FROM cells
QUALIFY row_id = max(row_id) OVER (PARTITION BY batch_date, supplier_code)
    AND supplier_code || supplier_name IS NOT NULL
