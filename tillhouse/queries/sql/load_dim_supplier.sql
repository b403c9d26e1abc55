SELECT
    supplier_code, supplier_name, contact_name, contact_title, phone, email, address, city,
    coalesce(first_value(country) OVER (code ORDER BY batch_date), 'Việt Nam') AS country,
    tax_code, payment_terms, min(batch_date) OVER code AS created_date, batch_date AS updated_date
FROM stage_suppliers
WINDOW code AS (PARTITION BY supplier_code)
QUALIFY batch_date = max(batch_date) OVER code
