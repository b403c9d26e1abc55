SELECT
    tenant_id, store_code, store_name,
    coalesce(arg_max(store_type, batch_date) OVER code, 'Cửa hàng truyền thống') AS store_type,
    address, ward, district, city, region, phone, email, manager_name, open_date, close_date, is_active,
    batch_date AS updated_date
FROM stage_stores
WINDOW code AS (PARTITION BY tenant_id, store_code)
QUALIFY batch_date = max(batch_date) OVER code
