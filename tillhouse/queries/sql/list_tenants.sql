SELECT tenant_id, row_number() OVER (ORDER BY tenant_name, tenant_id) AS list_rank, tenant_name, is_active, created_at
FROM tenants
