WITH facts AS (
    SELECT f.tenant_id, 'sales' AS fact, f.net AS amount, batch_date < '2025-06-01' AS is_early, true AS is_final
    FROM load_fact_sales AS f JOIN stage_sales USING (row_id)
    UNION ALL
    SELECT f.tenant_id, 'purchase', f.net_cost, true, true
    FROM load_fact_purchases AS f JOIN stage_purchases USING (row_id)
    WHERE batch_date < '2025-06-01'
    UNION ALL
    SELECT tenant_id, 'inventory', closing_value, false, true FROM load_fact_inventory
    UNION ALL
    SELECT tenant_id, 'inventory', (closing_qty + 2 * returned_qty) * unit_cost::DECIMAL(38, 2), true, false
    FROM stage_inventory
    SEMI JOIN load_dim_product USING (product_code)
    SEMI JOIN load_dim_store USING (tenant_id, store_code)
    WHERE batch_date < '2025-06-01'
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY tenant_id, store_code, product_code, snapshot_date)
), active AS (
    SELECT
        tenant_id, tenant_id = (SELECT min(tenant_id) FROM tenants WHERE is_active) AS is_chosen,
        unnest(['sales', 'inventory', 'purchase']) AS fact
    FROM tenants
    WHERE is_active
)
SELECT
    tenant_id, fact,
    count(*) FILTER (is_early) AS rows_before,
    count(*) FILTER (if(is_chosen, is_final, is_early)) AS rows_after,
    coalesce(sum(amount) FILTER (is_early), 0) AS amount_before,
    coalesce(sum(amount) FILTER (if(is_chosen, is_final, is_early)), 0) AS amount_after
FROM active LEFT JOIN facts USING (tenant_id, fact)
GROUP BY ALL
