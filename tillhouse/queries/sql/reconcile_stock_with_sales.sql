WITH tills AS (
    SELECT tenant_id, store_code, product_code, date_key, sum(quantity) AS units
    FROM load_fact_sales
    WHERE NOT is_return
    GROUP BY ALL
)
SELECT
    tenant_id, store_code, product_code, count(sold_qty) AS counted_days, sum(sold_qty)::BIGINT AS counted_units,
    coalesce(sum(units) FILTER (sold_qty IS NOT NULL), 0)::BIGINT AS till_units,
    count(*) FILTER (sold_qty <> coalesce(units, 0)) AS mismatch_days,
    sum(abs(sold_qty - coalesce(units, 0)))::BIGINT AS absolute_gap,
    coalesce(sum(units) FILTER (sold_qty IS NULL), 0)::BIGINT AS uncounted_units
FROM load_fact_inventory FULL JOIN tills USING (tenant_id, store_code, product_code, date_key)
GROUP BY ALL
HAVING counted_days > 0
