WITH RECURSIVE listed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, customer_code ORDER BY batch_date) AS turn
    FROM stage_customers
), replayed AS (
    SELECT tenant_id, customer_code, turn, row_id AS current_row FROM listed WHERE turn = 1
    UNION ALL
    SELECT
        n.tenant_id, n.customer_code, n.turn,
        if(n.full_name <> c.full_name OR n.customer_type <> c.customer_type OR n.city <> c.city
            OR n.loyalty_tier <> c.loyalty_tier OR n.phone <> c.phone OR n.address <> c.address OR n.email <> c.email,
            n.row_id, c.row_id)
    FROM replayed AS r
    JOIN listed AS c ON c.row_id = r.current_row
    JOIN listed AS n ON n.tenant_id = r.tenant_id AND n.customer_code = r.customer_code AND n.turn = r.turn + 1
)
SELECT
    tenant_id, customer_code, batch_date AS effective_date, full_name, gender, birth_date, phone, email, address, city,
    customer_type, loyalty_tier, points, member_since,
    lead(batch_date) OVER (PARTITION BY tenant_id, customer_code ORDER BY batch_date) - 1 AS expiration_date,
    expiration_date IS NULL AS is_current
FROM listed
WHERE row_id IN (SELECT current_row FROM replayed)
