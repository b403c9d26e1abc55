SELECT
    s.tenant_id, invoice_number, s.product_code, row_id, batch_date, sale_date, quantity,
    p.effective_date AS product_effective_date, c.effective_date AS customer_effective_date,
    gross - discount AS net, quantity * cost_price::DECIMAL(38, 2) AS cost, gross - discount - cost AS profit,
    NOT p.is_current AS product_superseded
FROM stage_sales AS s
ASOF JOIN load_dim_product AS p ON p.product_code = s.product_code AND s.batch_date >= p.effective_date
ASOF LEFT JOIN load_dim_customer AS c
    ON c.tenant_id = s.tenant_id AND c.customer_code = s.customer_code AND s.batch_date >= c.effective_date
SEMI JOIN stage_stores AS st
    ON st.tenant_id = s.tenant_id AND st.store_code = s.store_code AND st.batch_date <= s.batch_date
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY s.tenant_id, invoice_number, s.product_code)
