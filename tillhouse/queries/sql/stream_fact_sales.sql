SELECT
    tenant_id, invoice_number, product_code, row_id, sale_date, store_code, customer_code, employee_code, quantity,
    gross, net, cost, profit, is_return
FROM load_fact_sales
