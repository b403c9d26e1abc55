"""Reporting views. Each query registers its tenant-scoped view and returns the main columns for all tenants."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import layouts
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.facts import SALES
from tillhouse.queries.workspace import get_derived_tables
from tillhouse.warehouse.access import ADMINISTRATOR, register_views
from tillhouse.warehouse.isolation import audit_visibility


def _read_view(
    spark: SparkSession, data_dir: str, name: str, columns: str, *read_repeatedly: str
) -> DataFrame:
    tables = get_derived_tables(spark, data_dir).compute_once(*read_repeatedly)
    return (
        register_views(spark, tables, [name])
        .read(name, ADMINISTRATOR)
        .select(columns.split())
    )


def view_sales_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with calendar, product, store, customer and employee attributes."""
    columns = """tenant_id invoice_number product_code sale_date store_code customer_code employee_code quantity net
        profit is_return day_name year_month is_weekend is_holiday product_name brand category store_name store_type
        store_city region customer_name customer_type loyalty_tier employee_name job_title shift"""
    return _read_view(
        spark,
        data_dir,
        "v_sales_detail",
        columns,
        *(dimension.table for dimension in SALES.dimensions)
    )


def view_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per tenant, with distinct order counts, margin and returns."""
    columns = """tenant_id sale_date is_weekend is_holiday orders quantity gross net cost profit discount returned_qty
        returned_amount avg_order_value margin_pct"""
    return _read_view(spark, data_dir, "v_daily_sales", columns)


def view_inventory_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory snapshots with calendar, product and store attributes."""
    columns = """tenant_id store_code product_code snapshot_date opening_qty received_qty sold_qty closing_qty
        closing_value reorder_level days_of_stock stock_status movement_type month_key month_name product_name brand
        category store_name store_city region"""
    return _read_view(spark, data_dir, "v_inventory_detail", columns)


def view_latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory snapshot for each store and product."""
    columns = """tenant_id store_code product_code snapshot_date closing_qty closing_value reorder_level days_of_stock
        stock_status product_name brand category cost_price store_name store_city region"""
    return _read_view(spark, data_dir, "v_latest_inventory", columns)


def view_purchase_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase lines with calendar, product, supplier and store attributes."""
    columns = """tenant_id order_number product_code line_number order_date supplier_code store_code quantity
        received_qty net_cost tax payment_status quality_status due_date month_key quarter_key product_name brand
        category supplier_name contact_name supplier_city store_name store_city"""
    return _read_view(spark, data_dir, "v_purchase_detail", columns)


def view_daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily purchases per tenant, with fill rate and pending, paid and overdue amounts."""
    columns = """tenant_id order_date orders total_cost net_cost discount tax quantity received_qty fill_rate_pct
        pending_amount paid_amount overdue_amount"""
    return _read_view(spark, data_dir, "v_daily_purchases", columns)


def view_critical_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-stock and out-of-stock products per store, with the suggested reorder quantity."""
    columns = """tenant_id store_code product_code snapshot_date product_name category closing_qty reorder_level
        max_stock_level alert_level suggested_order_qty days_since_last_sale store_name store_city region"""
    return _read_view(spark, data_dir, "v_critical_stock", columns)


def view_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, spending, RFM score and churn risk per tenant and segment."""
    columns = """tenant_id segment customers monetary revenue_90_days revenue_30_days avg_rfm_score avg_churn_risk
        max_churn_risk"""
    return _read_view(spark, data_dir, "v_rfm_segments", columns)


def view_customers_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's customers at risk of churn, ranked by urgency, with contact details."""
    columns = """tenant_id customer_code list_rank full_name city loyalty_tier phone email last_purchase_date
        recency_days frequency monetary grade segment churn_risk"""
    return _read_view(spark, data_dir, "v_customers_at_risk", columns, "customer_rfm")


def view_employee_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily employee performance, ranked by revenue per tenant within each month and year."""
    columns = """tenant_id date_key employee_code full_name revenue orders top_product_name year_key month_key
        monthly_rank yearly_rank"""
    return _read_view(
        spark, data_dir, "v_employee_ranking", columns, "employee_performance"
    )


def view_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales mart with weekday, holiday and store attributes."""
    columns = """tenant_id full_date store_code category brand revenue profit orders quantity margin_pct month_name
        day_name is_weekend is_holiday store_name store_type store_city region"""
    return _read_view(spark, data_dir, "v_sales_summary", columns)


def view_inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock alert mart for all alert levels, with daily stock movements and store attributes."""
    columns = """tenant_id store_code product_code snapshot_date opening_qty received_qty sold_qty returned_qty
        adjusted_qty closing_qty alert_level alert_message suggested_order_qty month_name store_name store_city
        region"""
    return _read_view(spark, data_dir, "v_inventory_alerts", columns)


def view_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer mart with each customer's purchase history and current attributes."""
    columns = """tenant_id customer_code full_name city customer_type loyalty_tier points member_since grade segment
        churn_risk first_purchase_date last_purchase_date avg_order_value revenue_90_days revenue_30_days"""
    return _read_view(spark, data_dir, "v_customer_rfm", columns)


def view_employee_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee mart with month and weekday attributes."""
    columns = """tenant_id full_date employee_code full_name shift revenue orders margin_pct top_product_name month_key
        day_name day_of_week is_weekend"""
    return _read_view(spark, data_dir, "v_employee_performance", columns)


def view_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchasing mart with fiscal period and store attributes."""
    columns = """tenant_id full_date supplier_code store_code category supplier_name net_cost orders fill_rate_pct
        overdue_amount week_of_year fiscal_year fiscal_quarter store_name store_city"""
    return _read_view(spark, data_dir, "v_purchase_summary", columns)


def view_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's load history, including shared catalog loads, newest first."""
    columns = """viewer_id run_id list_rank tenant_id procedure_name status_label rows_processed rows_failed
        start_time duration_seconds"""
    return _read_view(spark, data_dir, "v_run_log", columns)


def view_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's load errors, newest first, with resolved or pending status."""
    columns = """error_id tenant_id list_rank source_table error_type error_message source_key batch_date logged_at
        status_label resolved_by resolved_at"""
    return _read_view(spark, data_dir, "v_error_log", columns)


def tenant_row_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the facts, dimensions and marts as tenant-scoped views and audit row visibility for each reader."""
    tables = get_derived_tables(spark, data_dir)
    tables.compute_once(*(dimension.table for dimension in DIMENSIONS)).compute_once(
        *layouts.FACTS
    )
    scoped_views = register_views(
        spark, tables, [*layouts.DIMENSIONS, *layouts.FACTS, *layouts.MARTS]
    )
    return audit_visibility(scoped_views, tables["tenants"])
