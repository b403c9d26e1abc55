"""Data mart refreshes, customer analytics and dashboard queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.marts import refresh_mart, score_churn
from tillhouse.jobs.runlog import run_logged
from tillhouse.layouts import LAYOUTS
from tillhouse.plans import customers, dashboards
from tillhouse.queries.workspace import AS_OF, get_derived_tables
from tillhouse.warehouse.access import register_views
from tillhouse.warehouse.tables import Warehouse


def _refresh_mart(
    spark: SparkSession, data_dir: str, mart: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the mart, log the refresh, and register the stored table as the tenant-scoped view ``v_<mart>``."""
    tables = get_derived_tables(spark, data_dir, as_of)
    warehouse = Warehouse.temporary(spark)
    inputs = tables.inputs_of(mart)
    run_logged(
        warehouse,
        LAYOUTS[mart].job,
        lambda: refresh_mart(warehouse, mart, as_of, tables=inputs),
    )
    tables[mart] = warehouse[mart]
    register_views(spark, tables, [f"v_{mart}"])
    return warehouse.business_rows(mart)


def refresh_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily sales mart by store, category and brand."""
    return _refresh_mart(spark, data_dir, "sales_summary")


def refresh_inventory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stock alert mart: latest stock, suggested order and days since last sale per store and product."""
    return _refresh_mart(spark, data_dir, "inventory_alerts")


def refresh_customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild the customer mart with recency, frequency and monetary (RFM) scores, segment and churn risk."""
    return _refresh_mart(spark, data_dir, "customer_rfm", as_of)


def refresh_employee_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily employee mart with sales, margin and best-selling product per employee."""
    return _refresh_mart(spark, data_dir, "employee_performance")


def refresh_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the purchasing mart by day, supplier, store and category, with fill rate and payment statuses."""
    return _refresh_mart(spark, data_dir, "purchase_summary")


def customer_purchase_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return RFM metrics for every customer, including those with no purchases."""
    return customers.purchase_history(
        get_derived_tables(spark, data_dir).inputs_of("customer_rfm"), as_of
    )


def approx_rfm_cutoffs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return approximate quintile cutoffs for each RFM metric, avoiding a per-tenant sort of customers."""
    return customers.approximate_cutoffs(
        customer_purchase_history(spark, data_dir, as_of)
    )


def predict_customer_churn(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each customer's probability of churn (no purchase in the last 90 days) from earlier purchases."""
    warehouse = Warehouse.temporary(spark)
    score_churn(warehouse, as_of, get_derived_tables(spark, data_dir))
    return warehouse["customer_churn"]


def dashboard_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's revenue, profit and order totals, daily trend and category breakdown."""
    return dashboards.sales(get_derived_tables(spark, data_dir))


def dashboard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's shortages by product, stock by store and average days of stock."""
    return dashboards.inventory(get_derived_tables(spark, data_dir))


def dashboard_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each tenant's segment sizes, spending per segment and heat map of recency by score."""
    return dashboards.customers(get_derived_tables(spark, data_dir, as_of))


def dashboard_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's revenue per employee, average order value and daily orders per employee."""
    return dashboards.employees(get_derived_tables(spark, data_dir))


def dashboard_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's purchase cost and order totals, cost per supplier and daily trend."""
    return dashboards.purchases(get_derived_tables(spark, data_dir))
