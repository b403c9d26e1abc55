"""Staging jobs and data profiling queries for the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.runlog import run_logged
from tillhouse.jobs.staging import quarantine, stage_feed
from tillhouse.layouts import LAYOUTS
from tillhouse.plans import profiles
from tillhouse.queries.workspace import get_derived_tables, warehouse_with
from tillhouse.sources import specs
from tillhouse.sources.feeds import InputFolder
from tillhouse.warehouse.tables import Warehouse


def _stage_transactions(
    spark: SparkSession, data_dir: str, source: specs.Source
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    feed_df = InputFolder(spark, data_dir).feed(source)
    run_logged(
        warehouse,
        LAYOUTS[source.staging_table].job,
        lambda: stage_feed(warehouse, source, feed_df),
    )
    return warehouse.business_rows(source.staging_table)


def _stage_listings(
    spark: SparkSession, data_dir: str, source: specs.Source
) -> DataFrame:
    return warehouse_with(spark, data_dir, staged=[source]).business_rows(
        source.staging_table
    )


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the first valid sales line per batch, invoice and product, with amounts and flags."""
    return _stage_transactions(spark, data_dir, specs.SALES)


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the last valid inventory snapshot per batch, store, product and day, with closing stock and alerts."""
    return _stage_transactions(spark, data_dir, specs.INVENTORY)


def stage_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the last valid purchase line per batch, order, product and line number, with costs."""
    return _stage_transactions(spark, data_dir, specs.PURCHASE)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each catalog snapshot, deduplicated by product, with price ratio, margin and promotion flags."""
    return _stage_listings(spark, data_dir, specs.PRODUCT)


def stage_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each supplier snapshot, cleaned and deduplicated by supplier."""
    return _stage_listings(spark, data_dir, specs.SUPPLIER)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each customer snapshot, deduplicated by customer, with age, membership years and loyalty tier."""
    return _stage_listings(spark, data_dir, specs.CUSTOMER)


def stage_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each employee snapshot, deduplicated by employee, with age, tenure and active status."""
    return _stage_listings(spark, data_dir, specs.EMPLOYEE)


def stage_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each store snapshot, deduplicated by store, with store age and open status."""
    return _stage_listings(spark, data_dir, specs.STORE)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine sales, inventory and purchase rows rejected in staging, with reasons so tenants can correct them."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    quarantine(
        warehouse, {source: inputs.feed(source) for source in specs.TRANSACTION_SOURCES}
    )
    return warehouse.business_rows("quarantine")


def profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged sales per tenant: row count, date range, amounts, flags and distinct codes."""
    return profiles.summarize_sales(get_derived_tables(spark, data_dir)["stg_sales"])


def profile_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged inventory per tenant: quantities, value, alert levels and coverage."""
    return profiles.summarize_inventory(
        get_derived_tables(spark, data_dir)["stg_inventory"]
    )


def profile_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged purchases per tenant: costs, quality and payment statuses, and distinct codes."""
    return profiles.summarize_purchases(
        get_derived_tables(spark, data_dir)["stg_purchase"]
    )


def profile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalog snapshot: average prices and margin, promotions, categories and brands."""
    return profiles.summarize_products(
        get_derived_tables(spark, data_dir)["stg_product"]
    )


def profile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each customer snapshot: age, gender, loyalty points, and distribution by tier and type."""
    return profiles.summarize_customers(
        get_derived_tables(spark, data_dir)["stg_customer"]
    )


def profile_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each employee snapshot: age, tenure, active counts, and the top ten positions and departments."""
    return profiles.summarize_employees(
        get_derived_tables(spark, data_dir)["stg_employee"]
    )


def approx_sales_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice, customer and product counts per tenant, monthly and overall, for very large loads."""
    return profiles.approximate_sales_distincts(
        get_derived_tables(spark, data_dir)["stg_sales"]
    )
