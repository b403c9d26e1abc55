"""Fact table loads and related reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.facts import backfill_sales, load_fact, log_errors, log_fact_loads
from tillhouse.jobs.runlog import run_logged
from tillhouse.layouts import LAYOUTS
from tillhouse.operators.rows import lookup
from tillhouse.plans import facts, reconciliation
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT, STORE
from tillhouse.queries.workspace import get_derived_tables, warehouse_with
from tillhouse.session import run_concurrently
from tillhouse.warehouse.tables import Warehouse


def _load_fact(spark: SparkSession, data_dir: str, fact: facts.Fact) -> DataFrame:
    warehouse = warehouse_with(
        spark, data_dir, staged=[fact.source], dimensions=fact.dimensions
    )
    staged_df = warehouse.in_pieces(fact.source.staging_table)
    run_logged(
        warehouse,
        LAYOUTS[fact.table].job,
        lambda: load_fact(warehouse, fact, staged_df),
    )
    return warehouse.business_rows(fact.table)


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged sales, deduplicated by invoice and product, with dimension lookups, cost and profit."""
    return _load_fact(spark, data_dir, facts.SALES)


def load_fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily inventory snapshots with stock values and status. Later records overwrite earlier ones."""
    return _load_fact(spark, data_dir, facts.INVENTORY)


def load_fact_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged purchase lines, skipping (order, product) keys already loaded by an earlier batch."""
    return _load_fact(spark, data_dir, facts.PURCHASES)


def backfill_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill sales facts using the dimension versions in effect on each load date, matching the nightly runs."""
    warehouse = warehouse_with(
        spark,
        data_dir,
        staged=[facts.SALES.source],
        dimensions=[PRODUCT, CUSTOMER, STORE],
    )
    run_logged(warehouse, "backfill_sales", lambda: backfill_sales(warehouse))
    product_exprs = [
        "effective_date AS product_effective_date",
        "NOT is_current AS product_superseded",
    ]
    sales_df = lookup(
        warehouse["fact_sales"],
        warehouse[PRODUCT.table],
        ["product_key"],
        product_exprs,
    )
    sales_df = lookup(
        sales_df,
        warehouse[CUSTOMER.table],
        ["customer_key"],
        ["effective_date AS customer_effective_date"],
    )
    return sales_df.select(
        """tenant_id invoice_number product_code row_id batch_date sale_date quantity product_effective_date
        customer_effective_date net cost profit product_superseded""".split()
    )


def log_lookup_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log staged sales and purchase lines that fail the product, store or supplier lookup."""
    tables = get_derived_tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def log_fact_errors(fact: facts.Fact) -> None:
        staged_df = tables[fact.source.staging_table]
        log_errors(
            warehouse,
            fact,
            staged_df,
            facts.resolve_dimension_keys(staged_df, fact, tables),
        )

    run_concurrently(
        spark,
        [partial(log_fact_errors, fact) for fact in (facts.SALES, facts.PURCHASES)],
    )
    errors_df = warehouse["error_log"].withColumnRenamed("source_table", "source")
    return errors_df.select(
        "source row_id missing tenant_id batch_date error_type source_key document_number raw_data".split()
    )


def count_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log inserted, updated, skipped and failed row counts per batch and fact table."""
    warehouse = Warehouse.temporary(spark)
    staging_tables = (fact.source.staging_table for fact in facts.FACTS)
    log_fact_loads(
        warehouse,
        get_derived_tables(spark, data_dir).prepare(
            *staging_tables, "dim_product", "dim_supplier", "dim_store"
        ),
    )
    return warehouse["fact_load_log"]


def reconcile_stock_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units sold between the inventory and sales facts, per store and product."""
    return reconciliation.reconcile_units_sold(
        get_derived_tables(spark, data_dir).prepare("fact_inventory", "fact_sales")
    )
