"""Queries that load the dimension tables and report on them."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.dimensions import (
    load_calendar,
    load_dimension,
    log_dimension_changes,
)
from tillhouse.jobs.maintenance import check_calendar, check_quality
from tillhouse.jobs.runlog import run_logged
from tillhouse.layouts import LAYOUTS
from tillhouse.operators.rows import aggregate_by, union_all
from tillhouse.plans import dimensions
from tillhouse.queries.workspace import get_derived_tables, warehouse_with
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.specs import MASTER_DATA_SOURCES
from tillhouse.warehouse.tables import Warehouse


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    staged = get_derived_tables(spark, data_dir)[dimension.source.staging_table]
    run_logged(
        warehouse,
        LAYOUTS[dimension.table].job,
        lambda: load_dimension(warehouse, dimension, staged),
    )
    return warehouse.business_rows(dimension.table)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and validate the shared date dimension. Returns each date with its count of staged sales lines."""
    warehouse = Warehouse.temporary(spark)
    run_logged(warehouse, LAYOUTS["dim_date"].job, lambda: load_calendar(warehouse))
    check_calendar(warehouse)
    sales_counts = aggregate_by(
        get_derived_tables(spark, data_dir)["stg_sales"],
        ["sale_date AS full_date"],
        sales_lines="COUNT(*)",
    )
    dim_date = warehouse["dim_date"]
    return dim_date.join(sales_counts, "full_date", "left").selectExpr(
        *dim_date.columns, "COALESCE(sales_lines, 0) AS sales_lines"
    )


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shared product dimension (SCD Type 2). Any change to a product creates a new version."""
    return _load_dimension(spark, data_dir, dimensions.PRODUCT)


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each tenant's customers (SCD Type 2). A change to contact details, type or tier creates a new version."""
    return _load_dimension(spark, data_dir, dimensions.CUSTOMER)


def load_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shared supplier dimension (SCD Type 1). The latest snapshot overwrites all attributes except country."""
    return _load_dimension(spark, data_dir, dimensions.SUPPLIER)


def load_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each tenant's stores (SCD Type 1), keeping the existing store type if the latest snapshot has none."""
    return _load_dimension(spark, data_dir, dimensions.STORE)


def load_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each tenant's employees (SCD Type 1). Employees who have left are marked inactive."""
    return _load_dimension(spark, data_dir, dimensions.EMPLOYEE)


def count_dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the number of new, updated, unchanged and missing dimension records for each master data snapshot."""
    warehouse = Warehouse.temporary(spark)
    log_dimension_changes(
        warehouse,
        get_derived_tables(spark, data_dir).prepare(
            *(source.staging_table for source in MASTER_DATA_SOURCES)
        ),
    )
    return warehouse["dimension_load_log"]


def dimension_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the version history of the products and customers that have changed."""
    tables = get_derived_tables(spark, data_dir).prepare(
        *(dimension.table for dimension in dimensions.SCD2_DIMENSIONS)
    )
    return union_all(
        [
            dimensions.version_history(tables, dimension)
            for dimension in dimensions.SCD2_DIMENSIONS
        ]
    )


def check_warehouse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six dimensions and run data quality checks on the stored tables. Returns the dimension check results."""
    warehouse = warehouse_with(
        spark, data_dir, dimensions=dimensions.DIMENSIONS, jobs=[load_calendar]
    )
    report = check_quality(warehouse, InputFolder(spark, data_dir)["tenants"])
    return report.filter("subject = 'dimensions'").drop("subject")
