"""Helpers that set up derived tables and temporary warehouses for queries."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.jobs.dimensions import load_dimension_from_feed
from tillhouse.jobs.staging import stage_feed
from tillhouse.plans.derived import DerivedTables
from tillhouse.plans.dimensions import Dimension
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.specs import Source
from tillhouse.warehouse.tables import Warehouse

# Default business date that queries use as the current date.
AS_OF = date(2025, 7, 1)


def get_derived_tables(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DerivedTables:
    """Return all tables as lazy query plans over the input feeds."""
    return DerivedTables(InputFolder(spark, data_dir), as_of)


def warehouse_with(
    spark: SparkSession,
    data_dir: str,
    *,
    staged: Iterable[Source] = (),
    dimensions: Iterable[Dimension] = (),
    jobs: Iterable[Callable[[Warehouse], object]] = (),
) -> Warehouse:
    """Create a temporary warehouse, then concurrently stage sources, load dimensions and run independent ``jobs``."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def make_stage_task(source: Source) -> Callable:
        return lambda: stage_feed(warehouse, source, inputs.feed(source))

    def make_load_task(dimension: Dimension) -> Callable:
        return lambda: load_dimension_from_feed(
            warehouse, dimension, inputs.feed(dimension.source)
        )

    run_concurrently(
        spark,
        [
            *map(make_stage_task, staged),
            *map(make_load_task, dimensions),
            *(partial(job, warehouse) for job in jobs),
        ],
    )
    return warehouse
