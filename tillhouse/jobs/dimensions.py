"""Jobs that load the dimension tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tillhouse.jobs.runlog import counting
from tillhouse.operators.rows import lookup, union_all
from tillhouse.operators.sizing import range_partition
from tillhouse.plans import Tables
from tillhouse.plans.calendar import calendar
from tillhouse.plans.dimensions import (
    DIMENSIONS,
    SCD2_DIMENSIONS,
    Dimension,
    change_counts,
)
from tillhouse.plans.marts import is_materialized
from tillhouse.plans.staging import stage, stage_range_partitioned
from tillhouse.plans.tenants import filter_by_tenants
from tillhouse.warehouse.tables import WriteMetrics, PrepartitionedRows, Warehouse


def load_calendar(warehouse: Warehouse) -> list[DataFrame]:
    """Write the date dimension if it does not exist yet."""
    table = warehouse.table("dim_date")
    if table.is_written:
        return []
    return [
        counting(table.overwrite(calendar(warehouse.spark)).added, rows_inserted="1")
    ]


def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    staged: DataFrame,
    tenants: Collection[str] | None = None,
) -> list[DataFrame]:
    """Merge staged snapshots into the dimension table, preserving existing surrogate keys.

    If ``tenants`` is given, only their snapshots are merged and only their part of the table is rewritten. Returns
    counts of rows inserted (including new versions), updated (overwritten rows or closed versions) and deactivated.
    """
    table = warehouse.table(dimension.table)
    staged = filter_by_tenants(staged, tenants)
    if table.layout.partition_by and is_materialized(staged) and not table.is_written:
        merged = PrepartitionedRows(
            dimension.merge(
                range_partition(staged, dimension.changes.key, staged.count())
            )
        )
    else:
        merged = dimension.merge(staged, filter_by_tenants(table.read(), tenants))
    return _count_changes(table.replace_tenants(tenants, merged), dimension)


def load_dimension_from_feed(
    warehouse: Warehouse, dimension: Dimension, feed: DataFrame
) -> list[DataFrame]:
    """Load a raw feed like :func:`load_dimension`. An initial load cleans, merges and writes with one shuffle."""
    table = warehouse.table(dimension.table)
    source = dimension.source
    if (
        table.is_written
        or (partitioned := stage_range_partitioned(feed, source, source.owner)) is None
    ):
        return load_dimension(warehouse, dimension, stage(feed, source))
    return _count_changes(
        table.overwrite(PrepartitionedRows(dimension.merge(partitioned))), dimension
    )


def _count_changes(metrics: WriteMetrics, dimension: Dimension) -> list[DataFrame]:
    state_col, initial_state = (
        ("is_current", "TRUE")
        if dimension in SCD2_DIMENSIONS
        else ("updated_date", "created_date")
    )
    active_expr = "is_active" if "is_active" in dimension.changes.attributes else "TRUE"
    previous_cols = [f"{state_col} AS earlier_state", f"{active_expr} AS was_active"]
    joined = lookup(
        metrics.added, metrics.removed, [dimension.changes.surrogate_key], previous_cols
    )
    return [
        counting(
            joined,
            rows_inserted="earlier_state IS NULL",
            rows_updated=f"{state_col} <> COALESCE(earlier_state, {initial_state})",
            rows_deactivated=f"NOT {active_expr} AND was_active IS NOT FALSE",
        )
    ]


def log_dimension_changes(warehouse: Warehouse, tables: Tables) -> None:
    """Write the change counts for each snapshot in the staging ``tables`` to the dimension load log."""
    counts = [
        change_counts(tables[dimension.source.staging_table], dimension)
        for dimension in DIMENSIONS
    ]
    warehouse.table("dimension_load_log").overwrite(union_all(counts))
