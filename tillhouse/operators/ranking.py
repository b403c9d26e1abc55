"""Row numbers and running totals over groups too large for one task.

A window partitioned by tenant sorts each tenant in a single task. To avoid that, rows are first range-partitioned
by the sort order. Each range is numbered independently and then offset by the total of the preceding ranges, which
comes from an aggregate with about one row per range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], **groups: Sequence[str]
) -> DataFrame:
    """Add 1-based row numbers under a total ``order``. Each keyword maps an output column to its grouping columns."""
    return with_running_totals(rows, order, F.expr("1L"), groups)


def with_banded_row_numbers(
    rows: DataFrame,
    band_expr: str,
    order: Sequence[Column | str],
    **groups: Sequence[str],
) -> DataFrame:
    """Like :func:`with_row_numbers`, with ranges defined by ``band_expr``: SQL that is non-decreasing in ``order``.

    No sampling is needed, so this triggers no job, and later filters on grouping columns are pushed down to the scan.
    Each entry of ``groups`` costs one extra scan of the input, which suits views over stored tables.
    """
    result = banded = rows.withColumn("_band", F.expr(band_expr))
    for name, keys in groups.items():
        result = result.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*keys, "_band").orderBy(*order)),
        )
    for name, keys in groups.items():
        result = _add_range_offsets(
            result,
            name,
            banded.groupBy(*keys, "_band").agg(F.count("*").alias("_offset")),
        )
    return result.select(*rows.columns, *groups)


def with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    weight: Column | str,
    groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """For each entry of ``groups``, add the cumulative sum of ``weight`` within the group, including the current row.

    Grouping columns must not be null. Range boundaries are sampled, so the partitioned rows are materialized once
    to keep them stable. This call therefore triggers a job.
    """
    first_keys, *other_keys = groups.values()
    common_keys = [
        name for name in first_keys if all(name in keys for keys in other_keys)
    ]
    sliced = materialize(
        rows.repartitionByRange(*common_keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    result = sliced.repartition(*common_keys, "_slice")
    for name, keys in groups.items():
        window = (
            Window.partitionBy(*keys, "_slice")
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        result = result.withColumn(name, F.sum(weight).over(window))
    for name, keys in groups.items():
        result = _add_range_offsets(
            result,
            name,
            sliced.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_offset")),
        )
    return result.select(*rows.columns, *groups)


def _add_range_offsets(rows: DataFrame, column: str, totals: DataFrame) -> DataFrame:
    """Offset ``column`` by the sum of its group's preceding ranges. ``totals`` is (group keys..., range, total)."""
    *keys, range_col, total_col = totals.columns
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(range_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.withColumn(
        total_col, F.coalesce(F.sum(total_col).over(preceding_window), F.lit(0))
    )
    return (
        rows.join(offsets, [*keys, range_col])
        .withColumn(column, F.expr(f"{column} + {total_col}"))
        .drop(total_col)
    )
