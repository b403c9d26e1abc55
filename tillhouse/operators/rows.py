"""DataFrame helpers for derived columns, deduplication, lookup joins and aggregation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialize


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown on the new columns. Use for expensive expressions.

    The optimizer inlines a projected expression into every filter that it pushes toward the scan, so each cell
    would be parsed several times. It cannot push a filter below the generator that produces the filter's columns.
    """
    other_cols = (f"`{name}`" for name in rows.columns if name not in columns)
    return rows.withColumns(dict(columns)).selectExpr(
        *other_cols, f"INLINE(ARRAY(STRUCT({', '.join(columns)})))"
    )


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order`` (SQL sort terms such as ``"row_id DESC"``).

    Spark plans this filter as a window group limit on both sides of the shuffle: each task emits one row per key,
    however many duplicates it read, and unused columns are still pruned.
    """
    row_number = F.expr(
        f"ROW_NUMBER() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    columns: Sequence[str] = (),
    *,
    how: str = "left",
    where: str = "TRUE",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``join_keys`` and ``where``, adding ``columns`` (names or aliased SQL).

    There is no broadcast hint, since every table except the calendar grows. Spark broadcasts the lookup table if
    its measured size is small, and otherwise splits skewed partitions. It skips the split when an upstream or
    downstream step shares the join's partitioning, so one join key is compared as binary, which no other step
    partitions by. The last string key is preferred, since strings need no conversion.
    """
    right_keys = [f"_their_{name}" for name in join_keys]
    right = lookup_df.selectExpr(
        *(f"{name} AS {alias}" for name, alias in zip(join_keys, right_keys)), *columns
    )
    string_keys = [
        name
        for name, (_, data_type) in zip(join_keys, right.dtypes)
        if data_type == "string"
    ]
    binary_key = (string_keys or join_keys)[-1]
    conditions = [
        (
            f"BINARY(STRING({name})) = BINARY(STRING({alias}))"
            if name == binary_key
            else f"{name} = {alias}"
        )
        for name, alias in zip(join_keys, right_keys)
    ]
    return rows.join(
        right, F.expr(" AND ".join([*conditions, f"({where})"])), how
    ).drop(*right_keys)


def prune_for_join(
    table: DataFrame, rows: DataFrame, block_sql: str, most_blocks: int = 2_000_000
) -> DataFrame:
    """Prefilter a large table to the rows that could join with ``rows``, without shuffling the table.

    ``block_sql`` lists SQL expressions that map many adjacent join keys to the same block. If ``rows`` has at most
    ``most_blocks`` blocks, they are broadcast as 8-byte hashes for a semi join; otherwise the table is left unfiltered.
    The subsequent join has the same result either way.
    """
    block_hash = F.expr(f"XXHASH64({block_sql})")
    blocks = materialize(rows.select(block_hash.alias("_block")).distinct())
    if blocks.count() > most_blocks:
        return table
    return table.join(F.broadcast(blocks), block_hash == F.col("_block"), "left_semi")


def covering_ranges(
    rows: DataFrame, column: str, block_sql: str, most_ranges: int = 64
) -> list[tuple]:
    """Return up to ``most_ranges`` (low, high) ranges that together cover all non-null values of ``column``.

    ``block_sql`` lists SQL expressions that map adjacent values to the same block. With few blocks, each gets its own
    range, so that an outlier does not widen a range to include everything in between.
    """
    non_null = rows.filter(f"{column} IS NOT NULL")
    blocks = aggregate_by(
        non_null,
        [f"XXHASH64({block_sql})"],
        low=f"MIN({column})",
        high=f"MAX({column})",
    )
    bounds = (
        blocks.select("low", "high").distinct().repartitionByRange(most_ranges, "low")
    )
    ranges = aggregate_by(
        with_sql(bounds, part="SPARK_PARTITION_ID()"),
        ["part"],
        low="MIN(low)",
        high="MAX(high)",
    )
    return sorted((low, high) for _, low, high in ranges.collect())


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda rows, df: rows.unionByName(df), dfs)


def with_sql(rows: DataFrame, **columns: str) -> DataFrame:
    """``withColumns`` for SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def aggregate_by(rows: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """``groupBy`` and ``agg`` for SQL expressions."""
    return rows.groupBy(*map(F.expr, by)).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
