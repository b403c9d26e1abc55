"""Load the staging, quarantine and extract tables from raw feeds."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.runlog import counting, now
from tillhouse.operators.rows import union_all
from tillhouse.plans.staging import (
    get_rejected_rows,
    find_rejections,
    get_validated_keys,
    stage,
    stage_split_by_uniqueness,
    stage_range_partitioned,
)
from tillhouse.plans.watermarks import filter_since_watermark
from tillhouse.session import materialize, materialized, run_concurrently
from tillhouse.sources.specs import Source
from tillhouse.warehouse.tables import PrepartitionedRows, Warehouse


def stage_feed(
    warehouse: Warehouse,
    source: Source,
    feed: DataFrame,
    clear_tenants: Collection[str] | None = None,
) -> list[DataFrame]:
    """Stage a feed, overwriting earlier loads of its batches. Return extracted, skipped and inserted row counts.

    With ``clear_tenants``, all staged rows of those tenants are replaced, and a shared table is fully overwritten.
    """
    table = warehouse.table(source.staging_table)
    loaded_at = F.lit(now())
    if split_dfs := stage_split_by_uniqueness(feed, source, source.batch):
        staged = PrepartitionedRows(
            union_all(split_dfs).withColumn("loaded_at", loaded_at)
        )
    elif (
        range_partitioned_df := stage_range_partitioned(feed, source, source.batch)
    ) is None:
        staged = stage(feed, source).withColumn("loaded_at", loaded_at)
    else:
        staged = PrepartitionedRows(
            range_partitioned_df.withColumn("loaded_at", loaded_at)
        )
    if clear_tenants is None:
        # Safe to broadcast: at most one row per tenant and day, regardless of feed size.
        batch_keys_df = F.broadcast(feed.select(*source.batch).distinct())
        change = table.replace_matching(batch_keys_df, staged, span="batch_date")
    else:
        change = table.replace_tenants(clear_tenants, staged)
    return _count_staging_rows(
        feed, change.added.filter(F.equal_null("loaded_at", loaded_at))
    )


def quarantine(warehouse: Warehouse, feeds: Mapping[Source, DataFrame]) -> None:
    """Quarantine the transaction rows rejected by staging, overwriting earlier entries for the same batches."""

    def build_rejected_rows(source: Source) -> DataFrame:
        with materialized(
            get_validated_keys(feeds[source], source)
        ) as validated_keys_df:
            return get_rejected_rows(
                feeds[source],
                source,
                materialize(find_rejections(validated_keys_df, source)),
            )

    rejected_dfs = run_concurrently(
        warehouse.spark, [partial(build_rejected_rows, source) for source in feeds]
    )
    batch_key_dfs = [
        feed.selectExpr(f"'{source.name}' AS source", *source.batch)
        for source, feed in feeds.items()
    ]
    table = warehouse.table("quarantine")
    table.replace_matching(
        union_all(batch_key_dfs).distinct(), union_all(rejected_dfs), span="batch_date"
    )


def extract_increment(
    warehouse: Warehouse, source: Source, feed: DataFrame
) -> list[DataFrame]:
    """Overwrite the source's extract table with the rows dated after the stored watermarks. Return row counts."""
    incremental_df = filter_since_watermark(feed, source, warehouse["watermarks"])
    return _count_staging_rows(
        feed, warehouse.table(f"{source.name}_extract").overwrite(incremental_df).added
    )


def _count_staging_rows(feed: DataFrame, inserted_df: DataFrame) -> list[DataFrame]:
    return [
        counting(feed, rows_extracted="1", rows_skipped="1"),
        counting(inserted_df, rows_inserted="1", rows_skipped="-1"),
    ]
