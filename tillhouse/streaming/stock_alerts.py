"""Maintain live shortage alerts from the stream of raw inventory snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.rows import (
    any_of,
    keep_first_per_key,
    lookup,
    aggregate_by,
    with_sql,
)
from tillhouse.plans import facts
from tillhouse.plans.marts import IS_SHORTAGE, STOCK_ITEM_KEY, SUGGESTED_ORDER
from tillhouse.plans.staging import stage
from tillhouse.session import materialized
from tillhouse.streaming.increments import run_stream
from tillhouse.warehouse.tables import Warehouse

# Each tenant's state is hash-partitioned by store, so an update from one store rewrites only one bucket.
_NUM_STORE_BUCKETS = 16
_RECENCY_ORDER = ["snapshot_date", "batch_date", "row_id"]


def stream_stock_alerts(
    warehouse: Warehouse, stream: DataFrame, every: str | None = None
) -> None:
    """Keep ``live_stock_alerts`` up to date, raising alerts on shortages and clearing them when stock recovers."""
    run_stream(
        warehouse,
        "stock_alerts",
        stream,
        lambda batch_df, _: apply_micro_batch(warehouse, batch_df),
        every,
    )


def apply_micro_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert the current snapshot and refresh the alert for each item with a newer snapshot in the micro-batch.

    Snapshots without a shortage are stored too, so a late-arriving older snapshot cannot raise an alert. Snapshots
    are written after alerts, so a micro-batch retried after a failure finds the same items to update.
    """
    fact = facts.INVENTORY
    state_table = warehouse.table("standing_counts")
    loadable_df = facts.resolve_dimension_keys(
        stage(batch_df, fact.source), fact, warehouse
    ).filter("is_loadable")
    snapshots = with_sql(
        fact.measures(loadable_df),
        alert_level="stock_status",
        store_group=f"PMOD(XXHASH64(store_code), {_NUM_STORE_BUCKETS})",
    )
    latest_df = keep_first_per_key(
        state_table.layout.conform(snapshots),
        STOCK_ITEM_KEY,
        [f"{name} DESC" for name in _RECENCY_ORDER],
    )
    with materialized(latest_df) as incoming_df:
        tenant_buckets = aggregate_by(
            incoming_df, ["tenant_id"], groups="COLLECT_SET(store_group)"
        ).collect()
        partition_filter = any_of(
            (F.col("tenant_id") == tenant_id) & F.col("store_group").isin(buckets)
            for tenant_id, buckets in tenant_buckets
        )
        recency = f"STRUCT({', '.join(_RECENCY_ORDER)})"
        stored_df = state_table.read().filter(partition_filter)
        is_stale = f"{recency} <= stood"
        newer_df = lookup(
            incoming_df,
            stored_df,
            STOCK_ITEM_KEY,
            [f"{recency} AS stood"],
            how="left_anti",
            where=is_stale,
        )
        with materialized(newer_df) as updates:
            alerts = with_sql(
                updates.filter(IS_SHORTAGE), suggested_order_qty=SUGGESTED_ORDER
            )
            warehouse.table("live_stock_alerts").replace_matching(
                updates.select(*STOCK_ITEM_KEY), alerts, within=partition_filter
            )
            state_table.replace_matching(
                updates.select(*STOCK_ITEM_KEY), updates, within=partition_filter
            )
