"""Incrementally load fact tables from streams of raw rows."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key
from tillhouse.operators.rows import (
    lookup,
    prune_for_join,
    aggregate_by,
    union_all,
    with_sql,
)
from tillhouse.operators.sizing import broadcast_if_small, materialized_in_pieces
from tillhouse.plans import facts
from tillhouse.plans.dimensions import can_attach_without_shuffle
from tillhouse.plans.facts import Fact, Vicinity
from tillhouse.plans.staging import STAGING_RULES, stage, stage_range_partitioned
from tillhouse.session import materialized, run_concurrently
from tillhouse.streaming.increments import run_stream
from tillhouse.warehouse.tables import PrepartitionedRows, Rows, Warehouse

_ROW_KEY = ["tenant_id", "batch_date", "row_id"]

# Row transitions in a micro-batch: staging insert or delete, fact table insert or delete, and rejection.
_TRANSITION_CONDITIONS = {
    "new": "is_staged AND NOT was_staged",
    "displaced": "was_staged AND NOT is_staged",
    "entering": "stands AND NOT was_loaded",
    "leaving": "was_loaded AND NOT stands",
    "refused": "is_staged AND NOT is_loadable",
}


def stream_fact(
    warehouse: Warehouse, fact: Fact, stream: DataFrame, every: str | None = None
) -> None:
    """Keep a fact table, its staging table and its error log entries equivalent to a full load of all rows so far."""
    run_stream(
        warehouse,
        fact.table,
        stream,
        lambda batch_df, _: apply_micro_batch(warehouse, fact, batch_df),
        every,
    )


def apply_micro_batch(warehouse: Warehouse, fact: Fact, batch_df: DataFrame) -> None:
    """Recompute the surviving rows for the keys in a micro-batch and write only the changes.

    An out-of-order row can supersede one that is already staged or loaded. Superseded rows are deleted from staging
    last, so a micro-batch retried after a failure can still determine what to delete from the other tables.
    """
    staging = warehouse.table(fact.source.staging_table)
    partitioned_df = stage_range_partitioned(batch_df, fact.source, fact.source.owner)
    is_prepartitioned = (
        partitioned_df is not None
        and not fact.has_lines
        and can_attach_without_shuffle(fact.dimensions, warehouse)
    )

    def prepare_write(df: DataFrame) -> Rows:
        return PrepartitionedRows(df) if is_prepartitioned else df

    with ExitStack() as stack:
        parts = _with_stored_matches(warehouse, fact, batch_df, partitioned_df, stack)
        parts = [_resolve_candidates(warehouse, fact, df) for df in parts]
        if fact.has_lines:
            parts = [stack.enter_context(materialized(union_all(parts)))]
        main_df, *other_dfs = (_with_survivor_flag(df, fact) for df in parts)
        candidates = union_all(
            [main_df, *(df.hint("rebalance", "tenant_id") for df in other_dfs)]
        )
        candidates = stack.enter_context(materialized_in_pieces(candidates))
        count_aggs = {
            name: f"COUNT_IF({condition})"
            for name, condition in _TRANSITION_CONDITIONS.items()
        }
        pruning_aggs = {
            "tenants": "COLLECT_SET(tenant_id)",
            "batches": "ARRAY(MIN(batch_date), MAX(batch_date))",
        }
        stats = aggregate_by(candidates, [], **count_aggs, **pruning_aggs).first()
        in_batches = F.col("tenant_id").isin(stats.tenants) & F.col(
            "batch_date"
        ).between(*stats.batches)
        changes = {
            name: candidates.filter(condition)
            for name, condition in _TRANSITION_CONDITIONS.items()
        }

        table, inserts = warehouse.table(fact.table), facts.enrich_fact_rows(
            changes["entering"], fact, warehouse
        )
        inserts, writes = prepare_write(with_sql(inserts, loaded_at="NOW()")), []
        if stats.leaving:
            delete_keys = changes["leaving"].select(
                month_key(fact.source.event_date).alias("month_key"), *fact.grain
            )
            writes.append(
                partial(
                    table.replace_matching,
                    delete_keys,
                    inserts,
                    span="month_key",
                    within=in_batches,
                )
            )
        elif stats.entering:
            writes.append(partial(table.append, inserts))
        if stats.refused and fact.logged_misses:
            writes.append(
                partial(
                    _append_new_errors, warehouse, fact, changes["refused"], in_batches
                )
            )
        if stats.new:
            writes.append(partial(staging.append, prepare_write(changes["new"])))
        run_concurrently(warehouse.spark, writes)
        if stats.displaced:
            superseded_keys = changes["displaced"].select(*_ROW_KEY)
            error_keys = with_sql(superseded_keys, source_table=f"'{fact.name}'")
            warehouse.table("error_log").replace_matching(error_keys, within=in_batches)
            staging.replace_matching(superseded_keys, within=in_batches)


def _with_stored_matches(
    warehouse: Warehouse,
    fact: Fact,
    batch_df: DataFrame,
    partitioned_df: DataFrame | None,
    stack: ExitStack,
) -> list[DataFrame]:
    """Stage the micro-batch and combine it with previously staged rows that share its keys.

    Each row gets a ``was_staged`` flag and ``loaded_row``, the ID of the fact row already loaded at its grain.
    Rows with new keys are returned first, and rows with existing keys as a second DataFrame. If ``partitioned_df``
    is given, rows with new keys are taken from it and need no further shuffle.
    """
    source = fact.source
    staging = warehouse.table(fact.source.staging_table)
    table = warehouse.table(fact.table)

    def mark_incoming(df: DataFrame) -> DataFrame:
        return with_sql(
            staging.layout.conform(with_sql(df, loaded_at="NOW()")), was_staged="FALSE"
        )

    incoming_df = mark_incoming(
        stage(batch_df, source) if partitioned_df is None else partitioned_df
    )
    if not (staging.is_written or table.is_written):
        return [with_sql(incoming_df, loaded_row="BIGINT(NULL)")]

    keys = stack.enter_context(materialized(facts.extract_fact_keys(batch_df, fact)))
    pruning_filters = Vicinity.of(keys, fact)
    staged_df = staging.read().filter(pruning_filters.keys)
    loaded_df = table.read().filter(pruning_filters.facts)
    stored_keys = prune_for_join(
        staged_df.select(*fact.key).union(loaded_df.select(*fact.key)), keys, fact.block
    )
    matched_keys = broadcast_if_small(
        stack.enter_context(materialized(keys.intersect(stored_keys)))
    )

    def filter_matched(df: DataFrame) -> DataFrame:
        return lookup(df, matched_keys, fact.key, how="left_semi")

    matched_df = mark_incoming(
        stage(facts.filter_by_fact_keys(batch_df, fact, matched_keys), source)
    )
    candidates = with_sql(filter_matched(staged_df), was_staged="TRUE").union(
        matched_df
    )
    return [
        with_sql(
            lookup(incoming_df, matched_keys, fact.key, how="left_anti"),
            loaded_row="BIGINT(NULL)",
        ),
        lookup(
            candidates, filter_matched(loaded_df), fact.grain, ["row_id AS loaded_row"]
        ),
    ]


def _resolve_candidates(warehouse: Warehouse, fact: Fact, df: DataFrame) -> DataFrame:
    """Resolve dimension keys for incoming and previously staged rows, flag their state and drop replayed duplicates.

    ``was_staged`` and ``was_loaded`` describe the state before the micro-batch, and ``is_staged`` the state after it.
    Each side has at most one row per grain key and batch, so the window partitions stay small.
    """
    source = fact.source
    grain_columns = ", ".join(fact.grain)
    dedup_order = ", ".join(STAGING_RULES[source.name].preference)
    window = f"PARTITION BY {grain_columns} ORDER BY batch_date, {dedup_order}, was_staged DESC"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    df = with_sql(
        facts.resolve_dimension_keys(df, fact, warehouse),
        was_loaded="row_id <=> loaded_row",
        is_staged=f"batch_date IS DISTINCT FROM LAG(batch_date) OVER ({window})",
        # A retried micro-batch can contain rows that it has already staged.
        is_copy=f"row_id <=> LAG(row_id) OVER ({window})",
        # A fact row loaded another way, such as from a file, matches no candidate and must not be replaced.
        is_open=f"ANY(loaded_row IS NULL OR row_id = loaded_row) OVER ({unbounded_window})",
    )
    return df.filter("NOT is_copy")


def _with_survivor_flag(df: DataFrame, fact: Fact) -> DataFrame:
    """Add the ``stands`` flag, marking the candidates that belong in the fact table.

    Facts with line items can have any number of rows per key, so they use an aggregate and join instead of a window.
    """
    winning_batch = f"{'MAX' if fact.later_replaces else 'MIN'}(IF(is_staged AND is_loadable, batch_date, NULL))"
    if fact.has_lines:
        df = lookup(
            df,
            aggregate_by(df, fact.key, winning_batch=winning_batch),
            fact.key,
            ["winning_batch"],
        )
    else:
        df = with_sql(
            df,
            winning_batch=f"{winning_batch} OVER (PARTITION BY {', '.join(fact.grain)})",
        )
    return with_sql(
        df,
        stands="is_open AND is_staged AND is_loadable AND batch_date = winning_batch",
    )


def _append_new_errors(
    warehouse: Warehouse, fact: Fact, refused: DataFrame, in_batches: Column
) -> None:
    error_log = warehouse.table("error_log")
    errors = facts.lookup_errors(refused, fact)
    join_keys = ["source_table", "missing", *_ROW_KEY]
    existing_errors = lookup(
        error_log.read().filter(in_batches), errors, join_keys, how="left_semi"
    )
    error_log.append(lookup(errors, existing_errors, join_keys, how="left_anti"))
