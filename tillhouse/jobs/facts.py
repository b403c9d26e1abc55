"""Jobs that load, backfill and repair the fact tables."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import translate
from tillhouse.functions.dates import month_key
from tillhouse.jobs.runlog import counted, counting, now
from tillhouse.operators.rows import (
    lookup,
    prune_for_join,
    aggregate_by,
    union_all,
    with_sql,
)
from tillhouse.operators.sizing import (
    broadcast_if_small,
    exceeds_single_task,
    range_partition,
    is_broadcastable,
    materialized_in_pieces,
    count_input_rows,
)
from tillhouse.plans import Tables, facts
from tillhouse.plans.dimensions import can_attach_without_shuffle
from tillhouse.plans.facts import FACTS, Fact, Vicinity
from tillhouse.plans.marts import is_materialized
from tillhouse.session import materialized, run_concurrently
from tillhouse.warehouse.tables import WriteMetrics, PrepartitionedRows, Rows, Warehouse

# Each file is a separate batch; these columns define the load order.
FILE_ORDER_COLUMNS = ("delivered_at", "source_file")


class _LoadCandidates(NamedTuple):
    """A load's input rows, before and after resolving required dimension keys. Both are cheap to reread."""

    staged: DataFrame
    resolved: DataFrame
    row_count: int | None


@contextmanager
def _prepare_candidates(
    warehouse: Warehouse, fact: Fact, staged: DataFrame
) -> Iterator[_LoadCandidates]:
    """Resolve dimension keys and materialize the result for reuse.

    Large materialized inputs are reread from staging instead, as repeating broadcast joins costs less than a copy.
    """
    resolved = facts.resolve_dimension_keys(staged, fact, warehouse)
    if (
        is_materialized(staged)
        and exceeds_single_task(row_count := staged.count())
        and can_attach_without_shuffle(fact.required, warehouse)
    ):
        yield _LoadCandidates(staged, resolved, row_count)
    else:
        with materialized_in_pieces(resolved) as resolved_copy:
            yield _LoadCandidates(
                resolved_copy, resolved_copy, count_input_rows(resolved_copy)
            )


def load_fact(
    warehouse: Warehouse,
    fact: Fact,
    staged: DataFrame,
    load_time: datetime | None = None,
    provisional: Column | None = None,
) -> list[DataFrame]:
    """Load complete staged batches into the fact table and replace their error log entries.

    Written rows are stamped with ``load_time``, which defaults to now. Existing rows from these batches that match
    the ``provisional`` condition are recomputed. Returns counts of inserted, failed and already loaded rows.
    Already loaded rows count as updated for upserted facts and as skipped otherwise.
    """
    matched_col = "rows_updated" if fact.later_replaces else "rows_skipped"
    with _prepare_candidates(warehouse, fact, staged) as candidates:
        if fact.later_replaces:
            _require_unique_keys(candidates.staged, fact)
        steps = [
            partial(
                _merge_candidates,
                warehouse,
                fact,
                candidates,
                load_time or now(),
                provisional,
            ),
            partial(
                counted,
                candidates.resolved,
                **{matched_col: "is_loadable", "rows_failed": fact.error_count},
            ),
            partial(
                log_errors, warehouse, fact, candidates.staged, candidates.resolved
            ),
        ]
        metrics, candidate_counts, _ = run_concurrently(warehouse.spark, steps)
    return [
        candidate_counts,
        counting(metrics.added, **{"rows_inserted": "1", matched_col: "-1"}),
        counting(metrics.removed, **{"rows_inserted": "-1", matched_col: "1"}),
    ]


def _require_unique_keys(staged: DataFrame, fact: Fact) -> None:
    """Raise if a batch contains duplicate keys, which would make the upsert ambiguous.

    Full keys are compared only if duplicate hashes are found.
    """
    key_cols = ["batch_date", *fact.grain]
    if (
        aggregate_by(staged, [f"XXHASH64({', '.join(key_cols)})"], copies="COUNT(*)")
        .filter("copies > 1")
        .isEmpty()
    ):
        return
    duplicate = (
        aggregate_by(staged, key_cols, copies="COUNT(*)").filter("copies > 1").first()
    )
    if duplicate:
        raise ValueError(
            f"a staged {fact.name} batch holds a key more than once: {duplicate.asDict()}"
        )


def merge_rows(warehouse: Warehouse, fact: Fact, staged: DataFrame) -> WriteMetrics:
    """Insert loadable rows that are not yet in the table, or upsert them if ``fact.later_replaces`` is set."""
    with _prepare_candidates(warehouse, fact, staged) as candidates:
        return _merge_candidates(warehouse, fact, candidates, now())


def read_overlapping_facts(
    warehouse: Warehouse, fact: Fact, incoming: DataFrame
) -> DataFrame:
    """Read a subset of the fact table that includes every row sharing a key with ``incoming``, regardless of age.

    The scan is pruned to the keys' :class:`Vicinity`, and only rows in matching key blocks are shuffled downstream.
    """
    table = warehouse.table(fact.table)
    if not table.is_written:
        return table.read()
    return prune_for_join(
        table.read().filter(Vicinity.of(incoming, fact).facts), incoming, fact.block
    )


def _merge_candidates(
    warehouse: Warehouse,
    fact: Fact,
    offer: _LoadCandidates,
    load_time: datetime,
    provisional: Column | None = None,
) -> WriteMetrics:
    table = warehouse.table(fact.table)
    existing = read_overlapping_facts(warehouse, fact, offer.staged)
    with ExitStack() as stack:
        delete_keys = delete_filter = None
        if provisional is not None and not fact.later_replaces:
            join_keys = [*fact.grain, "batch_date", "row_id"]
            stale_rows = lookup(
                existing.filter(provisional), offer.staged, join_keys, how="left_semi"
            )
            delete_keys, delete_filter = (
                _materialize_keys(stale_rows.select("month_key", *fact.grain), stack),
                provisional,
            )
            existing = lookup(existing, delete_keys, fact.grain, how="left_anti")
        matched = (
            _find_rows_with_matching_keys(existing, offer.staged, fact, stack)
            if table.is_written
            else existing
        )
        eligible = facts.filter_not_loaded(
            offer.resolved.filter("is_loadable"), fact, matched
        )
        if fact.later_replaces and table.is_written:
            updates = lookup(eligible, matched, fact.grain, how="left_semi")
            month_col = month_key(fact.source.event_date).alias("month_key")
            delete_keys = _materialize_keys(
                updates.select(month_col, *fact.grain), stack
            )
        fact_rows = _build_fact_rows(
            warehouse, fact, eligible, offer.row_count, load_time, stack
        )
        if delete_keys is None:
            return table.append(fact_rows)
        return table.replace_matching(
            delete_keys, fact_rows, span="month_key", within=delete_filter
        )


def _materialize_keys(keys: DataFrame, stack: ExitStack) -> DataFrame:
    """Materialize the keys so that they can be broadcast if small enough."""
    return broadcast_if_small(stack.enter_context(materialized(keys)))


def _find_rows_with_matching_keys(
    existing: DataFrame, incoming: DataFrame, fact: Fact, stack: ExitStack
) -> DataFrame:
    """Return the grain and batch date of existing rows that share a key with ``incoming``. Only keys are shuffled."""
    return _materialize_keys(
        lookup(
            existing.select(*fact.grain, "batch_date"),
            incoming,
            fact.key,
            how="left_semi",
        ),
        stack,
    )


def _build_fact_rows(
    warehouse: Warehouse,
    fact: Fact,
    eligible: DataFrame,
    row_count: int | None,
    load_time: datetime,
    stack: ExitStack,
    on_day: str | None = None,
) -> Rows:
    """Deduplicate and enrich the eligible rows into fact rows. ``row_count`` is an estimate of the input size."""
    deduplicated = _deduplicate_by_grain(eligible, fact, row_count, stack)
    fact_rows = facts.enrich_fact_rows(
        deduplicated, fact, warehouse, on_day
    ).withColumn("loaded_at", F.lit(load_time))
    return (
        PrepartitionedRows(fact_rows)
        if can_attach_without_shuffle(fact.dimensions, warehouse, on_day)
        else fact_rows
    )


def _deduplicate_by_grain(
    df: DataFrame, fact: Fact, row_count: int | None, stack: ExitStack
) -> DataFrame:
    """Deduplicate rows at the fact's grain. For large loads, only rows with possibly conflicting keys are shuffled."""
    batch_order = FILE_ORDER_COLUMNS if _is_file_sourced(df) else ["batch_date"]

    def deduplicate(candidates: DataFrame, estimated_rows: int | None) -> DataFrame:
        return facts.deduplicate_facts(
            range_partition(candidates, fact.key_order, estimated_rows),
            fact,
            batch_order,
        )

    if exceeds_single_task(row_count):
        conflicting_keys = stack.enter_context(
            materialized(facts.find_conflicting_keys(df, fact))
        )
        if is_broadcastable(conflicting_keys):
            join_conflicts = partial(
                df.join,
                F.broadcast(conflicting_keys),
                F.xxhash64(*fact.key) == F.col("key_hash"),
            )
            return join_conflicts("left_anti").union(
                deduplicate(
                    join_conflicts("left_semi"), 2 * count_input_rows(conflicting_keys)
                )
            )
    return deduplicate(df, row_count)


def log_errors(
    warehouse: Warehouse, fact: Fact, staged: DataFrame, resolved: DataFrame
) -> None:
    """Replace the staged batches' error log entries with the failed dimension lookups in ``resolved``."""
    if not fact.logged_misses:
        return
    source_table, batch_col = fact.name, "batch_date"
    if _is_file_sourced(resolved):
        source_table = f"{fact.name}_files"
        batch_col = "source_file"
    batch_keys = staged.selectExpr(
        f"'{source_table}' AS source_table", "tenant_id", batch_col
    ).distinct()
    errors = with_sql(
        facts.lookup_errors(resolved, fact), source_table=f"'{source_table}'"
    )
    warehouse.table("error_log").replace_matching(batch_keys, errors, span=batch_col)


def _is_file_sourced(staged: DataFrame) -> bool:
    return "delivered_at" in staged.columns


def backfill_sales(
    warehouse: Warehouse, first: date = date.min, last: date = date.max
) -> list[DataFrame]:
    """Rebuild the sales facts for a range of batch dates in one pass, as the nightly runs would have loaded them.

    Each line gets the product and customer versions in effect on its batch date. A line whose product or store was
    unknown on that date goes to the error log, even if it is known now. Lines loaded before the range take precedence.
    A duplicate from after the range is kept only if no matching line in the range can be loaded. Returns counts of
    inserted and failed rows.
    """
    fact = facts.SALES
    table = warehouse.table(facts.SALES.table)
    in_range = f"batch_date BETWEEN DATE '{first}' AND DATE '{last}'"
    staging = warehouse[fact.source.staging_table]
    staged = staging.filter(in_range)
    stale_keys = lookup(
        table.read().filter(in_range), staged, fact.grain, how="left_semi"
    ).select(*fact.grain)
    later_duplicates = lookup(
        staging.filter(f"batch_date > DATE '{last}'"),
        stale_keys,
        fact.grain,
        how="left_semi",
    )
    with ExitStack() as stack:
        candidates = facts.resolve_dimension_keys(
            staged.union(later_duplicates), fact, warehouse, on_day="batch_date"
        )
        candidates = stack.enter_context(materialized_in_pieces(candidates))
        resolved = candidates.filter(in_range)
        prior_facts = read_overlapping_facts(warehouse, fact, candidates).filter(
            f"batch_date < DATE '{first}'"
        )
        if table.is_written:
            prior_facts = _find_rows_with_matching_keys(
                prior_facts, candidates, fact, stack
            )
        eligible = facts.filter_not_loaded(
            candidates.filter("is_loadable"), fact, prior_facts
        )
        fact_rows = _build_fact_rows(
            warehouse,
            fact,
            eligible,
            count_input_rows(candidates),
            now(),
            stack,
            on_day="batch_date",
        )
        steps = [
            partial(counted, resolved, rows_failed=fact.error_count),
            partial(
                table.replace_matching,
                stale_keys.union(eligible.select(*fact.grain)),
                fact_rows,
            ),
            partial(log_errors, warehouse, fact, staged, resolved),
        ]
        failed_counts, *_ = run_concurrently(warehouse.spark, steps)
    return [failed_counts, counting(table.read().filter(in_range), rows_inserted="1")]


def clear_days(
    warehouse: Warehouse, fact: Fact, day_by_tenant: Mapping[str, date]
) -> WriteMetrics:
    """Delete one business day for each given tenant. Only those tenants' affected months are read and rewritten."""
    day = _map_tenant_to_day(day_by_tenant)
    day_filter = (F.col("month_key") == month_key(day)) & (
        F.col(fact.source.event_date) == day
    )
    return warehouse.table(fact.table).replace_where(day_filter)


def load_days(
    warehouse: Warehouse, fact: Fact, day_by_tenant: Mapping[str, date]
) -> list[WriteMetrics]:
    """Load one business day for each given tenant from staging, across all batches and files."""
    staging_tables = [warehouse.table(fact.source.staging_table)]
    if fact is facts.SALES:
        staging_tables.append(warehouse.table("stg_sales_files"))
    day_filter = F.col(fact.source.event_date) == _map_tenant_to_day(day_by_tenant)
    staged_dfs = (
        table.read().filter(F.col("tenant_id").isin(*day_by_tenant) & day_filter)
        for table in staging_tables
        if table.is_written
    )
    return [merge_rows(warehouse, fact, df) for df in staged_dfs]


def reload_day(
    warehouse: Warehouse, tenant_id: str, day: date, only: Fact | None = None
) -> list[DataFrame]:
    """Delete a tenant's business day and reload it at current costs. ``only`` restricts this to one fact table."""
    counts = []
    for fact in [only] if only else FACTS:
        cleared = clear_days(warehouse, fact, {tenant_id: day})
        counts += [
            counting(cleared.removed, rows_deleted="1"),
            counting(cleared.added, rows_deleted="-1"),
        ]
        for loaded in load_days(warehouse, fact, {tenant_id: day}):
            counts += [
                counting(loaded.added, rows_inserted="1"),
                counting(loaded.removed, rows_inserted="-1"),
            ]
    return counts


def _map_tenant_to_day(day_by_tenant: Mapping[str, date]) -> Column:
    return translate(
        "tenant_id", {tenant: day.isoformat() for tenant, day in day_by_tenant.items()}
    ).cast("date")


def log_fact_loads(warehouse: Warehouse, tables: Tables) -> None:
    """Write the load counts for each batch in the staging ``tables`` to the fact load log."""
    resolved = (
        (
            fact,
            facts.resolve_dimension_keys(
                tables[fact.source.staging_table], fact, tables
            ),
        )
        for fact in FACTS
    )
    warehouse.table("fact_load_log").overwrite(
        union_all([facts.load_counts(df, fact) for fact, df in resolved])
    )
