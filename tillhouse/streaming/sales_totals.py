"""Running totals and late-arrival counts from the stream of raw sales lines, without dimension joins.

Valid lines are deduplicated by invoice and product, keeping the first by batch date and row ID. An append-only ledger
records each counted line with weight +1, and retracts it with weight -1 if a duplicate that sorts earlier arrives
later. A micro-batch's ledger entries are exactly its delta to the totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.money import cast_amount
from tillhouse.operators.rows import keep_first_per_key, lookup, aggregate_by, with_sql
from tillhouse.plans import facts
from tillhouse.plans.staging import validate_rows, stage
from tillhouse.session import materialized, run_concurrently
from tillhouse.sources.specs import SALES
from tillhouse.streaming.increments import run_stream
from tillhouse.warehouse.tables import Table, Warehouse

_SALES_KEY = list(facts.SALES.key)
_ARRIVAL_ORDER = ["batch_date", "row_id"]
_LINE_STRUCT = (
    "STRUCT(batch_date, row_id, sale_date, quantity, unit_price, discount, is_return)"
)


@dataclass(frozen=True)
class RunningTotals:
    """A table of sums grouped ``by`` key columns. ``additions`` computes deltas from raw rows and ledger entries."""

    table: str
    by: Sequence[str]
    additions: Callable[[DataFrame, DataFrame], DataFrame]


def _compute_daily_deltas(_: DataFrame, entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "tenant_id",
        "sale_date",
        "weight AS line_count",
        "weight * quantity AS quantity",
        f"{cast_amount('weight * quantity * unit_price')} AS gross",
        "weight * discount AS discount",
        "gross - weight * discount AS net",
        "IF(is_return, weight * quantity, 0) AS returned_qty",
    )


def _compute_arrival_deltas(increment: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute row count deltas. New rows are counted per delay, since a stored maximum could not be retracted."""
    count_exprs = [
        "1 AS rows_read",
        "INT(fault IS NOT NULL) AS invalid_rows",
        "0 AS new_rows",
    ]
    read_deltas = validate_rows(increment, SALES).selectExpr(
        *SALES.batch, "INT(NULL) AS delay_days", *count_exprs
    )
    return read_deltas.union(
        entries.selectExpr(
            *SALES.batch, "DATEDIFF(batch_date, sale_date)", "0", "0", "weight"
        )
    )


DAILY_SALES = RunningTotals(
    "running_daily_sales", ["tenant_id", "sale_date"], _compute_daily_deltas
)
ARRIVALS = RunningTotals(
    "sales_arrivals", [*SALES.batch, "delay_days"], _compute_arrival_deltas
)


def stream_sales_totals(
    warehouse: Warehouse,
    stream: DataFrame,
    totals: Sequence[RunningTotals] = (DAILY_SALES, ARRIVALS),
    every: str | None = None,
) -> None:
    """Keep the given totals tables up to date. A stream must be resumed with the same ``totals`` it started with."""
    run_stream(
        warehouse,
        "sales_totals",
        stream,
        partial(apply_increment, warehouse, totals),
        every,
    )


def apply_increment(
    warehouse: Warehouse,
    totals: Sequence[RunningTotals],
    increment: DataFrame,
    number: int,
) -> None:
    """Apply a micro-batch idempotently. Rows are tagged with its ``number``, so retries skip tables already updated."""
    ledger = warehouse.table("sales_ledger")
    if increment.isEmpty():
        return
    if _is_micro_batch_applied(ledger, number):
        entries = ledger.read().filter(f"increment = {number}")
    else:
        with materialized(facts.extract_fact_keys(increment, facts.SALES)) as keys:
            pruned_ledger = ledger.read().filter(
                facts.Vicinity.of(keys, facts.SALES).keys
            )
            new_entries = _build_ledger_entries(
                lookup(pruned_ledger, keys, _SALES_KEY, how="left_semi"), increment
            )
            entries = ledger.append(with_sql(new_entries, increment=str(number))).added

    def update_totals(target: RunningTotals) -> None:
        table = warehouse.table(target.table)
        if _is_micro_batch_applied(table, number):
            return
        df = (
            table.read()
            .drop("increment")
            .unionByName(target.additions(increment, entries))
        )
        measures = [name for name in df.columns if name not in target.by]
        totals_df = aggregate_by(
            df,
            target.by,
            increment=str(number),
            **{name: f"SUM({name})" for name in measures},
        )
        table.overwrite(
            totals_df.filter(" OR ".join(f"{name} <> 0" for name in measures))
        )

    run_concurrently(
        warehouse.spark, [partial(update_totals, target) for target in totals]
    )


def _is_micro_batch_applied(table: Table, number: int) -> bool:
    return not table.read().filter(f"increment >= {number}").isEmpty()


def _build_ledger_entries(
    existing_entries: DataFrame, increment: DataFrame
) -> DataFrame:
    """Build +1 entries for newly counted lines and -1 retractions for the lines they supersede.

    A retracted line always has an earlier duplicate in the ledger, so the first entry per key is the current one.
    """
    incoming_df = keep_first_per_key(
        stage(increment, SALES), _SALES_KEY, _ARRIVAL_ORDER
    ).selectExpr(*_SALES_KEY, f"{_LINE_STRUCT} AS arrived")
    current_df = keep_first_per_key(
        existing_entries, _SALES_KEY, _ARRIVAL_ORDER
    ).selectExpr(*_SALES_KEY, f"{_LINE_STRUCT} AS counted")
    changed_df = current_df.join(incoming_df, _SALES_KEY, "right").filter(
        "counted IS NULL OR arrived < counted"
    )
    weighted_lines = "ARRAY(STRUCT(1 AS weight, arrived AS line), STRUCT(-1 AS weight, counted AS line))"
    entries = changed_df.selectExpr(*_SALES_KEY, f"INLINE({weighted_lines})")
    return entries.filter("line IS NOT NULL").select(*_SALES_KEY, "weight", "line.*")


def summarize_late_arrivals(arrivals: DataFrame, grace_days: int = 1) -> DataFrame:
    """Summarize ``sales_arrivals`` into read, invalid, duplicate, new and late row counts per tenant and batch."""
    return aggregate_by(
        arrivals,
        SALES.batch,
        rows_read="SUM(rows_read)",
        invalid_rows="SUM(invalid_rows)",
        repeated_rows="SUM(rows_read - invalid_rows - new_rows)",
        new_rows="SUM(new_rows)",
        late_rows=f"SUM(IF(delay_days > {grace_days}, new_rows, 0))",
        max_delay_days="MAX(delay_days)",
    )
