"""Logging of job runs and their row counts.

Jobs return their counts as lazy DataFrames built by :func:`counting`, which are evaluated only when logged. Counts
are aggregated per tenant, so the log holds only one entry per tenant and step in memory.
"""

import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.layouts import LAYOUTS
from tillhouse.operators.rows import aggregate_by, union_all
from tillhouse.plans.watermarks import FAILED, SUCCESS, apply_updates
from tillhouse.sources.specs import SHARED
from tillhouse.warehouse.tables import Warehouse

OUTCOME_COLUMNS = ("rows_inserted", "rows_updated", "rows_skipped", "rows_failed")
COUNT_COLUMNS = ("rows_extracted", *OUTCOME_COLUMNS, "rows_deleted", "rows_deactivated")


@dataclass(frozen=True)
class RunLogEntry:
    """The record of one step for one tenant. An entry with a ``source_type`` also updates that source's watermark."""

    tenant_id: str
    procedure_name: str
    status: str
    start_time: datetime
    end_time: datetime | None = None
    source_type: str | None = None
    loaded_through: date | None = None
    load_time: datetime | None = None
    error_message: str | None = None
    rows_extracted: int | None = None
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_skipped: int = 0
    rows_failed: int = 0
    rows_deleted: int = 0
    rows_deactivated: int = 0


def now() -> datetime:
    return datetime.now(UTC)


def counting(rows: DataFrame, **counts: str) -> DataFrame:
    """Return each row's contribution to its tenant's counts, computed lazily from the SQL expressions in ``counts``."""
    tenant_expr = (
        "tenant_id" if "tenant_id" in rows.columns else f"'{SHARED}' AS tenant_id"
    )
    return rows.selectExpr(
        tenant_expr,
        *(f"BIGINT({counts.get(name, 'NULL')}) AS {name}" for name in COUNT_COLUMNS),
    )


def counted(rows: DataFrame, **counts: str) -> DataFrame:
    """Eagerly aggregate :func:`counting` per tenant, for rows that will be unavailable when the log is written."""
    return rows.sparkSession.createDataFrame(
        _sum_counts_by_tenant([counting(rows, **counts)]).toArrow()
    )


def _sum_counts_by_tenant(counts: Sequence[DataFrame]) -> DataFrame:
    return aggregate_by(
        union_all(counts),
        ["tenant_id"],
        **{name: f"SUM({name})" for name in COUNT_COLUMNS},
    )


def build_success_entries(
    procedure: str,
    start_time: datetime,
    counts: Sequence[DataFrame],
    tenants: Iterable[str],
) -> list[RunLogEntry]:
    """Build a success entry for each given tenant, and for any other tenant with a non-zero count."""
    totals = {tenant: {} for tenant in tenants}
    if counts:
        for row in _sum_counts_by_tenant(counts).collect():
            if tenant_counts := {
                name: row[name] for name in COUNT_COLUMNS if row[name]
            }:
                totals[row.tenant_id] = tenant_counts
    return [
        RunLogEntry(tenant, procedure, SUCCESS, start_time, now(), **tenant_counts)
        for tenant, tenant_counts in sorted(totals.items())
    ]


def build_failure_entry(
    procedure: str, start_time: datetime, error: Exception, tenant: str
) -> RunLogEntry:
    return RunLogEntry(
        tenant,
        procedure,
        FAILED,
        start_time,
        now(),
        error_message=f"{type(error).__name__}: {error}",
    )


class RunLog:
    """Thread-safe buffer that appends a run's entries to the ``run_log`` table in a single write."""

    def __init__(self, warehouse: Warehouse, job_name: str):
        self._warehouse = warehouse
        self._job_name = job_name
        self._unwritten: list[RunLogEntry] = []
        self._lock = threading.Lock()

    def add(self, entries: Iterable[RunLogEntry]) -> None:
        with self._lock:
            self._unwritten.extend(entries)

    def flush(self) -> None:
        with self._lock:
            entries, self._unwritten = self._unwritten, []
        if entries:
            self._warehouse.table("run_log").append(self.as_rows(entries))

    def as_rows(self, entries: Sequence[RunLogEntry]) -> DataFrame:
        rows = [
            asdict(entry)
            | {
                "run_id": None,
                "job_name": self._job_name,
                "rows_processed": sum(getattr(entry, name) for name in OUTCOME_COLUMNS),
                "duration_seconds": entry.end_time
                and int((entry.end_time - entry.start_time).total_seconds()),
            }
            for entry in entries
        ]
        return (
            LAYOUTS["run_log"]
            .conform(self._warehouse.spark.createDataFrame(pa.Table.from_pylist(rows)))
            .coalesce(1)
        )


def run_logged(
    warehouse: Warehouse, procedure: str, job: Callable[[], Sequence[DataFrame]]
) -> list[RunLogEntry]:
    """Run a standalone job and log its counts per tenant. On failure, log the error and re-raise it."""
    log = RunLog(warehouse, "manual")
    start_time = now()
    try:
        entries = build_success_entries(procedure, start_time, job(), tenants=())
        log.add(entries)
        return entries
    except Exception as error:
        log.add([build_failure_entry(procedure, start_time, error, SHARED)])
        raise
    finally:
        log.flush()


def update_watermarks(warehouse: Warehouse, log_entries: DataFrame) -> None:
    """Update the stored watermarks from run log entries."""
    table = warehouse.table("watermarks")
    table.overwrite(apply_updates(log_entries, table.read()))
