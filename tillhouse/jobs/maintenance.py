"""Maintenance jobs: error log management, data quality checks and compaction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import layouts
from tillhouse.jobs.runlog import counting
from tillhouse.operators.rows import union_all, with_sql
from tillhouse.plans.facts import FACTS
from tillhouse.plans.quality import (
    calendar_checks,
    evaluate_check,
    dimension_checks,
    fact_checks,
)
from tillhouse.warehouse.tables import Warehouse


def import_errors(warehouse: Warehouse, entries: DataFrame) -> None:
    """Import entries from an external error log, upserting on ``error_id``."""
    log = warehouse.table("error_log")
    log.replace_matching(
        entries.select("error_id"),
        entries.unionByName(log.rows_in([]), allowMissingColumns=True),
    )


def purge_errors(
    warehouse: Warehouse,
    as_of: date,
    days: int = 90,
    *,
    resolved: bool = False,
    tenant_id: str | None = None,
) -> list[DataFrame]:
    """Delete entries logged more than ``days`` before ``as_of`` and return the deleted row counts.

    If ``resolved`` is set, also delete all resolved entries.
    """
    purge_filter = F.expr(
        f"logged_at < TIMESTAMP '{as_of - timedelta(days)} 00:00:00Z' OR {resolved} AND is_resolved"
    )
    if tenant_id is not None:
        purge_filter &= F.col("tenant_id") == tenant_id
    metrics = warehouse.table("error_log").replace_where(purge_filter)
    return [
        counting(metrics.removed, rows_deleted="1"),
        counting(metrics.added, rows_deleted="-1"),
    ]


def check_quality(warehouse: Warehouse, tenants: DataFrame) -> DataFrame:
    """Run the data quality checks, then store and return the report.

    Each row's ``subject`` is ``calendar``, ``dimensions``, ``facts`` or ``structure``. Fact and structure checks
    run only on tables that have been written.
    """
    report = [
        _build_calendar_report(warehouse),
        with_sql(dimension_checks(warehouse, tenants), subject="'dimensions'"),
    ]
    loaded_facts = (fact for fact in FACTS if warehouse.table(fact.table).is_written)
    report += [
        with_sql(fact_checks(warehouse, fact), subject="'facts'")
        for fact in loaded_facts
    ]
    for table_name in (
        *layouts.STAGING,
        *layouts.DIMENSIONS,
        *layouts.FACTS,
        *layouts.MARTS,
    ):
        if warehouse.table(table_name).is_written:
            report += [
                with_sql(check, subject="'structure'")
                for check in _check_table_structure(warehouse, table_name)
            ]
    return warehouse.table("quality_report").overwrite(union_all(report)).added


def check_calendar(warehouse: Warehouse) -> None:
    """Refresh only the calendar checks in the stored quality report."""
    warehouse.table("quality_report").replace_where(
        F.expr("subject = 'calendar'"), _build_calendar_report(warehouse)
    )


def _build_calendar_report(warehouse: Warehouse) -> DataFrame:
    return with_sql(calendar_checks(warehouse["dim_date"]), subject="'calendar'")


def _check_table_structure(warehouse: Warehouse, table_name: str) -> list[DataFrame]:
    """Validate the table's files against its declared schema.

    All declared columns must exist. ``tenant_id`` must be non-empty in every row if declared, and absent otherwise.
    """
    table = warehouse.table(table_name)
    expected_cols = set(table.layout.types)
    actual_cols = set(table.stored_columns())
    violations = len(expected_cols - actual_cols) + (
        "tenant_id" in actual_cols - expected_cols
    )
    values_sql = f"'{table_name}_columns', {len(expected_cols | {'tenant_id'})}L, {violations}L, {violations == 0}"
    checks = [
        warehouse.spark.sql(
            f"VALUES ({values_sql}) AS result(check_name, checked, violations, passed)"
        )
    ]
    if "tenant_id" in expected_cols:
        checks.append(
            evaluate_check(f"{table_name}_tenant", table.read(), "tenant_id <> ''")
        )
    return checks


def compact(warehouse: Warehouse, table_name: str) -> None:
    """Rewrite a table in a single load to compact the small files left by incremental loads."""
    table = warehouse.table(table_name)
    table.overwrite(table.read())
