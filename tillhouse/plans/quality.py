"""Data quality checks. Each reports its checked and violation counts; a failure does not stop other checks."""

from pyspark.sql import DataFrame

from tillhouse.operators.rows import lookup, aggregate_by, union_all
from tillhouse.plans import Tables
from tillhouse.plans.calendar import FIRST_DAY, LAST_DAY, days
from tillhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    EMPLOYEE,
    PRODUCT,
    STORE,
    SCD2_DIMENSIONS,
    Dimension,
)
from tillhouse.plans.facts import UNKNOWN_KEY, Fact
from tillhouse.plans.tenants import active_tenants

# Minimum number of distinct codes required for each active tenant.
MINIMUM_SIZES = {
    "min_stores": (STORE, 2),
    "min_customers": (CUSTOMER, 10),
    "min_employees": (EMPLOYEE, 6),
}
MINIMUM_HOLIDAYS = 60


def evaluate_check(name: str, df: DataFrame, condition: str) -> DataFrame:
    """Return a one-row check result, counting rows where the SQL ``condition`` is false or null as violations."""
    violations = f"COUNT_IF(({condition}) IS NOT TRUE)"
    return aggregate_by(
        df,
        [],
        check_name=f"'{name}'",
        checked="COUNT(*)",
        violations=violations,
        passed=f"{violations} = 0",
    )


def dimension_checks(tables: Tables, tenants_df: DataFrame) -> DataFrame:
    """Check calendar completeness, key uniqueness, current versions, prices and minimum dimension sizes per tenant."""
    checks = [
        _calendar_check(tables["dim_date"]),
        evaluate_check(
            "product_price",
            tables[PRODUCT.table],
            "cost_price >= 0 AND list_price >= cost_price",
        ),
    ]
    for dimension in DIMENSIONS:
        checks += _key_checks(tables, dimension)
    active_df = active_tenants(tenants_df).select("tenant_id")
    for name, (dimension, minimum) in MINIMUM_SIZES.items():
        counts_df = aggregate_by(
            tables[dimension.table],
            ["tenant_id"],
            codes=f"COUNT(DISTINCT {dimension.code})",
        )
        checks.append(
            evaluate_check(
                name,
                active_df.join(counts_df, "tenant_id", "left"),
                f"codes >= {minimum}",
            )
        )
    return union_all(checks)


def calendar_checks(dim_date: DataFrame) -> DataFrame:
    """Check the date dimension's row count, date range, keys, required columns, quarters and holiday count."""
    date_bounds = "(MIN(full_date), MAX(full_date))"
    summary_df = aggregate_by(
        dim_date, [], days="COUNT(*)", ends=date_bounds, holidays="COUNT_IF(is_holiday)"
    )
    range_condition = f"days = {(LAST_DAY - FIRST_DAY).days + 1} AND ends = (DATE '{FIRST_DAY}', DATE '{LAST_DAY}')"
    return union_all(
        [
            evaluate_check("calendar_extent", summary_df, range_condition),
            evaluate_check(
                "calendar_keys",
                dim_date,
                "date_key = INT(DATE_FORMAT(full_date, 'yyyyMMdd'))",
            ),
            evaluate_check(
                "calendar_filled",
                dim_date,
                "is_weekend IS NOT NULL AND month_name IS NOT NULL",
            ),
            evaluate_check(
                "calendar_quarters",
                dim_date,
                "quarter_key BETWEEN 1 AND 4 AND fiscal_quarter BETWEEN 1 AND 4",
            ),
            evaluate_check(
                "calendar_holidays", summary_df, f"holidays >= {MINIMUM_HOLIDAYS}"
            ),
        ]
    )


def fact_checks(tables: Tables, fact: Fact) -> DataFrame:
    """Check uniqueness at the fact table's grain and the referential integrity of its dimension keys."""
    fact_df = tables[fact.table]
    checks = [
        evaluate_check(
            f"{fact.table}_unique",
            aggregate_by(fact_df, fact.grain, entries="COUNT(*)"),
            "entries = 1",
        )
    ]
    for dimension in fact.dimensions:
        key = dimension.changes.surrogate_key
        foreign_keys_df = (
            fact_df.select(key)
            .filter(f"{key} IS DISTINCT FROM {UNKNOWN_KEY}")
            .distinct()
        )
        joined_df = lookup(
            foreign_keys_df,
            tables[dimension.table].select(key).distinct(),
            [key],
            ["TRUE AS found"],
        )
        checks.append(evaluate_check(f"{fact.table}_{key}", joined_df, "found"))
    return union_all(checks)


def _calendar_check(dim_date: DataFrame) -> DataFrame:
    actual_df = aggregate_by(
        dim_date, ["full_date"], entries="COUNT(*)", date_key="MIN(date_key)"
    )
    joined_df = days(dim_date.sparkSession).join(actual_df, "full_date", "left")
    return evaluate_check(
        "calendar",
        joined_df,
        "entries = 1 AND date_key = INT(DATE_FORMAT(full_date, 'yyyyMMdd'))",
    )


def _key_checks(tables: Tables, dimension: Dimension) -> list[DataFrame]:
    dim_df = tables[dimension.table]
    key = dimension.changes.key
    if dimension not in SCD2_DIMENSIONS:
        return [
            evaluate_check(
                f"{dimension.name}_unique",
                aggregate_by(dim_df, key, entries="COUNT(*)"),
                "entries = 1",
            )
        ]
    is_open_ended = "effective_date IS NOT NULL AND expiration_date IS NULL"
    return [
        evaluate_check(
            f"{dimension.name}_current",
            aggregate_by(dim_df, key, entries="COUNT_IF(is_current)"),
            "entries = 1",
        ),
        evaluate_check(
            f"{dimension.name}_dates", dimension.current(tables), is_open_ended
        ),
    ]
