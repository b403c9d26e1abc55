"""Build fact tables from staged transactions: dimension lookups, deduplication and measures."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date
from tillhouse.functions.money import cast_amount, ratio
from tillhouse.functions.text import clean_text
from tillhouse.operators.rows import (
    any_of,
    covering_ranges,
    keep_first_per_key,
    lookup,
    aggregate_by,
    with_columns_no_pushdown,
    with_sql,
)
from tillhouse.plans import Tables
from tillhouse.plans.dimensions import (
    CUSTOMER,
    EMPLOYEE,
    PRODUCT,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillhouse.plans.staging import STAGING_RULES
from tillhouse.plans.tenants import get_tenant_ids
from tillhouse.sources import specs

# Surrogate key for a customer or employee with no match in the dimension.
UNKNOWN_KEY = -1


@dataclass(frozen=True)
class Fact:
    """A fact table definition and its load rules.

    A row is loadable if it matches all ``required`` dimensions. For each ``key``, loadable rows from the earliest
    batch are kept, or from the latest if ``later_replaces`` is set. ``logged_misses`` holds SQL expressions for the
    lookup failures written to the error log. ``sequence`` is the key column that increases over time, and ``block``
    groups keys that tend to arrive together.
    """

    source: specs.Source
    table: str
    key: Sequence[str]
    sequence: str
    block: str
    amount: str
    measures: Callable[[DataFrame], DataFrame]
    required: Sequence[Dimension]
    optional: Sequence[Dimension] = ()
    logged_misses: Sequence[str] = ()
    later_replaces: bool = False

    @property
    def name(self) -> str:
        return self.source.name

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row. Purchases add the line number to the ``key``."""
        return ["tenant_id", *STAGING_RULES[self.name].key]

    @property
    def key_order(self) -> list[str]:
        """The ``key`` columns, ordered to cluster rows by tenant and period."""
        return list(dict.fromkeys(["tenant_id", self.sequence, *self.key]))

    @property
    def has_lines(self) -> bool:
        return len(self.grain) > len(self.key)

    @property
    def error_count(self) -> str:
        """A SQL expression for the number of error log entries a resolved row produces."""
        return " + ".join(
            [
                *(f"INT({miss_expr} IS NOT NULL)" for miss_expr in self.logged_misses),
                "0",
            ]
        )

    @property
    def dimensions(self) -> list[Dimension]:
        return [*self.required, *self.optional]


def extract_fact_keys(raw_df: DataFrame, fact: Fact) -> DataFrame:
    """Return the distinct fact keys of all raw rows, including invalid rows.

    Use them in a semi join to filter a large table to the affected rows. A small key set needs no shuffle.
    """
    return with_columns_no_pushdown(
        raw_df.select(*fact.key), _parse_key_columns(fact)
    ).distinct()


def filter_by_fact_keys(raw_df: DataFrame, fact: Fact, keys_df: DataFrame) -> DataFrame:
    """Return the raw rows whose parsed fact key is in ``keys_df``."""
    aliases = {name: f"_read_{name}" for name in fact.key[1:]}
    df = with_columns_no_pushdown(
        raw_df, {aliases[name]: expr for name, expr in _parse_key_columns(fact).items()}
    )
    matched_df = lookup(
        df,
        keys_df.withColumnsRenamed(aliases),
        ["tenant_id", *aliases.values()],
        how="left_semi",
    )
    return matched_df.drop(*aliases.values())


def _parse_key_columns(fact: Fact) -> dict[str, Column]:
    return {
        name: parse_date(name) if name == fact.source.event_date else clean_text(name)
        for name in fact.key[1:]
    }


@dataclass(frozen=True)
class Vicinity:
    """Pruning predicates that cover a set of keys: ``keys`` for any table with those keys, ``facts`` for fact tables.

    They compare columns with literals, so scans prune other tenants' partitions and use Parquet statistics to skip
    row groups from other periods. Every given key is covered, regardless of its age.
    """

    keys: Column
    facts: Column

    @classmethod
    def of(cls, rows: DataFrame, fact: Fact) -> "Vicinity":
        ranges = covering_ranges(rows, fact.sequence, fact.block)
        key_filter = F.col("tenant_id").isin(get_tenant_ids(rows))
        key_filter &= any_of(F.col(fact.sequence).between(*bounds) for bounds in ranges)
        if fact.sequence != fact.source.event_date:
            return cls(key_filter, key_filter)
        month_ranges = sorted(
            {tuple(100 * day.year + day.month for day in bounds) for bounds in ranges}
        )
        return cls(
            key_filter,
            key_filter
            & any_of(F.col("month_key").between(*bounds) for bounds in month_ranges),
        )


def resolve_dimension_keys(
    staged_df: DataFrame, fact: Fact, tables: Tables, on_day: str | None = None
) -> DataFrame:
    """Add a surrogate key and ``has_<dimension>`` flag for each required dimension, plus ``is_loadable``."""
    df = staged_df
    for dimension in fact.required:
        columns = [dimension.changes.surrogate_key, f"TRUE AS has_{dimension.name}"]
        if dimension is PRODUCT:
            columns.append("cost_price")
        df = dimension.attach(df, tables, *columns, on_day=on_day)
    return with_sql(
        df,
        is_loadable=" AND ".join(
            f"has_{dimension.name} IS NOT NULL" for dimension in fact.required
        ),
    )


def deduplicate_facts(
    resolved_df: DataFrame, fact: Fact, batch_order: Sequence[str] = ("batch_date",)
) -> DataFrame:
    """Deduplicate loadable rows as if all batches were loaded in order into an empty table."""
    loadable_df = resolved_df.filter("is_loadable")
    if fact.has_lines:
        batch_rank = (
            f"RANK() OVER (PARTITION BY {', '.join(fact.key)} ORDER BY batch_date)"
        )
        return (
            with_sql(loadable_df, batch_rank=batch_rank)
            .filter("batch_rank = 1")
            .drop("batch_rank")
        )
    return keep_first_per_key(
        loadable_df,
        fact.key,
        [f"{name} DESC" if fact.later_replaces else name for name in batch_order],
    )


def find_conflicting_keys(rows: DataFrame, fact: Fact) -> DataFrame:
    """Return the ``key_hash`` of each key that may need deduplication. Hash collisions can cause false positives."""
    condition = (
        "MIN(batch_date) < MAX(batch_date) OR ANY(batch_date IS NULL)"
        if fact.has_lines
        else "COUNT(*) > 1"
    )
    keys_df = aggregate_by(
        rows, [f"XXHASH64({', '.join(fact.key)}) AS key_hash"], is_contested=condition
    )
    return keys_df.filter("is_contested").select("key_hash")


def filter_not_loaded(
    resolved_df: DataFrame, fact: Fact, existing_df: DataFrame
) -> DataFrame:
    """Return the rows still eligible for loading into the existing table.

    With ``later_replaces``, an existing row excludes only older batches. Otherwise, an existing key excludes all
    other batches; its original batch can still add missing lines, for example when a cleared day is reloaded.
    """
    if fact.later_replaces:
        is_stale = "batch_date < loaded_from"
        return lookup(
            resolved_df,
            existing_df,
            fact.grain,
            ["batch_date AS loaded_from"],
            how="left_anti",
            where=is_stale,
        )
    new_df = lookup(resolved_df, existing_df, fact.grain, how="left_anti")
    if not fact.has_lines:
        return new_df
    loaded_keys_df = existing_df.selectExpr(
        *fact.key, "batch_date AS loaded_from"
    ).distinct()
    return lookup(
        new_df,
        loaded_keys_df,
        fact.key,
        ["loaded_from"],
        how="left_anti",
        where="batch_date <> loaded_from",
    )


def enrich_fact_rows(
    rows: DataFrame, fact: Fact, tables: Tables, on_day: str | None = None
) -> DataFrame:
    """Add optional dimension keys, date keys and measures to resolved rows.

    If a code is unmatched or inactive in its optional dimension, it is set to null and its surrogate key to ``-1``.
    """
    for dimension in fact.optional:
        code = dimension.code
        key = dimension.changes.surrogate_key
        usable_expr = (
            "is_active" if "is_active" in dimension.changes.attributes else "TRUE"
        )
        rows = dimension.attach(
            rows, tables, key, f"{usable_expr} AS usable", on_day=on_day
        )
        rows = with_sql(
            rows,
            **{
                code: f"IF(usable, {code}, NULL)",
                key: f"IF(usable, {key}, {UNKNOWN_KEY})",
            },
        )
        rows = rows.drop("usable")
    date_col = fact.source.event_date
    return with_sql(
        fact.measures(rows),
        month_key=f"YEAR({date_col}) * 100 + MONTH({date_col})",
        date_key=f"month_key * 100 + DAY({date_col})",
    )


def build_fact_table(staged_df: DataFrame, fact: Fact, tables: Tables) -> DataFrame:
    """Build a fact table by resolving dimension keys, then deduplicating and enriching the staged rows."""
    return enrich_fact_rows(
        deduplicate_facts(resolve_dimension_keys(staged_df, fact, tables), fact),
        fact,
        tables,
    )


def build_fact_table_from_split(
    unique_df: DataFrame, conflicting_df: DataFrame, fact: Fact, tables: Tables
) -> DataFrame:
    """Like :func:`build_fact_table`, but ``unique_df`` has no key conflicts and skips the deduplication shuffle."""
    loadable_df = resolve_dimension_keys(unique_df, fact, tables).filter("is_loadable")
    return enrich_fact_rows(
        loadable_df.unionByName(
            deduplicate_facts(
                resolve_dimension_keys(conflicting_df, fact, tables), fact
            )
        ),
        fact,
        tables,
    )


def _with_sales_measures(rows: DataFrame) -> DataFrame:
    """Add sales measures. Unlike in staging, ``net`` may be negative. Returns are not negated."""
    return with_sql(
        rows.drop("gross", "net"),
        gross=cast_amount("quantity * unit_price"),
        net=cast_amount("gross - discount"),
        cost=cast_amount("quantity * cost_price"),
        profit=cast_amount("net - cost"),
    )


def _with_inventory_measures(rows: DataFrame) -> DataFrame:
    """Add inventory measures. Unlike in staging, closing stock includes returns."""
    return with_sql(
        rows.drop("closing_qty", "days_of_stock", "stock_status"),
        closing_qty="opening_qty + received_qty - sold_qty + returned_qty + adjusted_qty",
        **{
            f"{prefix}_value": cast_amount(f"{prefix}_qty * unit_cost")
            for prefix in ("opening", "received", "sold", "closing")
        },
        days_of_stock=f"""CAST(
            IF(sold_qty > 0, {ratio("opening_qty + received_qty", "sold_qty", 2)}, 999) AS DECIMAL(18,2))""",
        stock_status="""CASE
            WHEN closing_qty = 0 THEN 'Out of Stock'
            WHEN closing_qty <= reorder_level THEN 'Low'
            WHEN closing_qty > 5 * reorder_level THEN 'Overstock'
            ELSE 'Normal' END""",
    )


def _with_purchase_measures(rows: DataFrame) -> DataFrame:
    """Compute ``net_cost``. Unlike in staging, it may be negative."""
    return with_sql(rows, net_cost=cast_amount("total_cost - discount"))


def _document_number_prefix(document_col: str) -> str:
    """Return SQL to group by tenant and document prefix. Numbers are sequential, so a prefix covers one period."""
    return f"tenant_id, REGEXP_REPLACE({document_col}, '[0-9]{{1,4}}$', '')"


SALES = Fact(
    specs.SALES,
    "fact_sales",
    key=["tenant_id", "invoice_number", "product_code"],
    sequence="invoice_number",
    block=_document_number_prefix("invoice_number"),
    amount="net",
    measures=_with_sales_measures,
    required=[PRODUCT, STORE],
    optional=[CUSTOMER, EMPLOYEE],
    logged_misses=["IF(has_product, NULL, 'product')", "IF(has_store, NULL, 'store')"],
)

INVENTORY = Fact(
    specs.INVENTORY,
    "fact_inventory",
    key=["tenant_id", "store_code", "product_code", "snapshot_date"],
    sequence="snapshot_date",
    block="tenant_id, store_code, snapshot_date",
    amount="closing_value",
    measures=_with_inventory_measures,
    required=[PRODUCT, STORE],
    later_replaces=True,
)

PURCHASES = Fact(
    specs.PURCHASE,
    "fact_purchases",
    key=["tenant_id", "order_number", "product_code"],
    sequence="order_number",
    block=_document_number_prefix("order_number"),
    amount="net_cost",
    measures=_with_purchase_measures,
    required=[PRODUCT, SUPPLIER, STORE],
    logged_misses=["IF(has_product, IF(has_supplier, NULL, 'supplier'), 'product')"],
)

FACTS = (SALES, INVENTORY, PURCHASES)


def lookup_errors(resolved_df: DataFrame, fact: Fact) -> DataFrame:
    """Return an unresolved error log entry for each failed lookup listed in ``fact.logged_misses``."""
    document_col = fact.key[1]
    raw_data_cols = ", ".join(
        [
            document_col,
            *(dimension.code for dimension in fact.required),
            fact.source.event_date,
        ]
    )
    unmatched_df = with_sql(
        resolved_df.filter("NOT is_loadable"),
        missing=f"EXPLODE(ARRAY({', '.join(fact.logged_misses)}))",
    )
    return unmatched_df.filter("missing IS NOT NULL").selectExpr(
        "BIGINT(NULL) AS error_id",
        "tenant_id",
        f"'{fact.name}' AS source_table",
        "IF(missing = 'store', 'STORE_NOT_FOUND', 'DIMENSION_NOT_FOUND') AS error_type",
        "INT(NULL) AS error_code",
        "CONCAT('The line names an unknown ', missing) AS error_message",
        "IF(missing = 'store', store_code, product_code) AS source_key",
        f"TO_JSON(STRUCT({raw_data_cols})) AS raw_data",
        "batch_date",
        "CURRENT_TIMESTAMP() AS logged_at",
        "FALSE AS is_resolved",
        "STRING(NULL) AS resolved_by",
        "TIMESTAMP(NULL) AS resolved_at",
        "row_id",
        "missing",
        f"{document_col} AS document_number",
        "source_file",
    )


def load_counts(resolved_df: DataFrame, fact: Fact) -> DataFrame:
    """Count inserted, updated, skipped and failed rows per batch, assuming all batches are loaded in order."""
    counts_df = resolved_df.selectExpr(
        *fact.key,
        "batch_date",
        "1 AS staged",
        "INT(is_loadable) AS loadable",
        f"{fact.error_count} AS errors",
    )
    if fact.has_lines:
        counts_df = aggregate_by(
            counts_df,
            [*fact.key, "batch_date"],
            staged="SUM(staged)",
            loadable="SUM(loadable)",
            errors="SUM(errors)",
        )
    # Each key has one row per batch here, so its window size is bounded by the number of load dates.
    first_batch = f"MIN(IF(loadable > 0, batch_date, NULL)) OVER (PARTITION BY {', '.join(fact.key)})"
    matched_count = "SUM(IF(is_first, 0, loadable))"
    return aggregate_by(
        with_sql(counts_df, is_first=f"batch_date = {first_batch}"),
        [f"'{fact.name}' AS fact", "tenant_id", "batch_date"],
        rows_staged="SUM(staged)",
        rows_inserted="SUM(IF(is_first, loadable, 0))",
        rows_updated=matched_count if fact.later_replaces else "0L",
        rows_skipped="0L" if fact.later_replaces else matched_count,
        rows_failed="SUM(errors)",
        rows_processed="SUM(loadable + errors)",
    )
