"""From raw feeds to staged rows: clean, validate, deduplicate within each batch, and derive measures.

Only the cells that decide whether a row stays are read before the deduplication; the rest are read for the
rows that remain.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import labels
from tillhouse.functions.contacts import email_address, person_name, phone_number
from tillhouse.functions.dates import (
    HISTORY_START,
    age_in_years,
    parse_date,
    parse_time,
    tenure_in_days,
)
from tillhouse.functions.money import cast_amount, ratio_half_even
from tillhouse.functions.numbers import parse_flag, parse_money, parse_whole
from tillhouse.functions.text import clean_text
from tillhouse.operators.rows import (
    keep_first_per_key,
    lookup,
    prune_for_join,
    aggregate_by,
    union_all,
    with_columns_no_pushdown,
    with_sql,
)
from tillhouse.operators.sizing import (
    exceeds_single_task,
    has_hot_key,
    range_partition,
    is_broadcastable,
)
from tillhouse.session import materialize
from tillhouse.sources.feeds import conform_to_source_schema
from tillhouse.sources.specs import (
    CUSTOMER,
    EMPLOYEE,
    INVENTORY,
    PRODUCT,
    PURCHASE,
    SALES,
    STORE,
    SUPPLIER,
    Source,
)

HIGH_VALUE_SALE = 10_000_000
PROMOTION_MARKUP = "1.05"
# Loyalty tiers with the points from which they start.
LOYALTY_TIERS = {"Platinum": 2_000_000, "Gold": 500_000, "Silver": 100_000, "Bronze": 0}

# The columns of each source that get a standard label.
VOCABULARIES = {
    SALES.name: {
        "payment_method": labels.SALES_PAYMENT,
        "channel": labels.SALES_CHANNEL,
        "sales_group": labels.SALES_GROUP,
    },
    INVENTORY.name: {"movement_type": labels.STOCK_MOVEMENT},
    PURCHASE.name: {
        "payment_method": labels.PURCHASE_PAYMENT,
        "quality_status": labels.QUALITY_STATUS,
        "payment_status": labels.PAYMENT_STATUS,
    },
    PRODUCT.name: {"category": labels.PRODUCT_CATEGORY},
    CUSTOMER.name: {
        "city": labels.CUSTOMER_CITY,
        "gender": labels.GENDER,
        "customer_type": labels.CUSTOMER_TYPE,
    },
    EMPLOYEE.name: {
        "gender": labels.GENDER,
        "job_title": labels.POSITION,
        "department": labels.DEPARTMENT,
        "shift": labels.SHIFT,
    },
    STORE.name: {"city": labels.STORE_CITY},
}


@dataclass(frozen=True)
class StagingRules:
    """What a transaction row needs to be staged, and which of a batch's rows with the same ``key`` stays."""

    codes: Sequence[str]
    numbers: dict[str, Callable[[str], Column]]
    bad_amount: str
    key: Sequence[str]
    keep_last: bool

    @property
    def preference(self) -> list[str]:
        return ["row_id DESC" if self.keep_last else "row_id"]


def _parse_positive_int(cell: str) -> Column:
    return parse_whole(cell, minimum=1)


def _parse_price(cell: str) -> Column:
    return parse_money(cell, minimum=0)


STAGING_RULES = {
    SALES.name: StagingRules(
        codes=["invoice_number", "product_code", "store_code"],
        numbers={"quantity": parse_whole},
        bad_amount="quantity <= 0",
        key=["invoice_number", "product_code"],
        keep_last=False,
    ),
    INVENTORY.name: StagingRules(
        codes=["store_code", "product_code"],
        numbers={"opening_qty": parse_whole, "unit_cost": parse_money},
        bad_amount="opening_qty < 0 OR unit_cost < 0",
        key=["store_code", "product_code", "snapshot_date"],
        keep_last=True,
    ),
    PURCHASE.name: StagingRules(
        codes=["order_number", "product_code", "store_code"],
        numbers={"line_number": _parse_positive_int},
        bad_amount="FALSE",
        key=["order_number", "product_code", "line_number"],
        keep_last=True,
    ),
}


def stage(
    feed: DataFrame, source: Source, batch: Sequence[str] | None = None
) -> DataFrame:
    """The staged rows of a raw feed. Raises ``ValueError`` if the feed lacks a required column.

    ``batch`` names the columns within which repeats are dropped, if not the tenant and ``batch_date``.
    """
    reduce = _validate_and_deduplicate if source.event_date else _keep_last_per_code
    return _TRANSFORMS[source.name](
        reduce(conform_to_source_schema(feed, source), source, batch or source.batch)
    )


def stage_range_partitioned(
    feed: DataFrame, source: Source, by: Sequence[str]
) -> DataFrame | None:
    """The rows of :func:`stage` from one shuffle, into ranges of the batch's columns ``by`` and of the key's codes.

    This measures the feed. It gives ``None`` if a key is so frequent that its copies must go before any shuffle.
    """
    feed = conform_to_source_schema(feed, source)
    codes = _key_code_columns(source)
    row_count = feed.count()
    if has_hot_key(feed, [*by, *codes], row_count):
        return None
    rows = range_partition(
        _with_required_columns(feed, **_apply_to_columns(clean_text, *codes)),
        [*by, *codes],
        row_count,
    )
    if source.event_date:
        return _TRANSFORMS[source.name](
            _validate_and_deduplicate(rows, source, source.batch, cleaned=codes)
        )
    return _TRANSFORMS[source.name](
        keep_first_per_key(rows, [*source.batch, *codes], ["row_id DESC"])
    )


def stage_split_by_uniqueness(
    feed: DataFrame, source: Source, by: Sequence[str]
) -> tuple[DataFrame, DataFrame] | None:
    """The rows of :func:`stage` in two parts: those whose key comes once within the columns ``by``, and the others.

    Only hashes of the keys and the second part are shuffled. Keys that merely share a hash go to the second part,
    where they are told apart. This measures the feed. It gives ``None`` if the feed fits one task anyway, or if too
    many keys are repeated to broadcast their hashes.
    """
    feed = conform_to_source_schema(feed, source)
    if not exceeds_single_task(feed.count()):
        return None
    codes = _apply_to_columns(clean_text, *_key_code_columns(source))
    day = source.event_date
    days = (
        [_cached_rule_expr(parse_time, day).cast("date")]
        if day and day in STAGING_RULES[source.name].key
        else []
    )
    coded = _with_required_columns(feed, **codes)
    key_hash = F.xxhash64(*by, *codes, *days)
    repeated = materialize(
        coded.groupBy(key_hash.alias("_key_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    if not is_broadcastable(repeated):
        return None
    sole = coded.join(
        F.broadcast(repeated), key_hash == F.col("_key_hash"), "left_anti"
    )
    if day:
        sole = _filter_valid(sole, source, cleaned=list(codes))
    is_repeated = F.xxhash64(*by, *codes.values(), *days) == F.col("_key_hash")
    rivals = materialize(feed.join(F.broadcast(repeated), is_repeated, "left_semi"))
    ranged = stage_range_partitioned(rivals, source, by)
    return _TRANSFORMS[source.name](sole), (
        stage(rivals, source) if ranged is None else ranged
    )


def _key_code_columns(source: Source) -> list[str]:
    if not source.event_date:
        return [f"{source.name}_code"]
    rules = STAGING_RULES[source.name]
    return [name for name in rules.key if name in rules.codes]


def validate_rows(
    feed: DataFrame, source: Source, cleaned: Sequence[str] = ()
) -> DataFrame:
    """All rows of a transaction feed with their deciding cells read, and the ``fault`` that bars a row, if any.

    Codes that are ``cleaned`` already are left as they are.
    """
    rules = STAGING_RULES[source.name]
    day = source.event_date
    numbers = {
        name: _cached_rule_expr(read, name) for name, read in rules.numbers.items()
    }
    codes = [code for code in rules.codes if code not in cleaned]
    rows = with_columns_no_pushdown(
        feed,
        {
            **_apply_to_columns(clean_text, *codes),
            **_apply_to_columns(parse_time, day),
            **numbers,
        },
    )
    fault = f"""CASE
        WHEN {" OR ".join(f"{code} IS NULL" for code in rules.codes)} THEN 'MISSING_CODE'
        WHEN {day} IS NULL THEN 'BAD_DATE'
        WHEN {day} <= TIMESTAMP_NTZ '{HISTORY_START}' THEN 'OLD_DATE'
        WHEN {rules.bad_amount} THEN 'BAD_AMOUNT' END"""
    return with_sql(rows, **{"fault": fault, day: f"DATE({day})"})


def _validate_and_deduplicate(
    feed: DataFrame, source: Source, batch: Sequence[str], cleaned: Sequence[str] = ()
) -> DataFrame:
    """The valid rows of a transaction feed, one per key and batch."""
    rules = STAGING_RULES[source.name]
    return keep_first_per_key(
        _filter_valid(feed, source, cleaned), [*batch, *rules.key], rules.preference
    )


def _filter_valid(feed: DataFrame, source: Source, cleaned: Sequence[str]) -> DataFrame:
    return validate_rows(feed, source, cleaned).filter("fault IS NULL").drop("fault")


def get_validated_keys(feed: DataFrame, source: Source) -> DataFrame:
    """All that decides the fate of each row of a transaction feed: its batch, key and ``fault``."""
    rows = validate_rows(conform_to_source_schema(feed, source), source)
    return rows.select(
        "row_id", *source.batch, *STAGING_RULES[source.name].key, "fault"
    )


def find_rejections(screened: DataFrame, source: Source) -> DataFrame:
    """The ``row_id`` of each screened row that staging drops, with the ``reason`` and the row kept instead."""
    rules = STAGING_RULES[source.name]
    key = [*source.batch, *rules.key]
    winner = "MAX(row_id)" if rules.keep_last else "MIN(row_id)"
    contested = aggregate_by(
        screened.filter("fault IS NULL"), key, winner=winner, rivals="COUNT(*)"
    ).filter("rivals > 1")
    dropped = lookup(screened, contested, key, ["winner"]).filter(
        "fault IS NOT NULL OR row_id <> winner"
    )
    return dropped.selectExpr(
        "row_id",
        "COALESCE(fault, 'DUPLICATE') AS reason",
        "IF(fault IS NULL, winner, NULL) AS kept_row_id",
    )


def get_rejected_rows(
    feed: DataFrame, source: Source, rejected: DataFrame
) -> DataFrame:
    """The rejections with their rows' raw cells. The other rows are neither parsed again nor shuffled."""
    candidates = prune_for_join(
        conform_to_source_schema(feed, source), rejected, "row_id"
    )
    return candidates.join(rejected, "row_id").selectExpr(
        f"'{source.name}' AS source",
        "row_id",
        *source.batch,
        "reason",
        "kept_row_id",
        f"TO_JSON(STRUCT({', '.join(source.columns)})) AS raw_cells",
        "source_file",
    )


def staging_counts(feed: DataFrame, staged: DataFrame, source: Source) -> DataFrame:
    """For each batch of the feed, how many rows were read, staged and filtered out."""
    rows = [
        frame.selectExpr(
            f"'{source.name}' AS source",
            source.tenant,
            "batch_date",
            f"{frame is staged} AS is_staged",
        )
        for frame in (feed, staged)
    ]
    counts = aggregate_by(
        union_all(rows),
        ["source", "tenant_id", "batch_date"],
        rows_read="COUNT_IF(NOT is_staged)",
        rows_staged="COUNT_IF(is_staged)",
    )
    return with_sql(
        counts.filter("rows_read > 0"), rows_filtered="rows_read - rows_staged"
    )


def _transform_sales(admitted: DataFrame) -> DataFrame:
    rows = _with_labels(admitted, SALES).withColumns(
        {
            **_apply_to_columns(
                clean_text, "customer_code", "employee_code", "return_reason"
            ),
            **_apply_to_columns(_parse_price, "unit_price", "discount"),
            **_apply_to_columns(_parse_positive_int, "line_number"),
            "is_return": _cached_rule_expr(parse_flag, "return_flag"),
        }
    )
    return with_sql(
        rows,
        gross=cast_amount("quantity * unit_price"),
        net=cast_amount("GREATEST(gross - discount, 0)"),
        is_high_value=f"net > {HIGH_VALUE_SALE}",
        is_discounted="discount > 0",
        is_online="channel IN ('Online', 'SOCIAL MEDIA')",
    )


def _transform_inventory(admitted: DataFrame) -> DataFrame:
    rows = _with_labels(admitted, INVENTORY).withColumns(
        {
            **_apply_to_columns(
                parse_whole, "received_qty", "sold_qty", "returned_qty", "adjusted_qty"
            ),
            **_apply_to_columns(_parse_positive_int, "reorder_level"),
        }
    )
    cover = ratio_half_even("closing_qty", "sold_qty", 1)
    return with_sql(
        rows,
        closing_qty="opening_qty + received_qty - sold_qty - returned_qty + adjusted_qty",
        stock_value=cast_amount("GREATEST(closing_qty, 0) * unit_cost"),
        alert_level="""CASE
            WHEN closing_qty < reorder_level THEN 'Critical'
            WHEN closing_qty < 2 * reorder_level THEN 'Low'
            WHEN closing_qty > 5 * reorder_level THEN 'Overstock'
            ELSE 'Normal' END""",
        stock_status="""CASE
            WHEN closing_qty <= 0 THEN 'OutOfStock'
            WHEN closing_qty < reorder_level THEN 'LowStock'
            WHEN closing_qty > 5 * reorder_level THEN 'Overstock'
            ELSE 'InStock' END""",
        days_of_stock=f"CAST(IF(closing_qty > 0 AND sold_qty > 0, {cover}, -1) AS DECIMAL(18,1))",
    )


def _transform_purchases(admitted: DataFrame) -> DataFrame:
    rows = _with_labels(admitted, PURCHASE).withColumns(
        {
            **_apply_to_columns(clean_text, "supplier_code", "grn_number", "notes"),
            **_apply_to_columns(_parse_price, "unit_cost", "discount", "tax"),
            **_apply_to_columns(parse_date, *PURCHASE.other_dates),
            **_apply_to_columns(_parse_positive_int, "quantity"),
            **_apply_to_columns(parse_whole, "received_qty"),
        }
    )
    return with_sql(
        rows,
        total_cost=cast_amount("quantity * unit_cost"),
        net_cost=cast_amount("GREATEST(total_cost - discount, 0)"),
        gross_cost=cast_amount("net_cost + tax"),
    )


def _keep_last_per_code(
    feed: DataFrame, source: Source, batch: Sequence[str]
) -> DataFrame:
    """The last entry for each code in each listing. If that one proves invalid, no earlier twin takes its place."""
    code = f"{source.name}_code"
    coded = with_columns_no_pushdown(feed, {code: clean_text(code)}).filter(
        f"{code} IS NOT NULL"
    )
    return keep_first_per_key(coded, [*batch, code], ["row_id DESC"])


def _with_required_columns(rows: DataFrame, **required: Column) -> DataFrame:
    return with_columns_no_pushdown(rows, required).dropna(subset=list(required))


def _transform_products(entries: DataFrame) -> DataFrame:
    named = _with_required_columns(entries, product_name=clean_text("product_name"))
    rows = _with_labels(named, PRODUCT).withColumns(
        {
            **_apply_to_columns(clean_text, "brand", "subcategory", "sku", "barcode"),
            **_apply_to_columns(_parse_price, "cost_price", "list_price"),
        }
    )
    cost_share = ratio_half_even("cost_price", "list_price", 4)
    margin = ratio_half_even("100 * (list_price - cost_price)", "list_price", 2)
    return with_sql(
        rows,
        price_ratio=f"CAST(IF(list_price > 0, {cost_share}, 0) AS DECIMAL(20,4))",
        margin_pct=f"CAST(IF(list_price > cost_price, {margin}, 0) AS DECIMAL(5,2))",
        price_valid="list_price > cost_price",
        is_promotion=f"list_price <= {PROMOTION_MARKUP} * cost_price",
    )


def _transform_suppliers(entries: DataFrame) -> DataFrame:
    optional = [field.name for field in SUPPLIER.fields if not field.required]
    return _with_required_columns(
        entries, supplier_name=clean_text("supplier_name")
    ).withColumns(_apply_to_columns(clean_text, *optional))


def _clean_person_columns(entries: DataFrame, source: Source) -> DataFrame:
    rows = with_columns_no_pushdown(
        entries,
        {"full_name": person_name("full_name"), "birth_date": parse_date("birth_date")},
    )
    other_dates = [name for name in source.other_dates if name != "birth_date"]
    return _with_labels(rows.filter("full_name IS NOT NULL"), source).withColumns(
        {
            "phone": phone_number("phone"),
            "email": email_address("email"),
            **_apply_to_columns(parse_date, *other_dates),
        }
    )


def _transform_customers(entries: DataFrame) -> DataFrame:
    rows = (
        _clean_person_columns(entries, CUSTOMER)
        .filter("birth_date IS NULL OR birth_date <= batch_date")
        .withColumns(
            {
                "address": clean_text("address"),
                "points": parse_whole("points", minimum=0),
                "age": age_in_years("birth_date", "batch_date"),
            }
        )
    )
    tiers = " ".join(
        f"WHEN points >= {points} THEN '{tier}'"
        for tier, points in LOYALTY_TIERS.items()
    )
    return with_sql(
        rows,
        loyalty_tier=f"CASE {tiers} END",
        membership_years="LEAST(GREATEST(INT(DATEDIFF(batch_date, member_since) / 365.25), 0), 50)",
    )


def _transform_employees(entries: DataFrame) -> DataFrame:
    unless_ahead = {
        name: f"IF({name} <= batch_date, {name}, NULL)" for name in EMPLOYEE.other_dates
    }
    rows = with_sql(
        _clean_person_columns(entries, EMPLOYEE), **unless_ahead
    ).withColumns(
        {
            "age": age_in_years("birth_date", "batch_date"),
            "tenure_days": tenure_in_days("hire_date", "leave_date", "batch_date"),
        }
    )
    return with_sql(
        rows,
        is_active="leave_date IS NULL",
        tenure_years="CAST(LEAST(tenure_days / 365.25, 50) AS DECIMAL(3,1))",
    )


def _transform_stores(entries: DataFrame) -> DataFrame:
    named = _with_required_columns(
        entries, **_apply_to_columns(clean_text, "store_name", "city")
    )
    rows = named.withColumns(
        {
            **_apply_to_columns(
                clean_text, "store_type", "address", "ward", "district", "region"
            ),
            **_apply_to_columns(clean_text, "phone", "email", "manager_name"),
            **_apply_to_columns(parse_date, *STORE.other_dates),
            "city": labels.STORE_CITY.label("city"),
        }
    )
    return with_sql(
        rows,
        age_days="IF(open_date > batch_date, 0, DATEDIFF(batch_date, open_date))",
        is_active="close_date IS NULL",
    )


def _apply_to_columns(rule: Callable[[str], Column], *names: str) -> dict[str, Column]:
    return {name: _cached_rule_expr(rule, name) for name in names}


@cache
def _cached_rule_expr(rule: Callable[[str], Column], name: str) -> Column:
    """Building an expression takes dozens of calls into the JVM, and a stream needs the same ones every increment."""
    return rule(name)


def _with_labels(rows: DataFrame, source: Source) -> DataFrame:
    vocabularies = VOCABULARIES[source.name]
    cleaned = rows.withColumns(_apply_to_columns(clean_text, *vocabularies))
    return cleaned.withColumns(
        {name: vocabulary.label(name) for name, vocabulary in vocabularies.items()}
    )


_TRANSFORMS = {
    SALES.name: _transform_sales,
    INVENTORY.name: _transform_inventory,
    PURCHASE.name: _transform_purchases,
    PRODUCT.name: _transform_products,
    SUPPLIER.name: _transform_suppliers,
    CUSTOMER.name: _transform_customers,
    EMPLOYEE.name: _transform_employees,
    STORE.name: _transform_stores,
}
