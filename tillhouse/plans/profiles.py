"""Profiling summaries of raw and staged data, for sanity-checking a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import LabelMapping
from tillhouse.functions.money import cast_amount
from tillhouse.functions.text import clean_text
from tillhouse.operators.rows import aggregate_by, with_sql
from tillhouse.operators.tally import Metric, aggregate_metrics

TOP_N = 10
LISTING_KEY = ["tenant_id", "batch_date"]


def _count_and_date_range_aggs(date_col: str) -> dict[str, str]:
    return {
        "row_count": "COUNT(*)",
        "first_date": f"MIN({date_col})",
        "last_date": f"MAX({date_col})",
    }


def _sum_aggs(*columns: str) -> dict[str, str]:
    return {name: cast_amount(f"SUM({name})") for name in columns}


def _distinct_count_aggs(**columns: str) -> dict[str, str]:
    return {alias: f"COUNT(DISTINCT {column})" for alias, column in columns.items()}


def _mean_of_non_zero(column: str) -> str:
    return f"DOUBLE(SUM({column})) / GREATEST(COUNT_IF({column} <> 0), 1)"


def summarize_sales(staged_df: DataFrame) -> DataFrame:
    """Summarize sales per tenant: row count, date range, amounts, flag counts and distinct codes."""
    return aggregate_by(
        staged_df,
        ["tenant_id"],
        **_count_and_date_range_aggs("sale_date"),
        **_sum_aggs("gross", "discount", "net"),
        **{
            f"{flag}_rows": f"COUNT_IF(is_{flag})"
            for flag in ("return", "high_value", "discounted", "online")
        },
        **_distinct_count_aggs(
            invoices="invoice_number",
            products="product_code",
            customers="customer_code",
            stores="store_code",
        ),
    )


def summarize_inventory(staged_df: DataFrame) -> DataFrame:
    """Summarize inventory per tenant: quantities, value, alert levels, and store and product coverage."""
    levels = ("Critical", "Low", "Normal", "Overstock")
    return aggregate_by(
        staged_df,
        ["tenant_id"],
        **_count_and_date_range_aggs("snapshot_date"),
        closing_qty="SUM(closing_qty)",
        **_sum_aggs("stock_value"),
        avg_closing_qty="SUM(closing_qty) / COUNT(*)",
        avg_unit_cost=_mean_of_non_zero("unit_cost"),
        **{
            f"{level.lower()}_rows": f"COUNT_IF(alert_level = '{level}')"
            for level in levels
        },
        out_of_stock_rows="COUNT_IF(stock_status = 'OutOfStock')",
        **_distinct_count_aggs(stores="store_code", products="product_code"),
    )


def summarize_purchases(staged_df: DataFrame) -> DataFrame:
    """Summarize purchases per tenant: costs, quality and payment status counts, and distinct codes."""
    statuses = {
        "quality": ("Passed", "Failed", "Pending"),
        "payment": ("Paid", "Pending", "Overdue"),
    }
    return aggregate_by(
        staged_df,
        ["tenant_id"],
        **_count_and_date_range_aggs("order_date"),
        **_sum_aggs("total_cost", "discount", "net_cost", "tax", "gross_cost"),
        **{
            f"{status_type}_{status.lower()}": f"COUNT_IF({status_type}_status = '{status}')"
            for status_type in statuses
            for status in statuses[status_type]
        },
        **_distinct_count_aggs(
            suppliers="supplier_code",
            products="product_code",
            stores="store_code",
            orders="order_number",
        ),
    )


def summarize_products(staged_df: DataFrame) -> DataFrame:
    """Summarize each catalog snapshot: average prices and margin, promotions, categories and brands."""
    return aggregate_by(
        staged_df,
        ["batch_date"],
        row_count="COUNT(*)",
        **{
            f"avg_{name}": _mean_of_non_zero(name)
            for name in ("cost_price", "list_price", "margin_pct")
        },
        valid_prices="COUNT_IF(price_valid)",
        promotions="COUNT_IF(is_promotion)",
        **_distinct_count_aggs(categories="category", brands="brand"),
    )


def _compute_listing_metrics(staged_df: DataFrame, metrics: list[Metric]) -> DataFrame:
    return (
        aggregate_metrics(staged_df, LISTING_KEY, metrics)
        .withColumnRenamed("figure", "metric")
        .drop("sublabel")
    )


def summarize_customers(staged_df: DataFrame) -> DataFrame:
    """Summarize each customer snapshot: age, gender, loyalty points, and distribution by tier and type."""
    metrics = [
        Metric("rows"),
        Metric("total_points", "points"),
        Metric("avg_age", "NULLIF(age, 0)", mean=True),
        Metric("avg_points", "NULLIF(points, 0)", mean=True),
        Metric("male", "INT(gender <=> 'Nam')"),
        Metric("female", "INT(gender <=> 'Nữ')"),
        Metric("unknown_gender", "INT(gender IS NULL)"),
        Metric("loyalty_tier", label="loyalty_tier"),
        Metric("customer_type", label="customer_type"),
    ]
    return _compute_listing_metrics(staged_df, metrics)


def summarize_employees(staged_df: DataFrame) -> DataFrame:
    """Summarize each employee snapshot: age, tenure, active counts, gender, and top ten job titles and departments."""
    metrics = [
        Metric("rows"),
        Metric("active", "INT(is_active)"),
        Metric("inactive", "INT(NOT is_active)"),
        Metric("avg_age", "NULLIF(age, 0)", mean=True),
        Metric("avg_tenure_years", "NULLIF(tenure_years, 0)", mean=True),
        *(
            Metric(name, label=name, where=f"{name} IS NOT NULL")
            for name in ("gender", "job_title", "department")
        ),
    ]
    rank = f"ROW_NUMBER() OVER (PARTITION BY {', '.join(LISTING_KEY)}, metric ORDER BY value DESC, label)"
    return (
        with_sql(_compute_listing_metrics(staged_df, metrics), place=rank)
        .filter(f"place <= {TOP_N}")
        .drop("place")
    )


def approximate_sales_distincts(
    staged_df: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct invoices, customers and products per tenant and month, with tenant totals as month 0.

    Totals merge the monthly HyperLogLog sketches, so the input is scanned once and only sketches are shuffled.
    At 14 bits the standard error is 0.8%.
    """
    columns = {
        "invoices": "invoice_number",
        "customers": "customer_code",
        "products": "product_code",
    }
    sketches_df = aggregate_by(
        staged_df,
        ["tenant_id", "YEAR(sale_date) * 100 + MONTH(sale_date) AS month"],
        row_count="COUNT(*)",
        **{
            alias: f"HLL_SKETCH_AGG({column}, {precision_bits})"
            for alias, column in columns.items()
        },
    )
    return aggregate_by(
        with_sql(sketches_df, month_key="EXPLODE(ARRAY(month, 0))"),
        ["tenant_id", "month_key"],
        row_count="SUM(row_count)",
        **{alias: f"HLL_SKETCH_ESTIMATE(HLL_UNION_AGG({alias}))" for alias in columns},
    )


def unpivot_fields(raw_df: DataFrame, fields: list[str], *id_cols: str) -> DataFrame:
    """Unpivot ``fields`` into ``field`` (name) and ``cell`` (value) columns, keeping ``id_cols``."""
    return raw_df.unpivot(list(id_cols), fields, "field", "cell")


def spelling_counts(
    raw_df: DataFrame, mappings: Mapping[str, LabelMapping]
) -> DataFrame:
    """Return the label and row count of each cleaned ``value`` in the given columns, to find unmapped spellings.

    Raw values are aggregated first, so each distinct spelling is cleaned once rather than once per row.
    """
    raw_counts_df = aggregate_by(
        unpivot_fields(raw_df, list(mappings)), ["field", "cell"], row_count="COUNT(*)"
    )
    cleaned_df = raw_counts_df.withColumn("value", clean_text("cell"))
    value_counts_df = aggregate_by(
        cleaned_df, ["field", "value"], row_count="SUM(row_count)"
    )
    label_exprs = (
        F.when(F.expr(f"field = '{name}'"), mapping.label("value"))
        for name, mapping in mappings.items()
    )
    labeled_df = value_counts_df.withColumn("label", F.coalesce(*label_exprs))
    return labeled_df.selectExpr(
        "field", "COALESCE(value, '') AS value", "label", "row_count"
    )
