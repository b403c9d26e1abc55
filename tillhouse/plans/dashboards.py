"""Datasets for the five dashboards: one row per tenant, chart and label, computed in one pass over each mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.tally import Metric, aggregate_metrics
from tillhouse.plans import Tables
from tillhouse.plans.marts import IS_SHORTAGE


def _build_charts(
    df: DataFrame, metrics: Sequence[Metric], value_type: str = "DOUBLE"
) -> DataFrame:
    return aggregate_metrics(df, ["tenant_id"], metrics, value_type).withColumnRenamed(
        "figure", "chart"
    )


def _build_money_charts(df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    return _build_charts(df, metrics, "DECIMAL(38,2)").drop("sublabel")


def sales(tables: Tables) -> DataFrame:
    """Compute revenue, profit and order totals, and revenue by day and by category."""
    metrics = [
        Metric("revenue", "revenue"),
        Metric("profit", "profit"),
        Metric("orders", "orders"),
        Metric("revenue_by_day", "revenue", label="date_key"),
        Metric("revenue_by_category", "revenue", label="category"),
    ]
    return _build_money_charts(tables["sales_summary"], metrics)


def inventory(tables: Tables) -> DataFrame:
    """Compute shortages by product, average days of stock, and stock by store summed over all inventory snapshots."""
    alert_metrics = [
        Metric(
            "alert_count",
            label="alert_level",
            sublabel="product_code",
            where=IS_SHORTAGE,
        ),
        Metric(
            "alert_stock",
            "closing_qty",
            label="alert_level",
            sublabel="product_code",
            where=IS_SHORTAGE,
        ),
        Metric("avg_days_of_stock", "days_of_stock", mean=True),
    ]
    stock_metrics = [Metric("stock_by_store", "closing_qty", label="store_code")]
    return _build_charts(tables["inventory_alerts"], alert_metrics).union(
        _build_charts(tables["fact_inventory"], stock_metrics)
    )


def customers(tables: Tables) -> DataFrame:
    """Compute segment sizes, average spend per segment, and the heat map of recency by RFM score."""
    metrics = [
        Metric("customers_by_segment", label="segment"),
        Metric("avg_monetary_by_segment", "monetary", label="segment", mean=True),
        Metric("heatmap", label="recency_days", sublabel="rfm_score"),
    ]
    return _build_charts(tables["customer_rfm"], metrics)


def employees(tables: Tables) -> DataFrame:
    """Compute revenue per employee, average order value, and daily orders per employee."""
    metrics = [
        Metric("revenue_by_employee", "revenue", label="employee_code"),
        Metric("avg_basket", "avg_order_value", mean=True),
        Metric("orders_by_day", "orders", label="date_key", sublabel="employee_code"),
    ]
    return _build_charts(tables["employee_performance"], metrics)


def purchases(tables: Tables) -> DataFrame:
    """Compute cost and order totals, and cost by supplier and by day. Cost is before discount and tax."""
    metrics = [
        Metric("cost", "total_cost"),
        Metric("orders", "orders"),
        Metric("cost_by_supplier", "total_cost", label="supplier_code"),
        Metric("cost_by_day", "total_cost", label="date_key"),
    ]
    return _build_money_charts(tables["purchase_summary"], metrics)
