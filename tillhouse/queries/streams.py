"""Streaming jobs run against a replay of the recorded input. Each returns its final output table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import facts
from tillhouse.plans.dimensions import Dimension
from tillhouse.queries.workspace import warehouse_with
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.files import DELIVERY_SCHEMA
from tillhouse.sources.specs import INVENTORY, SALES, Source
from tillhouse.streaming import files, sales_totals, stock_alerts
from tillhouse.streaming.facts import stream_fact
from tillhouse.streaming.increments import replay
from tillhouse.warehouse.tables import Warehouse


def _prepare_stream(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    dimensions: Sequence[Dimension] = (),
) -> tuple[Warehouse, DataFrame]:
    """Return a warehouse with the dimensions loaded and a stream that replays the source feed in arrival order."""
    feed_df = InputFolder(spark, data_dir)[source.feed_table]
    load_dimensions = partial(warehouse_with, spark, data_dir, dimensions=dimensions)
    replay_feed = partial(
        replay, feed_df, source.feed_schema, order=["batch_date", "row_id"]
    )
    warehouse, stream_df = run_concurrently(spark, [load_dimensions, replay_feed])
    return warehouse, stream_df


def _stream_fact(
    spark: SparkSession, data_dir: str, fact: facts.Fact, columns: str
) -> DataFrame:
    warehouse, stream_df = _prepare_stream(
        spark, data_dir, fact.source, fact.dimensions
    )
    stream_fact(warehouse, fact, stream_df)
    return warehouse[fact.table].select(*fact.grain, "row_id", *columns.split())


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw sales lines into the sales fact table, deduplicating by invoice and product."""
    columns = "sale_date store_code customer_code employee_code quantity gross net cost profit is_return"
    return _stream_fact(spark, data_dir, facts.SALES, columns)


def stream_fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed snapshots into the inventory fact table. Corrections overwrite earlier records."""
    columns = "closing_qty closing_value reorder_level days_of_stock stock_status movement_type"
    return _stream_fact(spark, data_dir, facts.INVENTORY, columns)


def stream_fact_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream purchase lines into the purchase fact table, skipping orders resent in later batches."""
    columns = "order_date store_code supplier_code quantity received_qty total_cost net_cost payment_status"
    return _stream_fact(spark, data_dir, facts.PURCHASES, columns)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of deduplicated sales per tenant and business day, including late-arriving lines."""
    warehouse, stream_df = _prepare_stream(spark, data_dir, SALES)
    sales_totals.stream_sales_totals(warehouse, stream_df, [sales_totals.DAILY_SALES])
    return warehouse.business_rows(sales_totals.DAILY_SALES.table)


def stream_late_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, duplicate and invalid sales lines in each tenant's deliveries to monitor data quality."""
    warehouse, stream_df = _prepare_stream(spark, data_dir, SALES)
    sales_totals.stream_sales_totals(warehouse, stream_df, [sales_totals.ARRIVALS])
    return sales_totals.summarize_late_arrivals(warehouse[sales_totals.ARRIVALS.table])


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live shortage alerts from the inventory stream, clearing an alert when stock recovers."""
    warehouse, stream_df = _prepare_stream(
        spark, data_dir, INVENTORY, facts.INVENTORY.dimensions
    )
    stock_alerts.stream_stock_alerts(warehouse, stream_df)
    return warehouse.business_rows("live_stock_alerts")


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each sales file once on arrival, quarantine invalid files, and return each file's ingestion status."""
    warehouse = Warehouse.temporary(spark)
    deliveries_df = InputFolder(spark, data_dir)["drop_files"]
    files.stream_sales_files(
        warehouse,
        replay(deliveries_df, DELIVERY_SCHEMA, order=["delivered_at", "file_path"]),
    )
    return files.summarize_ingested_files(warehouse)
