"""Ingest source files as they arrive."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tillhouse.jobs.files import extract_files
from tillhouse.operators.rows import aggregate_by
from tillhouse.plans import Tables
from tillhouse.session import materialized
from tillhouse.sources.drop_folder import list_drop_folder, read_listed_files
from tillhouse.sources.specs import SALES, Source
from tillhouse.streaming.increments import run_stream
from tillhouse.warehouse.tables import Warehouse


def stream_sales_files(
    warehouse: Warehouse, file_stream: DataFrame, every: str | None = None
) -> None:
    """Load each new sales file into ``sales_records`` exactly once and record its status in ``file_log``."""
    run_stream(
        warehouse,
        "sales_files",
        file_stream,
        lambda files, _: extract_files(warehouse, files, [SALES]),
        every,
    )


def watch_sales_folder(
    warehouse: Warehouse, root: str, every: str | None = None, source: Source = SALES
) -> None:
    """Ingest new and modified sales files from a drop folder, once or at the interval given by ``every``.

    A modified file replaces its earlier records. Spark's file source tracks files by path only and would miss
    corrections, so a rate source triggers folder polling instead.
    """
    spark = warehouse.spark
    ingested = warehouse.table("ingested_deliveries")

    def poll(*_) -> None:
        with ExitStack() as stack:
            listing = list_drop_folder(
                spark, root, lambda df: stack.enter_context(materialized(df))
            )
            unprocessed = listing.filter(f"source = '{source.name}'").join(
                ingested.read(), "delivery_id", "left_anti"
            )
            new_files = stack.enter_context(materialized(unprocessed))
            if not new_files.isEmpty():
                extract_files(warehouse, read_listed_files(new_files, root), [source])
                ingested.append(new_files)

    if every is None:
        return poll()
    run_stream(
        warehouse,
        "sales_folder",
        spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
        poll,
        every,
    )


def summarize_ingested_files(tables: Tables) -> DataFrame:
    """Return each sales file's status with its stored record count, total quantity and latest sale time."""
    aggregations = {
        "records": "COUNT(*)",
        "quantity": "SUM(quantity)",
        "last_sold_at": "MAX(sold_at)",
    }
    file_totals = aggregate_by(tables["sales_records"], ["file_path"], **aggregations)
    files = (
        tables["file_log"]
        .filter(f"source = '{SALES.name}'")
        .select("file_path", "tenant_id", "status")
    )
    return files.join(file_totals, "file_path", "left").fillna(0)
