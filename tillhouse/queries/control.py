"""Queries on the control tables: the tenant registry, watermarks, run log and error log."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import runlog
from tillhouse.jobs.maintenance import import_errors, purge_errors
from tillhouse.jobs.staging import extract_increment
from tillhouse.operators.rows import union_all
from tillhouse.plans import logs, watermarks
from tillhouse.queries.workspace import AS_OF
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.specs import TRANSACTION_SOURCES, Source
from tillhouse.warehouse.access import ADMINISTRATOR, register_views
from tillhouse.warehouse.tables import Warehouse


def list_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all registered tenants, ranked by name. The scoped view ``v_tenants`` limits viewers to their own tenant."""
    tenants = register_views(spark, InputFolder(spark, data_dir), ["v_tenants"]).read(
        "v_tenants", ADMINISTRATOR
    )
    return tenants.select(
        "tenant_id", "list_rank", "tenant_name", "is_active", "created_at"
    )


def update_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full run log and store each source's load state. Only a successful run advances the watermark."""
    warehouse = Warehouse.temporary(spark)
    runlog.update_watermarks(warehouse, InputFolder(spark, data_dir)["run_log"])
    return warehouse.business_rows("watermarks")


def list_active_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the next extract start for each active tenant and source."""
    inputs = InputFolder(spark, data_dir)
    return watermarks.active_watermarks(
        inputs["tenants"], watermarks.apply_updates(inputs["run_log"])
    )


def extract_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sales, inventory and purchase rows dated after each tenant's last successful load."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    runlog.update_watermarks(warehouse, inputs["run_log"])

    def extract(source: Source) -> DataFrame:
        job = partial(extract_increment, warehouse, source, inputs.feed(source))
        runlog.run_logged(warehouse, f"extract_{source.name}", job)
        extracted = warehouse[f"{source.name}_extract"]
        return extracted.selectExpr(
            f"'{source.name}' AS source",
            "row_id",
            "tenant_id",
            "event_at",
            "extract_from",
        )

    return union_all(
        run_concurrently(
            spark, [partial(extract, source) for source in TRANSACTION_SOURCES]
        )
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently started load steps across all tenants."""
    return logs.recent_runs(InputFolder(spark, data_dir)["run_log"]).select(
        """run_id list_rank tenant_id procedure_name status rows_processed start_time end_time duration_seconds
        error_message""".split()
    )


def purge_error_log(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Delete resolved entries, and those over 90 days old, from a copy of the error log. Returns the remaining rows."""
    warehouse = Warehouse.temporary(spark)
    import_errors(warehouse, InputFolder(spark, data_dir)["error_log"])
    runlog.run_logged(
        warehouse, "purge_errors", lambda: purge_errors(warehouse, as_of, resolved=True)
    )
    return warehouse["error_log"].select(
        "error_id tenant_id source_table error_type source_key raw_data batch_date logged_at is_resolved".split()
    )
