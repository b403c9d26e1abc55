"""Queries over the run log and the error log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ranking import with_banded_row_numbers
from tillhouse.operators.rows import lookup, with_sql
from tillhouse.plans import Tables
from tillhouse.plans.watermarks import FAILED, RUNNING, SUCCESS
from tillhouse.sources.specs import SHARED


def recent_runs(run_log_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently started steps across all tenants, ranked newest first."""
    newest_first = [F.desc("start_time"), F.desc("run_id")]
    # Top-N is computed per partition first, and the unpartitioned window below sees at most ``limit`` rows.
    recent_df = run_log_df.orderBy(*newest_first).limit(limit)
    return recent_df.withColumn(
        "list_rank", F.row_number().over(Window.orderBy(*newest_first)).cast("bigint")
    )


def run_history(tables: Tables) -> DataFrame:
    """Return each registered tenant's steps and the shared catalog steps, ranked newest first per ``viewer_id``."""
    viewers_df = tables["tenants"].selectExpr(
        "tenant_id AS viewer_id",
        f"EXPLODE(ARRAY_DISTINCT(ARRAY(tenant_id, '{SHARED}'))) AS tenant_id",
    )
    steps_df = lookup(
        tables["run_log"], viewers_df, ["tenant_id"], ["viewer_id"], how="inner"
    )
    return with_sql(
        with_banded_row_numbers(
            steps_df, "-(run_id DIV 65536)", [F.desc("run_id")], list_rank=["viewer_id"]
        ),
        status_label=f"IF(status IN ('{SUCCESS}', '{FAILED}', '{RUNNING}'), INITCAP(status), status)",
    )


def error_history(tables: Tables) -> DataFrame:
    """Return each tenant's load errors, ranked newest first and labeled resolved or pending."""
    newest_first = [F.desc("logged_at"), F.desc("error_id")]
    band_expr = "STRUCT(-UNIX_MICROS(logged_at), -(error_id DIV 65536))"
    errors_df = with_banded_row_numbers(
        tables["error_log"], band_expr, newest_first, list_rank=["tenant_id"]
    )
    return with_sql(errors_df, status_label="IF(is_resolved, 'Resolved', 'Pending')")
