"""Watermarks for incremental loads: the load state and next extract start for each tenant and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import HISTORY_START, ntz_to_utc, parse_time
from tillhouse.operators.rows import (
    lookup,
    aggregate_by,
    with_columns_no_pushdown,
    with_sql,
)
from tillhouse.plans.tenants import active_tenants
from tillhouse.sources.specs import SOURCES, Source

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
WARNING = "WARNING"

WATERMARK_KEY = ["tenant_id", "source_type"]
IS_UPDATE = (
    f"source_type IS NOT NULL AND status IN ('{RUNNING}', '{SUCCESS}', '{FAILED}')"
)

_INITIAL_WATERMARK = f"TIMESTAMP '{HISTORY_START} 00:00:00Z'"
_EXTRACT_FROM = f"IF(last_status = '{SUCCESS}', watermark, {_INITIAL_WATERMARK})"


def apply_updates(
    run_log: DataFrame, current_watermarks: DataFrame | None = None
) -> DataFrame:
    """Return the watermark table with run log steps applied in order of time, then ``run_id``.

    Steps with no source, or with a status other than RUNNING, SUCCESS or FAILED, are ignored. Only a successful step
    advances ``watermark``. Steps may supply ``loaded_through`` (the last batch loaded) and ``load_time`` (the timestamp
    written to their rows). Nulls never overwrite values. Each column therefore takes its latest qualifying value,
    which an aggregation can compute without sorting a source's history.
    """
    loaded_through = (
        "loaded_through" if "loaded_through" in run_log.columns else "DATE(NULL)"
    )
    load_time = "load_time" if "load_time" in run_log.columns else "TIMESTAMP(NULL)"
    load_states = run_log.filter(IS_UPDATE).selectExpr(
        *WATERMARK_KEY,
        "run_id",
        "COALESCE(end_time, start_time) AS last_run_at",
        f"IF(status = '{SUCCESS}', last_run_at, NULL) AS watermark",
        f"{loaded_through} AS loaded_through",
        f"{load_time} AS load_time",
        "status AS last_status",
        "rows_extracted",
        "duration_seconds",
        "error_message AS notes",
        "TRUE AS is_step",
    )
    if current_watermarks is not None:
        load_states = load_states.unionByName(
            with_sql(current_watermarks, run_id="BIGINT(NULL)", is_step="FALSE")
        )

    def last_non_null(column: str, condition: str = "TRUE") -> str:
        return f"MAX_BY({column}, IF({column} IS NOT NULL AND {condition}, (last_run_at, run_id), NULL))"

    last_non_failed_count = last_non_null(
        "rows_extracted", f"NOT (is_step AND last_status = '{FAILED}')"
    )
    return aggregate_by(
        load_states,
        WATERMARK_KEY,
        watermark=f"COALESCE(MAX(watermark), {_INITIAL_WATERMARK})",
        last_status=last_non_null("last_status"),
        last_run_at="MAX(last_run_at)",
        rows_extracted=f"COALESCE({last_non_failed_count}, MIN_BY(rows_extracted, (is_step, last_run_at, run_id)))",
        duration_seconds=last_non_null("duration_seconds"),
        notes=last_non_null("notes"),
        loaded_through=last_non_null("loaded_through"),
        load_time=last_non_null("load_time"),
    )


def rewind_for_late_files(watermarks: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Rewind ``loaded_through`` to before any batch with a file that arrived after the last successful load."""
    files = landed_files.filter("status = 'OK'").withColumnRenamed(
        "source", "source_type"
    )
    late_files = files.join(
        watermarks.select(*WATERMARK_KEY, "watermark"), WATERMARK_KEY
    ).filter("landed_at > watermark")
    joined = watermarks.join(
        aggregate_by(late_files, WATERMARK_KEY, complete_through="MIN(batch_date) - 1"),
        WATERMARK_KEY,
        "left",
    )
    rewind_expr = (
        "IF(complete_through < loaded_through, complete_through, loaded_through)"
    )
    return with_sql(joined, loaded_through=rewind_expr).drop("complete_through")


def active_watermarks(tenants: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the next extract start for each active tenant and non-shared source, including those never loaded."""
    tenant_sources = F.lit([source.name for source in SOURCES if not source.shared])
    active_sources = active_tenants(tenants).select(
        "tenant_id", F.explode(tenant_sources).alias("source_type"), "tenant_name"
    )
    return active_sources.join(watermarks, WATERMARK_KEY, "left").selectExpr(
        *active_sources.columns,
        "watermark",
        "last_status",
        "last_run_at",
        "rows_extracted",
        f"{_EXTRACT_FROM} AS extract_from",
        f"IF(last_status = '{SUCCESS}', 'FOUND', 'DEFAULT') AS origin",
    )


def filter_since_watermark(
    feed: DataFrame, source: Source, watermarks: DataFrame
) -> DataFrame:
    """Keep rows dated after their tenant's watermark. Uses the initial watermark unless the last load succeeded."""
    events = with_columns_no_pushdown(
        feed, {"event_at": ntz_to_utc(parse_time(source.event_date))}
    )
    source_watermarks = watermarks.filter(f"source_type = '{source.name}'")
    joined = lookup(
        events, source_watermarks, ["tenant_id"], ["watermark", "last_status"]
    )
    return (
        with_sql(joined, extract_from=_EXTRACT_FROM)
        .filter("event_at > extract_from")
        .drop("watermark", "last_status")
    )
