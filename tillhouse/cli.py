"""Load, inspect and maintain a retail warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import facts, files, maintenance
from tillhouse.jobs.marts import refresh_mart, score_churn
from tillhouse.jobs.nightly import STAGES, Run, RunOptions
from tillhouse.jobs.runlog import COUNT_COLUMNS, run_logged
from tillhouse.jobs.staging import quarantine
from tillhouse.layouts import LAYOUTS
from tillhouse.plans.derived import MARTS
from tillhouse.plans.facts import FACTS
from tillhouse.plans.logs import recent_runs
from tillhouse.plans.tenants import find_tenant, filter_by_tenants, tenant_list
from tillhouse.plans.watermarks import FAILED
from tillhouse.session import build_session
from tillhouse.sources.drop_folder import read_drop_folder
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.specs import (
    INVENTORY,
    SALES,
    SOURCES,
    TRANSACTION_SOURCES,
    Source,
)
from tillhouse.streaming.facts import stream_fact
from tillhouse.streaming.files import watch_sales_folder
from tillhouse.streaming.increments import read_parquet_stream
from tillhouse.streaming.sales_totals import stream_sales_totals
from tillhouse.streaming.stock_alerts import stream_stock_alerts
from tillhouse.warehouse.access import VIEWS, SessionViews, register_views, set_scope
from tillhouse.warehouse.isolation import ANALYST_VIEWS, check_isolation
from tillhouse.warehouse.tables import Warehouse

_SOURCES = {source.name: source for source in SOURCES}
_FACTS = {fact.table: fact for fact in FACTS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in a new session unless one is given, and return the process's exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(args.log_level)
    return args.command(Warehouse(spark or build_session(), args.warehouse), args) or 0


def _run(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Load the batches that are due, from raw feeds to marts. Prints the report, and exits with 1 if the run failed."""
    inputs = InputFolder(warehouse.spark, args.inputs)
    skipped = STAGES[1:] if args.stage_only else args.skip_stage
    options = RunOptions(
        args.as_of,
        args.tenant,
        args.skip_source,
        skipped,
        args.since,
        args.until,
        args.clear_staging,
    )
    run = Run(
        warehouse,
        warehouse.feed if args.drop_folder else inputs.feed,
        inputs["tenants"],
        options,
    )
    if args.drop_folder:
        sources = [
            source
            for name, source in _apply_sheet_overrides(args).items()
            if name not in args.skip_source
        ]
        files.land_drop_folder(warehouse, args.drop_folder, sources, args.tenant)
    report = run.execute()
    print(report.to_json())
    return int(report.status == FAILED)


def _quarantine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep the transaction rows that staging drops, with their reasons."""
    inputs = InputFolder(warehouse.spark, args.inputs)
    recent = f"batch_date >= DATE '{args.since}'"
    quarantine(
        warehouse,
        {source: inputs.feed(source).filter(recent) for source in TRANSACTION_SOURCES},
    )


def _validate_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Log which files of a drop folder can be loaded."""
    files.validate_files(warehouse, read_drop_folder(warehouse.spark, args.drop_folder))
    warehouse["file_log"].groupBy("status").count().show()


def _extract_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Read the records of a drop folder's files into one table per source."""
    sources = [
        source
        for name, source in _apply_sheet_overrides(args).items()
        if name in (args.source or _SOURCES)
    ]
    files.extract_files(
        warehouse, read_drop_folder(warehouse.spark, args.drop_folder), sources
    )


def _load_sales_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a drop folder's sales files straight into the sales facts."""
    deliveries = read_drop_folder(warehouse.spark, args.drop_folder)
    _run_and_print_counts(
        warehouse,
        "load_sales_from_files",
        lambda: files.load_sales_files(warehouse, deliveries),
    )


def _reload_day(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Clear one business day of a tenant from the facts and load it again from staging."""
    _run_and_print_counts(
        warehouse,
        "reload_day",
        lambda: facts.reload_day(
            warehouse, args.tenant, args.day, _FACTS.get(args.fact)
        ),
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load staged sales of a range of batch dates against the dimension versions of their day."""
    _run_and_print_counts(
        warehouse,
        "backfill_sales",
        lambda: facts.backfill_sales(warehouse, args.first, args.last),
    )


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute one mart."""
    _run_and_print_counts(
        warehouse,
        LAYOUTS[args.mart].job,
        lambda: refresh_mart(warehouse, args.mart, args.as_of, args.tenant),
    )


def _score_churn(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Learn churn risk from the stored sales, and score every customer who has bought."""
    score_churn(warehouse, args.as_of)


def _status(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print the tenant register, each source's load state and the most recent steps."""
    register = filter_by_tenants(
        tenant_list(InputFolder(warehouse.spark, args.inputs)), args.tenant
    )
    load_states = filter_by_tenants(warehouse["watermarks"], args.tenant).orderBy(
        "tenant_id", "source_type"
    )
    for rows in (
        register,
        load_states,
        recent_runs(filter_by_tenants(warehouse["run_log"], args.tenant)),
    ):
        rows.show(rows.count(), truncate=60)


def _tenant(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Print one tenant's entry in the register. Exits with 1 if there is none."""
    try:
        print(
            find_tenant(
                InputFolder(warehouse.spark, args.inputs)["tenants"], args.tenant_id
            ).asDict()
        )
    except LookupError as error:
        print(error)
        return 1
    return 0


def _purge_errors(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Delete old, and optionally all resolved, entries from the error log."""
    choice = {"resolved": args.resolved, "tenant_id": args.tenant}
    _run_and_print_counts(
        warehouse,
        "purge_errors",
        lambda: maintenance.purge_errors(warehouse, args.as_of, args.days, **choice),
    )


def _check(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the integrity checks. Exits with 1 if any fails."""
    report = maintenance.check_quality(
        warehouse, InputFolder(warehouse.spark, args.inputs)["tenants"]
    )
    report.orderBy("passed", "check_name").show(report.count(), truncate=False)
    return int(not report.filter("NOT passed").isEmpty())


def _check_isolation(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Check that each view shows every tenant all its own rows and no others. Exits with 1 if any does not."""
    readable = warehouse.with_inputs(
        tenants=InputFolder(warehouse.spark, args.inputs)["tenants"]
    )
    failures = check_isolation(
        readable, SessionViews(readable, ANALYST_VIEWS.values())
    ).filter("NOT passed")
    failures.show(failures.count(), truncate=60)
    return int(not failures.isEmpty())


def _show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Print rows of a view as one tenant sees it, or as the admin does."""
    spark = warehouse.spark
    register_views(
        spark,
        warehouse.with_inputs(tenants=InputFolder(spark, args.inputs)["tenants"]),
        [args.view],
    )
    set_scope(spark, args.tenant, admin=args.admin)
    spark.table(args.view).show(args.rows, truncate=False)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep a table up to date from the files that land in a folder."""

    def feed(source: Source) -> DataFrame:
        return read_parquet_stream(
            warehouse.spark, args.folder, source.feed_schema, args.files_per_increment
        )

    if args.name in _FACTS:
        stream_fact(
            warehouse, _FACTS[args.name], feed(_FACTS[args.name].source), args.every
        )
    elif args.name == "sales_totals":
        stream_sales_totals(warehouse, feed(SALES), every=args.every)
    elif args.name == "stock_alerts":
        stream_stock_alerts(warehouse, feed(INVENTORY), args.every)
    else:
        watch_sales_folder(warehouse, args.folder, args.every)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite a table as one load, and list the folders that it no longer reads."""
    maintenance.compact(warehouse, args.table)
    print("\n".join(warehouse.table(args.table).unused_loads()))


def _apply_sheet_overrides(args: argparse.Namespace) -> dict[str, Source]:
    """The sources, each trying the sheet names given for it before its own."""
    if unknown := {name for name, _ in args.sheet} - _SOURCES.keys():
        raise ValueError(f"not sources: {', '.join(sorted(unknown))}")
    return {
        name: source.with_sheets(
            *(sheet for owner, sheet in args.sheet if owner == name)
        )
        for name, source in _SOURCES.items()
    }


def _run_and_print_counts(
    warehouse: Warehouse, procedure: str, job: Callable[[], Sequence[DataFrame]]
) -> None:
    for entry in run_logged(warehouse, procedure, job):
        print(
            entry.tenant_id,
            *(
                f"{name}={getattr(entry, name)}"
                for name in COUNT_COLUMNS
                if getattr(entry, name)
            ),
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    common = {
        "--inputs": {
            "required": True,
            "help": "folder with tenants.parquet and the <source>_feed.parquet tables",
        },
        "--drop-folder": {
            "required": True,
            "help": "folder of delivered files, with a subfolder per tenant",
        },
        "--as-of": {
            **day,
            "default": date.today(),
            "help": "the business day taken for today",
        },
        "--sheet": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("SOURCE", "NAME"),
            "help": "try first",
        },
    }

    def command(handler: Callable, *options: str) -> argparse.ArgumentParser:
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(option, **common[option])
        return subparser

    run = command(_run, "--inputs", "--as-of", "--sheet")
    run.add_argument(
        "--drop-folder",
        help="land this folder's new files and load those instead of the feeds",
    )
    run.add_argument(
        "--tenant",
        action="append",
        help="load only this tenant, or SHARED for the catalogs; repeatable",
    )
    run.add_argument("--skip-source", action="append", default=[], choices=_SOURCES)
    run.add_argument("--skip-stage", action="append", default=[], choices=STAGES)
    run.add_argument(
        "--stage-only", action="store_true", help="write no dimension, fact or mart"
    )
    run.add_argument(
        "--clear-staging",
        action="store_true",
        help="rebuild the tenants' staging from the whole feeds",
    )
    run.add_argument(
        "--since",
        **day,
        help="load the batches from this date on even if they were loaded before",
    )
    run.add_argument(
        "--until",
        **day,
        help="leave transaction batches from this date on for a later run",
    )

    command(_quarantine, "--inputs").add_argument(
        "--since", **day, default=date.min, help="first batch date"
    )
    command(_validate_files, "--drop-folder")
    command(_extract_files, "--drop-folder", "--sheet").add_argument(
        "--source", action="append", choices=_SOURCES
    )
    command(_load_sales_files, "--drop-folder")

    reload_day = command(_reload_day)
    reload_day.add_argument("--tenant", required=True)
    reload_day.add_argument("--day", **day, required=True)
    reload_day.add_argument("--fact", choices=_FACTS, help="only this table")

    backfill = command(_backfill)
    backfill.add_argument("--first", **day, default=date.min)
    backfill.add_argument("--last", **day, default=date.max)

    refresh = command(_refresh, "--as-of")
    refresh.add_argument("mart", choices=MARTS)
    refresh.add_argument(
        "--tenant", action="append", help="only this tenant; repeatable"
    )

    purge = command(_purge_errors, "--as-of")
    purge.add_argument("--days", type=int, default=90, help="days of entries to keep")
    purge.add_argument(
        "--resolved",
        action="store_true",
        help="also delete resolved entries, however recent",
    )
    purge.add_argument("--tenant", help="only this tenant's entries")

    command(_score_churn, "--as-of")
    command(_status, "--inputs").add_argument(
        "--tenant", action="append", help="only this tenant; repeatable"
    )
    command(_tenant, "--inputs").add_argument("tenant_id")
    command(_check, "--inputs")
    command(_check_isolation, "--inputs")

    show = command(_show, "--inputs")
    show.add_argument("view", choices=VIEWS, metavar="VIEW", help=", ".join(VIEWS))
    show.add_argument("--rows", type=int, default=20)
    scope = show.add_mutually_exclusive_group(required=True)
    scope.add_argument("--tenant")
    scope.add_argument("--admin", action="store_true")

    stream = command(_stream)
    stream.add_argument(
        "name", choices=[*_FACTS, "sales_totals", "stock_alerts", "sales_files"]
    )
    stream.add_argument(
        "--folder",
        required=True,
        help="where Parquet files of the feed, or sales files, land",
    )
    stream.add_argument("--files-per-increment", type=int, default=1000)
    stream.add_argument(
        "--every",
        help='keep running and look again at this interval, such as "5 minutes"',
    )

    command(_compact).add_argument("table", choices=LAYOUTS, metavar="TABLE")
    return parser
