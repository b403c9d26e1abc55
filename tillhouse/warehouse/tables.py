"""Versioned Parquet tables with atomic commits.

Plain Parquet has no ``MERGE`` or ``DELETE``, and overwriting partitions in place is not atomic. Each write therefore
goes to a new load folder and is committed by a small version file that lists the active folders::

    fact_sales/data/load=20250701T020000-1f3a9c2e/tenant_id=TN01/month_key=202506/part-....parquet
    fact_sales/versions/00000042.json

A job that fails before committing leaves the table unchanged. This module never deletes files, so an existing
DataFrame keeps reading the snapshot it was created from.
"""

import json
import math
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import cached_property, lru_cache, partial
from urllib.parse import unquote
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.filesystem import Folder
from tillhouse.layouts import LAYOUTS, Layout
from tillhouse.operators.rows import lookup, aggregate_by, union_all, with_sql
from tillhouse.operators.sizing import exceeds_single_task, scan_in_splits
from tillhouse.session import PARQUET_CODEC, create_scratch_folder, run_concurrently
from tillhouse.sources.specs import Source

# Compact once this many similarly sized loads accumulate, unless their files are already large.
# Loads under 1 MiB are treated as 1 MiB when assigning size tiers.
_LOADS_PER_MERGE = 4
_LARGE_FILE_BYTES = 32 * 2**20

# Callbacks keyed by warehouse root, invoked with the table name on each commit made by this process.
_WATCHERS: dict[str, WeakSet] = defaultdict(WeakSet)


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot.

    ``folders`` are relative to the table's data folder. ``serial_floor`` is the serial number high-water mark,
    excluding the last folder. ``published_at`` is a Unix timestamp.
    """

    number: int = 0
    folders: Collection[str] = ()
    serial_floor: int = 0
    published_at: float = 0


@dataclass(frozen=True)
class PrepartitionedRows:
    """Rows to write without another shuffle, since each task already holds a bounded share of a few partitions."""

    rows: DataFrame


Rows = DataFrame | PrepartitionedRows


@dataclass(frozen=True)
class WriteMetrics:
    """The folders and rows added and removed by a write. Rows rewritten unchanged count as both added and removed."""

    table: "Table"
    new_folders: Collection[str] = ()
    old_folders: Collection[str] = ()

    def __bool__(self) -> bool:
        return bool(self.new_folders or self.old_folders)

    @cached_property
    def added(self) -> DataFrame:
        return self.table.rows_in(self.new_folders)

    @cached_property
    def removed(self) -> DataFrame:
        return self.table.rows_in(self.old_folders)


class Table:
    """A versioned table. Writes within a process are serialized; a concurrent write from another process fails."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.layout = layout
        self._announce = on_commit
        self._data = f"{path}/data"
        self._versions = Folder(spark, f"{path}/versions")
        self._changing = threading.Lock()
        self._latest = TableVersion()
        # Committed folders are immutable, so their file listings are safe to cache.
        self._scan = lru_cache(maxsize=4)(partial(self._list_and_scan, spark))

    @property
    def is_written(self) -> bool:
        return bool(self._version().folders)

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table was never written."""
        return self.rows_in(self._version().folders)

    def rows_in(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, whether or not they belong to the current version."""
        return self._scan(frozenset(folders)).drop("_file")

    def read_in_pieces(self) -> DataFrame:
        """Like :meth:`read`, but split for writing to another table without a shuffle. Triggers a row count."""
        folders = self._version().folders
        return self._in_pieces(folders, self.rows_in(folders).count() if folders else 0)

    def append(self, rows: Rows) -> WriteMetrics:
        """Append rows without rewriting existing data."""
        with self._changing:
            version = self._version()
            return WriteMetrics(self, self._publish(version, version.folders, [rows]))

    def overwrite(self, rows: Rows | None) -> WriteMetrics:
        """Replace all rows, or truncate the table if ``rows`` is ``None``."""
        with self._changing:
            version = self._version()
            return WriteMetrics(
                self, self._publish(version, [], [rows]), version.folders
            )

    def replace_where(
        self, condition: Column, rows: Rows | None = None
    ) -> WriteMetrics:
        """Atomically delete the rows matching ``condition`` and insert ``rows``."""
        return self._replace(
            doomed=lambda existing_df: existing_df.filter(condition),
            spared=lambda existing_df: existing_df.filter(
                ~F.coalesce(condition, F.lit(False))
            ),
            rows=rows,
            in_place=True,
        )

    def replace_matching(
        self,
        keys_df: DataFrame,
        rows: Rows | None = None,
        *,
        span: str | None = None,
        within: Column | None = None,
    ) -> WriteMetrics:
        """Atomically delete the rows matching ``keys_df`` on all of its columns and insert ``rows``.

        Two hints enable partition pruning and file skipping. ``span`` names a key column that increases across loads;
        only its min/max range in ``keys_df`` is scanned. ``within`` is a predicate all rows to delete must satisfy.
        """

        def find_rows_to_delete(df: DataFrame) -> DataFrame:
            if span:
                df = df.filter(
                    F.col(span).between(*keys_df.agg(F.min(span), F.max(span)).first())
                )
            return lookup(
                df if within is None else df.filter(within),
                keys_df,
                keys_df.columns,
                how="left_semi",
            )

        return self._replace(
            doomed=find_rows_to_delete,
            spared=lambda existing_df: lookup(
                existing_df, keys_df, keys_df.columns, how="left_anti"
            ),
            rows=rows,
        )

    def replace_tenants(
        self, tenant_ids: Collection[str] | None, rows: Rows | None = None
    ) -> WriteMetrics:
        """Replace the given tenants' rows. Overwrite the table if it is shared or ``tenant_ids`` is ``None``."""
        if tenant_ids is None or "tenant_id" not in self.layout.types:
            return self.overwrite(rows)
        return self.replace_where(F.col("tenant_id").isin(*tenant_ids), rows)

    def merge_small_loads(self) -> None:
        """Run size-tiered compaction, merging the tiers that have enough loads. Table contents are unchanged.

        This keeps both the number of loads and write amplification logarithmic in the table size.
        """
        with self._changing:
            version = self._version()
            data_dir = Folder(self.spark, self._data)
            loads_by_tier = defaultdict(list)
            loads = set(map(_get_load_folder, version.folders))
            for load in loads if len(loads) >= _LOADS_PER_MERGE else ():
                size_bytes, file_count = data_dir.extent(load)
                if size_bytes < file_count * _LARGE_FILE_BYTES:
                    loads_by_tier[
                        int(math.log(max(size_bytes / 2**20, 1), _LOADS_PER_MERGE))
                    ].append(load)
            eligible_loads = {
                load
                for tier in loads_by_tier.values()
                if len(tier) >= _LOADS_PER_MERGE
                for load in tier
            }
            if to_compact := {
                folder
                for folder in version.folders
                if _get_load_folder(folder) in eligible_loads
            }:
                df = self.rows_in(to_compact)
                compacted_df = df if self.layout.partition_by else df.hint("rebalance")
                self._publish(
                    version, set(version.folders) - to_compact, [compacted_df]
                )

    def changes_since(self, start_time: datetime) -> WriteMetrics:
        """Return the net changes from all commits at or after ``start_time``."""
        current = base = self._version()
        while base.number and base.published_at >= start_time.timestamp():
            base = self._read_version(base.number - 1)
        return WriteMetrics(
            self,
            set(current.folders) - set(base.folders),
            set(base.folders) - set(current.folders),
        )

    def stored_columns(self) -> list[str]:
        """Return the column names in the Parquet files, which may differ from the declared schema."""
        if not self.is_written:
            return list(self.layout.types)
        paths = [f"{self._data}/{folder}" for folder in self._version().folders]
        return (
            self.spark.read.option("basePath", self._data)
            .parquet(*paths)
            .drop("load")
            .columns
        )

    def unused_loads(self) -> list[str]:
        """List load paths the current version does not reference. Safe to delete once no job or reader is running."""
        active_loads = set(map(_get_load_folder, self._version().folders))
        return [
            f"{self._data}/{load}"
            for load in Folder(self.spark, self._data).names()
            if load not in active_loads
        ]

    def _replace(
        self,
        doomed: Callable[[DataFrame], DataFrame],
        spared: Callable[[DataFrame], DataFrame],
        rows: Rows | None,
        in_place: bool = False,
    ) -> WriteMetrics:
        """Delete the rows selected by ``doomed``, retain those selected by ``spared``, and insert ``rows``.

        Only partition folders with partial deletes are rewritten; fully deleted ones are dropped from the version.
        Set ``in_place`` if ``spared`` preserves partitioning, so large rewrites can skip the shuffle. Small rewrites
        are still compacted into fewer files.
        """
        with self._changing:
            version = self._version()
            active_folders, retained_rows = set(version.folders), None
            deletes = (
                _count_rows_per_folder(doomed(self._scan(frozenset(active_folders))))
                if active_folders
                else {}
            )
            if affected := set(deletes):
                # Expand affected loads that are listed as a single entry into their partition folders.
                loads = active_folders & set(map(_get_load_folder, affected))
                data_dir = Folder(self.spark, self._data)
                partitions = {
                    p
                    for load in loads
                    for p in data_dir.folders_at(load, len(self.layout.partition_by))
                }
                active_folders = (active_folders - loads | partitions) - affected
                total_counts = _count_rows_per_folder(self._scan(frozenset(affected)))
                if to_rewrite := {
                    folder
                    for folder in affected
                    if deletes[folder] < total_counts[folder]
                }:
                    row_count = sum(total_counts[folder] for folder in to_rewrite)
                    if in_place and exceeds_single_task(row_count):
                        retained_rows = PrepartitionedRows(
                            spared(self._in_pieces(to_rewrite, row_count))
                        )
                    else:
                        retained_rows = spared(self.rows_in(to_rewrite))
            elif rows is None:
                return WriteMetrics(self)
            return WriteMetrics(
                self,
                self._publish(version, active_folders, [retained_rows, rows]),
                affected,
            )

    def _publish(
        self,
        previous: TableVersion,
        retained_folders: Iterable[str],
        frames: list[Rows | None],
    ) -> list[str]:
        """Write ``frames``, commit them along with ``retained_folders``, and return the new folders.

        Empty loads are excluded, and the commit is skipped if the set of folders is unchanged.
        """
        max_serial = self._highest_serial(previous)
        dfs = self._packed(frames)
        new_folders = list(
            filter(
                self._has_rows, [self._write(union_all(dfs), max_serial)] if dfs else []
            )
        )
        version = TableVersion(
            previous.number + 1,
            [*sorted(retained_folders), *new_folders],
            max_serial,
            time.time(),
        )
        if set(version.folders) != set(previous.folders):
            self._versions.create_text(
                _get_version_filename(version.number),
                json.dumps(asdict(version), indent=1),
            )
            self._announce()
        return new_folders

    def _packed(self, frames: list[Rows | None]) -> list[DataFrame]:
        """Conform ``frames`` to the schema and, unless prepartitioned, rebalance them by any partition columns.

        Rebalancing writes a small partition as one file and spreads a large one across many tasks.
        """
        layout = self.layout
        dfs = [
            layout.conform(frame) for frame in frames if isinstance(frame, DataFrame)
        ]
        if dfs and layout.partition_by:
            dfs = [union_all(dfs).hint("rebalance", *layout.partition_by)]
        return [
            *dfs,
            *(
                layout.conform(frame.rows)
                for frame in frames
                if isinstance(frame, PrepartitionedRows)
            ),
        ]

    def _has_rows(self, load: str) -> bool:
        """Check whether a load has rows. An empty write leaves no partition folders, or a single schema-only file."""
        names = Folder(self.spark, f"{self._data}/{load}").names()
        return bool(names) and (
            bool(self.layout.partition_by)
            or len(names) > 1
            or not self.rows_in([load]).isEmpty()
        )

    def _write(self, rows: DataFrame, serial_floor: int) -> str:
        """Write a new load and return its folder.

        Serial numbers are generated inside the write task. Only one task attempt is committed, so they stay
        unique when executors are lost.
        """
        layout = self.layout
        load = f"load={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        if layout.sort_by:
            rows = rows.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
        if layout.serial:
            serial_expr = f"COALESCE({layout.serial}, {serial_floor + 1}L + MONOTONICALLY_INCREASING_ID())"
            rows = with_sql(rows, **{layout.serial: serial_expr})
        writer = rows.write.option("compression", PARQUET_CODEC).partitionBy(
            *layout.partition_by
        )
        writer.parquet(f"{self._data}/{load}")
        return load

    def _highest_serial(self, version: TableVersion) -> int:
        if not (self.layout.serial and version.folders):
            return version.serial_floor
        last_folder_df = self.rows_in(list(version.folders)[-1:])
        return max(
            version.serial_floor,
            last_folder_df.agg(F.max(self.layout.serial)).first()[0] or 0,
        )

    def _version(self) -> TableVersion:
        """Return the current version. Only the first call lists version files; later calls probe for newer ones."""
        latest = self._latest
        number = latest.number or max(
            (int(name.removesuffix(".json")) for name in self._versions.names()),
            default=0,
        )
        while self._versions.has(_get_version_filename(number + 1)):
            number += 1
        if number != latest.number:
            latest = self._latest = self._read_version(number)
        return latest

    def _read_version(self, number: int) -> TableVersion:
        return (
            TableVersion(
                **json.loads(self._versions.read_text(_get_version_filename(number)))
            )
            if number
            else TableVersion()
        )

    def _in_pieces(self, folders: Collection[str], row_count: int) -> DataFrame:
        def scan(spark: SparkSession) -> DataFrame:
            return (
                self.rows_in(folders)
                if spark is self.spark
                else self._list_and_scan(spark, folders).drop("_file")
            )

        return scan_in_splits(self.spark, scan, row_count)

    def _list_and_scan(
        self, spark: SparkSession, folders: Collection[str]
    ) -> DataFrame:
        """Read the given folders, adding each row's source file path as ``_file``."""
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in self.layout.types.items()
            )
            return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = spark.read.schema(f"{self.layout.schema}, load string").option(
            "basePath", self._data
        )
        df = reader.parquet(*(f"{self._data}/{folder}" for folder in sorted(folders)))
        # Spark reads empty-string partition values back as null.
        overrides = (
            {"tenant_id": "COALESCE(tenant_id, '') AS tenant_id"}
            if self.layout.partition_by
            else {}
        )
        columns = (overrides.get(name, name) for name in self.layout.types)
        return df.selectExpr(*columns, "_metadata.file_path AS _file")


def _count_rows_per_folder(rows: DataFrame) -> dict[str, int]:
    per_file_df = aggregate_by(rows, ["_file"], row_count="COUNT(*)")
    per_folder_df = aggregate_by(
        per_file_df,
        ["REGEXP_EXTRACT(_file, '.*/(load=.*)/', 1)"],
        row_count="SUM(row_count)",
    )
    return {unquote(folder): row_count for folder, row_count in per_folder_df.collect()}


def _get_version_filename(number: int) -> str:
    return f"{number:08}.json"


def _get_load_folder(folder: str) -> str:
    return folder.partition("/")[0]


class Warehouse:
    """The tables under one root folder. ``warehouse[name]`` returns a DataFrame from ``inputs`` or a stored table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._inputs = inputs or {}
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark).path)

    def table(self, name: str) -> Table:
        if name not in self._tables:
            table = Table(
                self.spark,
                f"{self.root}/{name}",
                LAYOUTS[name],
                partial(self._announce, name),
            )
            self._tables.setdefault(name, table)
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self._inputs[name] if name in self._inputs else self.table(name).read()

    def with_inputs(self, **tables: DataFrame) -> "Warehouse":
        """Return a warehouse with extra inputs, such as ``tenants``, that shadow any stored table of the same name."""
        extended = Warehouse(self.spark, self.root, {**self._inputs, **tables})
        extended._tables = self._tables
        return extended

    def watch(self, callback: Callable[[str], None]) -> None:
        """Register a weakly referenced callback, passed the table name when this process commits to this warehouse."""
        _WATCHERS[self.root].add(callback)

    def merge_small_loads(self) -> None:
        """Compact small files in every table accessed so far."""
        run_concurrently(
            self.spark,
            [table.merge_small_loads for table in list(self._tables.values())],
        )

    def feed(self, source: Source) -> DataFrame:
        """Read the raw feed ingested from the source's files."""
        return LAYOUTS[source.feed_table].business_columns(
            self.in_pieces(source.feed_table)
        )

    def in_pieces(self, name: str) -> DataFrame:
        """Like ``warehouse[name]``, but split for writing to another table without a shuffle."""
        return (
            self._inputs[name]
            if name in self._inputs
            else self.table(name).read_in_pieces()
        )

    def _announce(self, name: str) -> None:
        for callback in list(_WATCHERS.get(self.root, ())):
            callback(name)

    def business_rows(self, name: str) -> DataFrame:
        """Read a table without its technical keys and lineage columns."""
        return LAYOUTS[name].business_columns(self[name])
