"""Size shuffles and broadcasts by row count, for which compressed file size is a poor proxy."""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import lru_cache
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.filesystem import Folder
from tillhouse.operators.rows import union_all
from tillhouse.session import PARQUET_CODEC, materialize, create_scratch_folder

MOST_ROWS_PER_TASK = 400_000
_MIN_ROWS_PER_TASK = 5_000
_MAX_SCANS = 64

# A broadcast row takes 100 to 200 bytes of heap, and concurrent jobs each hold their own copy.
_HEAP_PER_BROADCAST_ROW = 1024
_BYTES_PER_UNIT = {"k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}


def count_input_rows(rows: DataFrame, flag: str | None = None) -> int | None:
    """Count the rows in a plan's Parquet input files without executing the plan.

    Rows whose ``flag`` column is false are excluded. Return ``None`` if there are no input files or any is not Parquet.
    """
    files = frozenset(rows.inputFiles())
    if not files or not all(file.endswith(".parquet") for file in files):
        return None
    return _count_parquet_rows(rows.sparkSession, files, flag)


@lru_cache(maxsize=64)
def _count_parquet_rows(
    spark: SparkSession, files: frozenset[str], flag: str | None
) -> int:
    rows = spark.read.schema(f"{flag or '_absent'} boolean").parquet(
        *map(_uri_to_escaped_path, files)
    )
    return (rows.filter(f"{flag} IS NOT FALSE") if flag else rows).count()


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a URI and escape glob characters, since Spark reports files as URIs but reads paths as globs."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def is_broadcastable(table: DataFrame, flag: str | None = None) -> bool:
    """Return whether the table fits in driver and executor heaps, using :func:`count_input_rows` as an upper bound."""
    row_count = count_input_rows(table, flag)
    return (
        row_count is not None
        and row_count * _HEAP_PER_BROADCAST_ROW <= _smallest_heap(table.sparkSession)
    )


def _smallest_heap(spark: SparkSession) -> int:
    roles = (
        ["driver"]
        if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        else ["driver", "executor"]
    )
    return min(
        _parse_memory_bytes(spark.conf.get(f"spark.{role}.memory", "1g"))
        for role in roles
    )


def _parse_memory_bytes(memory: str) -> int:
    number, unit = re.match(r"(\d+)(\D?)", memory.strip().lower()).groups()
    return int(number) * _BYTES_PER_UNIT.get(unit or "m", 1)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table :func:`is_broadcastable`, to avoid shuffling the other side of the join."""
    return F.broadcast(table) if is_broadcastable(table) else table


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize the table if its inputs are too large to broadcast, so that later checks use its own row count."""
    return table if is_broadcastable(table) else materialize(table)


def exceeds_single_task(row_count: int | None) -> bool:
    """Return whether the row count is known and large enough that avoiding a shuffle is worth a few small jobs."""
    return row_count is not None and row_count > MOST_ROWS_PER_TASK


def estimate_num_tasks(spark: SparkSession, row_count: int) -> int:
    """Return a task count that keeps the cores busy and lets each task sort or aggregate its rows in memory."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(row_count / MOST_ROWS_PER_TASK), parallelism, 1)


def range_partition(
    rows: DataFrame, by: Sequence[str], row_count: int | None
) -> DataFrame:
    """Repartition about ``row_count`` rows into ranges of bounded size. Without a count, Spark chooses how many.

    Every later window and aggregation whose key includes ``by`` reuses this shuffle. Adjacent keys are colocated, so it
    compresses far better than a hash shuffle, and each task can write its own few table partitions.
    """
    if row_count is None:
        return rows.repartitionByRange(*by)
    return rows.repartitionByRange(
        estimate_num_tasks(rows.sparkSession, row_count), *by
    )


def scan_in_splits(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    row_count: int | None,
) -> DataFrame:
    """Scan about ``row_count`` rows in input splits small enough to sort in memory for a write.

    Split sizes depend on the config of the session that created the scan, so a large scan gets its own session.
    """
    rows = scan(spark)
    num_tasks = math.ceil((row_count or 0) / (2 * MOST_ROWS_PER_TASK))
    if num_tasks <= 1:
        return rows
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, and apply to every session anyway.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    scan_session.conf.set(
        "spark.sql.files.minPartitionNum",
        max(num_tasks, spark.sparkContext.defaultParallelism),
    )
    # The default open cost would balance tasks by their number of small files rather than by rows.
    scan_session.conf.set("spark.sql.files.openCostInBytes", "16k")
    # Union onto an empty DataFrame to keep the result in the caller's session.
    return rows.limit(0).union(scan(scan_session))


@contextmanager
def materialized_in_pieces(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but each task that reads the copy gets contiguous rows, few enough to sort in memory.

    A single scan would pack many files into each task. A scan with no more files than cores avoids that.
    """
    spark = rows.sparkSession
    scratch = create_scratch_folder(rows.sparkSession)
    try:
        folder = Folder(spark, f"{scratch.path}/rows")
        rows.write.options(
            compression=PARQUET_CODEC, maxRecordsPerFile=MOST_ROWS_PER_TASK
        ).parquet(folder.path)
        files = [f"{folder.path}/{name}" for name in folder.names()] or [folder.path]
        files_per_scan = max(
            spark.sparkContext.defaultParallelism, math.ceil(len(files) / _MAX_SCANS)
        )
        reader = spark.read.schema(rows.schema)
        yield union_all(
            [
                reader.parquet(*files[i : i + files_per_scan])
                for i in range(0, len(files), files_per_scan)
            ]
        )
    finally:
        scratch.remove()


def has_hot_key(rows: DataFrame, key: Sequence[str], row_count: int) -> bool:
    """Estimate from a sample whether any key has more rows than the per-task limit."""
    if not exceeds_single_task(row_count):
        return False
    fraction = min(100 / MOST_ROWS_PER_TASK, 1.0)
    key_counts = (
        rows.select(*key).sample(fraction, seed=0).dropna().groupBy(*key).count()
    )
    return not key_counts.filter(
        F.col("count") > fraction * MOST_ROWS_PER_TASK
    ).isEmpty()
