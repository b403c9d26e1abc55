"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.filesystem import Folder, TemporaryFolder

T = TypeVar("T")

PARQUET_CODEC = "zstd"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by hot product or customer keys, even if this adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # File creation dominates small loads that write many files, so avoid coalescing them into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A micro-batch generates more classes than the default codegen cache holds, forcing recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "tillhouse") -> SparkSession:
    """Get or create a session with ``SETTINGS``. Set master, memory and partitions through ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Used to repartition small but compute-intensive inputs that Spark would otherwise process in too few tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir`` that all executors reach, removed when the application ends."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    return TemporaryFolder(spark, parent=shared_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back, so it can be reused without recomputation.

    Unlike a cache, the copy survives executor loss and gives the optimizer accurate size statistics.
    """
    return _through_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so long-running streams do not leak storage."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _through_parquet(rows, folder)
    finally:
        folder.remove()


def _through_parquet(rows: DataFrame, folder: Folder) -> DataFrame:
    path = f"{folder.path}/rows"
    # A row may hold an entire parsed file, so check page size after 1 row instead of the default 100 to limit memory.
    rows.write.option("parquet.page.size.row.check.min", 1).option(
        "compression", PARQUET_CODEC
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle.

    Wait for all tasks to finish, then return their results in task order or raise the first failure in that order.
    """
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
