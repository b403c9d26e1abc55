"""Helpers for reading, replaying and processing streams in micro-batches."""

import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.filesystem import Folder
from tillhouse.operators.sizing import exceeds_single_task, estimate_num_tasks
from tillhouse.session import PARQUET_CODEC, create_scratch_folder
from tillhouse.warehouse.tables import Warehouse

# By default Spark skips files over a week older than the newest, and copied files often keep their modification time.
_MAX_FILE_AGE = "100000d"
_SAMPLES_PER_MICRO_BATCH = 300


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_increment: int
) -> DataFrame:
    """Read a folder of Parquet files as a stream, oldest first, without skipping old files."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_increment, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path)


def replay(
    recorded: DataFrame, schema: str, order: Sequence[str], increments: int = 3
) -> DataFrame:
    """Replay a table as a stream of ``increments`` micro-batches in the given ``order``, to rebuild a stream's tables.

    The file source reads whole files, oldest first, so the rows are copied unchanged into enough files and the files
    are given increasing modification times.
    """
    spark = recorded.sparkSession
    landing = Folder(spark, f"{create_scratch_folder(spark).path}/landing")
    if exceeds_single_task(rows_per_batch := recorded.count() // increments):
        file_names = _write_micro_batches_sequentially(
            recorded, landing, order, increments, rows_per_batch
        )
    else:
        partitioned_df = recorded.repartitionByRange(
            increments * spark.sparkContext.defaultParallelism, *order
        )
        file_names = _write_landing_files(partitioned_df, landing)
    start_ms = int(time.time() * 1000)
    for offset, name in enumerate(file_names):
        landing.set_modified(name, start_ms + offset)
    return read_parquet_stream(
        spark, landing.path, schema, math.ceil(len(file_names) / increments)
    )


def _write_micro_batches_sequentially(
    recorded: DataFrame,
    landing: Folder,
    order: Sequence[str],
    increments: int,
    rows_per_batch: int,
) -> list[str]:
    """Write micro-batches one at a time without a shuffle, padding each to the same file count with empty files."""
    keys = recorded.select(*order)
    sample = (
        keys.sample(min(_SAMPLES_PER_MICRO_BATCH / rows_per_batch, 1.0), seed=0)
        .orderBy(*order)
        .collect()
    )
    batch_id = F.lit(0)
    for i in range(1, increments):
        boundary_row = sample[len(sample) * i // increments]
        bound = F.struct(
            *(
                F.lit(boundary_row[name]).cast(data_type).alias(name)
                for name, data_type in keys.dtypes
            )
        )
        batch_id += (F.struct(*order) > bound).cast("int")
    rows_per_file = math.ceil(
        rows_per_batch / estimate_num_tasks(recorded.sparkSession, rows_per_batch)
    )
    files_by_batch = [
        _write_landing_files(recorded.filter(batch_id == i), landing, rows_per_file)
        for i in range(increments)
    ]
    for file_names in files_by_batch:
        while len(file_names) < max(map(len, files_by_batch)):
            file_names += _write_landing_files(recorded.limit(0), landing)
    return sum(files_by_batch, [])


def _write_landing_files(
    df: DataFrame, landing: Folder, rows_per_file: int = 0
) -> list[str]:
    """Append the rows to the landing folder and return the names of the new files."""
    existing_files = set(landing.names())
    df.write.mode("append").options(
        compression=PARQUET_CODEC, maxRecordsPerFile=rows_per_file
    ).parquet(landing.path)
    return [name for name in landing.names() if name not in existing_files]


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Call ``batch_handler`` with each micro-batch and its ID, resuming from the named stream's checkpoint.

    Returns once all available data is processed, unless ``every`` sets a trigger interval such as ``"5 minutes"``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, batch_id)
        warehouse.merge_small_loads()

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()
