"""List and read files in a drop folder as delivery records.

Senders reuse file names, and copy tools preserve modification times. A delivery is therefore identified by its path,
modification time and size. Any unseen combination is treated as new, regardless of the file's age.
"""

import re
from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.filesystem import Folder
from tillhouse.operators.rows import any_of, covering_ranges, union_all, with_sql
from tillhouse.session import materialize
from tillhouse.sources.files import FORMATS, classify, delivery_id

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "delivered_at": pa.timestamp("ms", "UTC"),
        "length": pa.int64(),
    }
)
_LISTING_BATCH_SIZE = 100_000


def list_drop_folder(
    spark: SparkSession,
    root: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Recursively list and classify files under ``root`` and assign each a ``delivery_id``, without opening them.

    Spark's built-in listing skips empty files and names starting with ``_`` or a dot, but these must be logged too.
    """
    files = Folder(spark, root).walk()
    batch_dfs = [spark.createDataFrame(_LISTING_SCHEMA.empty_table())]
    while batch := list(islice(files, _LISTING_BATCH_SIZE)):
        batch_dfs.append(
            materialize_fn(
                spark.createDataFrame(pa.table(list(zip(*batch)), _LISTING_SCHEMA))
            )
        )
    return classify(union_all(batch_dfs)).withColumn(
        "delivery_id", delivery_id("length")
    )


def read_listed_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the listed files as delivery records. Empty and unsupported files are returned with empty content.

    The scan filters on modification time ranges, so it may also open other files with similar timestamps.
    A file modified since it was listed counts as a new delivery and appears in the next listing.
    """
    spark = listing_df.sparkSession
    id_columns = ["delivery_id", "file_path", "delivered_at"]
    is_parseable = F.expr(f"length > 0 AND (extension IN {FORMATS}) IS TRUE")
    skipped_df = listing_df.filter(~is_parseable).selectExpr(
        *id_columns, "X'' AS content"
    )
    parseable_df = listing_df.filter(is_parseable)
    if not (
        time_ranges := covering_ranges(
            parseable_df.selectExpr("UNIX_MILLIS(delivered_at) AS time"),
            "time",
            "time DIV 60000",
        )
    ):
        return skipped_df

    folders = (
        parseable_df.selectExpr("REGEXP_EXTRACT(file_path, '^(_[^/=]*)/', 1)")
        .distinct()
        .collect()
    )
    prefix = Folder(spark, root).qualified_path()
    scan_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{prefix}/{folder}")
        for (folder,) in folders
    ]
    time_filter = any_of(
        F.col("modificationTime").between(
            *(F.timestamp_millis(F.lit(t)) for t in bounds)
        )
        for bounds in time_ranges
    )
    files_df = spark.read.load(
        scan_paths, "binaryFile", recursiveFileLookup=True
    ).filter(time_filter)
    files_df = with_sql(
        files_df,
        file_path=f"SUBSTRING(path, {len(prefix) + 2})",
        delivered_at="modificationTime",
    )
    loaded_df = files_df.withColumn("delivery_id", delivery_id("length")).join(
        parseable_df, "delivery_id", "left_semi"
    )
    return loaded_df.select(*id_columns, "content").union(skipped_df)


def read_drop_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under a drop folder as delivery records."""
    return read_listed_files(list_drop_folder(spark, root), root)
