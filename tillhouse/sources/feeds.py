"""Read feeds and other input tables from a folder of Parquet tables."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sizing import count_input_rows, scan_in_splits
from tillhouse.session import shuffle_partitions
from tillhouse.sources.specs import Source


class InputFolder:
    """Reader for a folder that stores each input as ``<name>.parquet``, either a single file or a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(name))

    def feed(self, source: Source) -> DataFrame:
        """Read the source's raw feed for staging.

        Dimension snapshots are cleaned after a shuffle, so they do not need repartitioning here.
        """
        scan = cache(
            lambda session: session.read.parquet(self.path_of(source.feed_table))
        )
        df = scan_in_splits(self.spark, scan, count_input_rows(scan(self.spark)))
        return self._spread(df, by="row_id") if source.event_date else df

    def deliveries(self, name: str = "drop_files") -> DataFrame:
        """Read the table of delivered files for parsing."""
        return self.spread(name, by="XXHASH64(file_path, delivered_at)")

    def spread(self, name: str, by: str) -> DataFrame:
        """Read an input table, optionally repartitioning it for expensive per-row processing.

        Spark cannot split a Parquet row group, so inputs with too few row groups leave cores idle. Enable
        ``spark.tillhouse.spreadInputs`` to repartition such inputs first, at the cost of a shuffle.
        """
        return self._spread(self[name], by)

    def _spread(self, df: DataFrame, by: str) -> DataFrame:
        if self.spark.conf.get("spark.tillhouse.spreadInputs", "false") != "true":
            return df
        return df.repartition(shuffle_partitions(self.spark), F.expr(by))


def conform_to_source_schema(feed_df: DataFrame, source: Source) -> DataFrame:
    """Add missing optional columns with their defaults. Raise ``ValueError`` if a required column is missing."""
    columns = set(feed_df.columns)
    if missing := [
        name
        for name in ("row_id", *source.batch, *source.required_columns)
        if name not in columns
    ]:
        raise ValueError(
            f"the {source.name} feed lacks required columns: {', '.join(missing)}"
        )
    defaults = {
        **{field.name: field.default for field in source.fields},
        "source_file": None,
    }
    columns_to_add = {
        name: F.lit(default).cast("string")
        for name, default in defaults.items()
        if name not in columns
    }
    return feed_df.withColumns(columns_to_add) if columns_to_add else feed_df
