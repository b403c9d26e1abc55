"""DataFrame transformations that define each warehouse table."""

from typing import Protocol

from pyspark.sql import DataFrame


class Tables(Protocol):
    """Table lookup by name: a stored warehouse, tables derived from the feeds on the fly, or a plain dictionary."""

    def __getitem__(self, name: str, /) -> DataFrame: ...
