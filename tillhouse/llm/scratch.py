"""Intermediate tables that survive executor loss, and bounded sampling for model training."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import materialized

Store = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in the shared scratch directory. Tables are cleaned up on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Deterministically sample at most ``max_rows`` of ``total_rows``, selected and ordered by a hash of ``key``."""
    key_hash = F.xxhash64(F.lit("sample"), key)
    return (
        df.filter(F.pmod(key_hash, F.lit(max(total_rows, 1))) < 2 * max_rows)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )
