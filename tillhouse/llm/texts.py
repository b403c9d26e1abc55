"""Shared utilities for text operators: sanitizing a text column and scanning it in Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def word_count(column: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(sanitize_text(column), F.lit(WORD_PATTERN)).cast("long")


def to_ascii_bytes(text: str) -> bytes:
    """Encode as ASCII, replacing each non-ASCII code point with ``?`` so that byte offsets match text offsets."""
    return text.encode("ascii", "replace")


def scan_texts(
    column: str,
    make_scanner: Callable[[], Callable[[str], Any]],
    return_type: pa.DataType,
) -> Column:
    """Apply a scanner to each full text in an Arrow UDF, without a shuffle. The scanner is built once per task."""

    @F.arrow_udf(from_arrow_type(return_type))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = make_scanner()
        for texts in batches:
            yield pa.array(
                (scanner(text.as_py()) for text in texts), return_type, size=len(texts)
            )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again in a filter on its result.
    return scan.asNondeterministic()(sanitize_text(column))
