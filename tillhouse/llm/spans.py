"""Shared utilities for the PII and secret scanners: keyword automata, spans and redaction."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any, NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import scan_texts


class Span(NamedTuple):
    """A scanner match. Offsets are zero-based code point indices, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


SpanFinder = Callable[[str], list[Span]]

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def build_keyword_automaton(
    values_by_keyword: Mapping[str, Any],
) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton whose ``iter(text)`` yields (last character offset, value) for each match."""
    automaton = ahocorasick.Automaton()
    for keyword, value in values_by_keyword.items():
        automaton.add_word(keyword, value)
    automaton.make_automaton()
    return automaton


def with_spans(
    docs: DataFrame, make_finder: Callable[[], SpanFinder], text_column: str
) -> DataFrame:
    return docs.withColumn("spans", scan_texts(text_column, make_finder, _SPANS_TYPE))


def with_spans_redacted(
    docs: DataFrame, make_finder: Callable[[], SpanFinder], text_column: str
) -> DataFrame:
    """Redact matched spans in ``text_column``. Only texts with a match are serialized back from the UDF."""

    def make_redactor() -> Callable[[str], str | None]:
        find_spans = make_finder()
        return lambda text: redact(text, spans) if (spans := find_spans(text)) else None

    return docs.withColumn(
        text_column,
        F.coalesce(scan_texts(text_column, make_redactor, pa.string()), text_column),
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans merge and use the first's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
