"""Cleaning functions for codes and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.cells import Cell, if_else, matches, apply_without_codegen

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Placeholders that spreadsheets and export scripts write for missing values.
PLACEHOLDERS = ("NAN", "NONE", "NULL", "NA", "N/A", "#N/A")

_PLACEHOLDER_PATTERN = rf"(?i:{'|'.join(PLACEHOLDERS)})\z"
NOT_MISSING_PATTERN = rf"\A(?!\z|{_PLACEHOLDER_PATTERN})"
OUTER_WHITESPACE_PATTERN = (
    rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z"
)
# These ranges cover ASCII and accented Latin letters, excluding whitespace and control characters.
_WORD_PATTERN = r"[!-~¡-ᙿḀ-ỿ]++"
_NEEDS_CLEANING_PATTERN = (
    rf"\A(?:(?!{_WORD_PATTERN}(?: {_WORD_PATTERN})*+\z)|{_PLACEHOLDER_PATTERN})"
)
INNER_WORD_START_PATTERN = r"(?<=[^\p{L} ])(?=\p{L})"
# Safe as a sentinel because cleaned text contains no control characters.
WORD_BREAK = "\x01 "


def trim_whitespace(cell: Cell) -> Column:
    """Remove leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(cell, OUTER_WHITESPACE_PATTERN, "")


def clean_text(cell: Cell, *, upper: bool = True, default: str | None = None) -> Column:
    """Trim, drop control characters, upper-case and collapse whitespace; replace placeholders with ``default``.

    Nearly all values are plain words separated by single spaces. One anchored match detects these, so the
    regex replacements run only on the few values that need cleaning.
    """
    normalized = F.regexp_replace(
        F.regexp_replace(cell, rf"{OUTER_WHITESPACE_PATTERN}|\p{{Cc}}", ""),
        f"{WHITESPACE_PATTERN}+",
        " ",
    )
    normalized_or_null = apply_without_codegen(
        normalized, lambda text: F.when(matches(text, NOT_MISSING_PATTERN), text)
    )
    cleaned = if_else(matches(cell, _NEEDS_CLEANING_PATTERN), normalized_or_null, cell)
    if upper:
        cleaned = F.upper(cleaned)
    return cleaned if default is None else F.coalesce(cleaned, F.lit(default))


def null_if_placeholder(
    cell: Cell, *extra_placeholders: str, default: str | None = None
) -> Column:
    """Replace nulls, blanks, placeholders and exact matches of ``extra_placeholders`` with ``default``."""
    is_missing = F.isnull(cell) | matches(
        trim_whitespace(cell), rf"\A(?:\z|{_PLACEHOLDER_PATTERN})"
    )
    if extra_placeholders:
        is_missing |= F.call_function("in", cell, *map(F.lit, extra_placeholders))
    return if_else(is_missing, F.lit(default), cell)


def title_case(cleaned: Cell) -> Column:
    """Title-case cleaned text, treating any non-letter as a word boundary: ``PET-CARE`` becomes ``Pet-Care``."""
    delimited = F.regexp_replace(cleaned, INNER_WORD_START_PATTERN, WORD_BREAK)
    return F.replace(F.initcap(delimited), F.lit(WORD_BREAK))
