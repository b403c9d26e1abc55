"""Date parsing for untrusted text, plus date key, age and tenure calculations.

Timestamps are handled without a time zone (``timestamp_ntz``) and converted to instants only by :func:`ntz_to_utc`,
so that no result depends on the session time zone.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.cells import Cell
from tillhouse.functions.text import WHITESPACE_PATTERN

# Date formats used by tenants, in order of precedence.
DATE_FORMATS = (
    "D/M/Y",
    "D-M-Y",
    "D.M.Y",
    "Y-M-D",
    "Y/M/D",
    "M/D/Y",
    "D/M/Y h:m:s",
    "D-M-Y h:m:s",
    "Y-M-D h:m:s",
    "D/M/Y h:m",
    "YYYYMMDD",
)
PLAUSIBLE_YEARS = range(1990, 2031)
MAX_AGE_YEARS = 120
MAX_TENURE_DAYS = 36_500

# The warehouse holds no records dated at or before 00:00 on this date.
HISTORY_START = date(2020, 1, 1)

_SPREADSHEET_EPOCH = date(1899, 12, 30)
_SECONDS_PER_DAY = 86400

_HOUR_MINUTE_PATTERN = " (?:2[0-3]|[01]?[0-9]):[0-5]?[0-9]"
_FIELD_PATTERNS = {
    "MM": "0[1-9]|1[0-2]",
    "M": "1[0-2]|0?[1-9]",
    "DD": "[0-9]{2}",
    "D": "[0-9]{1,2}+",
    " h:m:s": f"{_HOUR_MINUTE_PATTERN}:[0-5]?[0-9]",
    " h:m": _HOUR_MINUTE_PATTERN,
}
_FORMAT_TOKEN_PATTERN = re.compile(r"Y+|M+|D+| h:m(?::s)?|.")


def parse_time(
    cell: Cell,
    forms: Sequence[str] = DATE_FORMATS,
    years: range | None = PLAUSIBLE_YEARS,
) -> Column:
    """Parse a timestamp using the first matching format in ``forms``; null if invalid or outside ``years``."""
    return _to_iso_string(cell, forms, years).try_cast("timestamp_ntz")


def parse_date(
    cell: Cell,
    forms: Sequence[str] = DATE_FORMATS,
    years: range | None = PLAUSIBLE_YEARS,
) -> Column:
    """Parse the cell like :func:`parse_time`, returning only the date."""
    return _to_iso_string(cell, forms, years).try_cast("date")


def _to_iso_string(cell: Cell, forms: Sequence[str], years: range | None) -> Column:
    iso_string = F.regexp_replace(cell, *build_iso_rewrite(forms, years))
    # If no format matches, only the separators remain. Convert that to null to avoid an exception in the cast.
    return F.get(F.array_remove(F.array(iso_string), "--"), 0)


def build_iso_rewrite(forms: Sequence[str], years: range | None) -> tuple[str, str]:
    """Build the regex and replacement that reorder date fields to year-month-day in a single pass.

    Each format is one alternative with its own capture groups, and unmatched groups expand to empty strings.
    Months match only 1 to 12, which is enough for 03/25 to fall through from D/M to M/D. Trying one
    parser per format would instead raise and catch an exception for every mismatch.
    """
    year_pattern = _build_year_pattern(years)
    patterns = {"Y": year_pattern, "YYYY": year_pattern, **_FIELD_PATTERNS}
    group_refs = dict.fromkeys("YMD ", "")
    alternatives, group_index = [], 0
    for date_format in forms:
        alternative = ""
        for token in _FORMAT_TOKEN_PATTERN.findall(date_format):
            if token in patterns:
                group_index += 1
                group_refs[token[0]] += f"${group_index}"
                alternative += f"({patterns[token]})"
            else:
                alternative += re.escape(token)
        alternatives.append(alternative)
    full_pattern = rf"(?s)\A(?:{WHITESPACE_PATTERN}*+(?:{'|'.join(alternatives)}){WHITESPACE_PATTERN}*+\z|.+)"
    return full_pattern, "{}-{}-{}{}".format(*group_refs.values())


def _build_year_pattern(years: range | None) -> str:
    if years is None:
        return "(?!0000)[0-9]{4}"
    first, last = years[0], years[-1]
    decades = range(first // 10, last // 10 + 1)
    return "|".join(
        f"{d:03}[{max(first - 10 * d, 0)}-{min(last - 10 * d, 9)}]" for d in decades
    )


def from_excel_serial(cell: Column, years: range = PLAUSIBLE_YEARS) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the second; null outside ``years``."""
    start, end = (
        (date(year, 1, 1) - _SPREADSHEET_EPOCH).days * _SECONDS_PER_DAY
        for year in (years.start, years.stop)
    )
    seconds = F.rint(cell.try_cast("double") * _SECONDS_PER_DAY)
    epoch = F.expr(f"TIMESTAMP_NTZ '{_SPREADSHEET_EPOCH}'")
    return F.when(
        seconds.between(start, end - 1),
        epoch + seconds.cast("bigint").cast("interval second"),
    )


def ntz_to_utc(timestamp_ntz: Cell) -> Column:
    """Convert ``timestamp_ntz`` to an instant, interpreting it as UTC."""
    return F.timestamp_seconds(F.unix_timestamp(timestamp_ntz))


def utc_to_ntz(timestamp: Cell) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of :func:`ntz_to_utc`."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_seconds(timestamp).cast(
        "interval second"
    )


def date_key(date_col: Cell) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def month_key(date_col: Cell) -> Column:
    """Return the date's month as a YYYYMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def age_in_years(birth_date: Cell, as_of: Cell) -> Column:
    """Return the age in completed years on ``as_of``; 0 if unknown or outside 0 to 120.

    In non-leap years, a 29 February birthday falls on 1 March.
    """
    years = F.floor((date_key(as_of) - date_key(birth_date)) / 10000).cast("int")
    return F.when(years.between(0, MAX_AGE_YEARS), years).otherwise(0)


def tenure_in_days(start: Cell, end: Cell, as_of: Cell) -> Column:
    """Return the days from ``start`` to ``end`` (``as_of`` if ``end`` is null); 0 if unknown or outside 0 to 36,500."""
    days = F.datediff(F.coalesce(end, as_of), start)
    return F.when(days.between(0, MAX_TENURE_DAYS), days).otherwise(0)
