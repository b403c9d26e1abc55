"""Numeric parsing for untrusted text."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.cells import Cell, if_else, matches, apply_without_codegen
from tillhouse.functions.text import WHITESPACE_PATTERN

Number = Decimal | int

# Twelve integer digits: values of 10^12 or more overflow and are treated as invalid.
_EXACT_DECIMAL_TYPE = "decimal(38,26)"
_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]{1,12}+\z"
_SCIENTIFIC_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)[eE][+-]?[0-9]++"
# Decimal places beyond the 26th are matched outside the capture group, so the cast cannot round 0.999... up to 1.
_FIXED_POINT_PATTERN = r"[0-9]++(?:\.[0-9]{0,26}+)?|\.[0-9]{1,26}+"
NUMBER_PATTERN = rf"\A{WHITESPACE_PATTERN}*+([+-]?(?:{_SCIENTIFIC_PATTERN}|{_FIXED_POINT_PATTERN}))[0-9]*+{WHITESPACE_PATTERN}*+\z"


def parse_decimal(cell: Cell) -> Column:
    """Parse the cell as a decimal; null if it is malformed or its magnitude is 10^12 or more."""
    return apply_without_codegen(
        F.get(F.regexp_extract_all(cell, F.lit(NUMBER_PATTERN), 1), 0),
        _to_exact_decimal,
    )


def _to_exact_decimal(number: Column) -> Column:
    # Rescaling a value such as 1e-999999999 as a decimal would take minutes; as a float it underflows to zero.
    is_zero = F.equal_null(F.call_function("float", number), F.lit(0))
    return if_else(is_zero, F.lit("0"), number).try_cast(_EXACT_DECIMAL_TYPE)


def is_number(cell: Cell) -> Column:
    """Return whether the cell parses as a number; never null."""
    return if_else(
        matches(cell, _PLAIN_INTEGER_PATTERN),
        F.lit(True),
        F.isnotnull(parse_decimal(cell)),
    )


def parse_flag(cell: Cell) -> Column:
    """Return whether the cell parses as a non-zero number; never null."""
    return if_else(matches(cell, r"\A[^1-9eE]*+[1-9]"), is_number(cell), F.lit(False))


def parse_whole(
    cell: Cell,
    default: int = 0,
    *,
    minimum: int | None = None,
    maximum: int | None = None,
) -> Column:
    """Parse an integer, truncating toward zero. Use ``default`` if invalid, then clamp to the bounds."""
    from_int, from_decimal = (
        F.call_function("bigint", value) for value in (cell, parse_decimal(cell))
    )
    return _apply_default_and_bounds(
        if_else(matches(cell, _PLAIN_INTEGER_PATTERN), from_int, from_decimal),
        default,
        minimum,
        maximum,
    )


def parse_money(
    cell: Cell,
    default: Number = 0,
    *,
    minimum: Number | None = None,
    maximum: Number | None = None,
) -> Column:
    """Parse an amount, rounding half away from zero to cents. Use ``default`` if invalid, then clamp to the bounds."""
    from_int, from_decimal = (
        value.cast("decimal(18,2)")
        for value in (F.call_function("bigint", cell), parse_decimal(cell))
    )
    value = if_else(matches(cell, _PLAIN_INTEGER_PATTERN), from_int, from_decimal)
    return _apply_default_and_bounds(value, default, minimum, maximum).cast(
        "decimal(18,2)"
    )


def _apply_default_and_bounds(
    value: Column, default: Number, minimum: Number | None, maximum: Number | None
) -> Column:
    value = F.coalesce(value, F.lit(default))
    if minimum is not None:
        value = F.greatest(value, F.lit(minimum))
    if maximum is not None:
        value = F.least(value, F.lit(maximum))
    return value
