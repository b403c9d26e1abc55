"""SQL expression builders for exact decimal arithmetic in fact and mart measures."""

# Types for values below 10^15. Spark keeps 21 decimals of their quotient, so rounding it to four is still exact.
_DIVIDEND = "DECIMAL(19,4)"
_DIVISOR = "DECIMAL(17,2)"
_AMOUNT_TYPE = "DECIMAL(32,2)"


def cast_amount(expression: str) -> str:
    """Cast to the decimal type used for all totals, which fits the product of any two parsed numbers."""
    return f"CAST({expression} AS DECIMAL(38,2))"


def sum_if(condition: str, value: str) -> str:
    """Sum ``value`` over the rows matching ``condition``; 0 if none match."""
    return f"SUM(IF({condition}, {value}, 0))"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide and round half away from zero to ``scale`` decimals (at most four); 0 unless the denominator is positive.

    For operands of 10^15 or more, Spark keeps only six decimals of the quotient, so double rounding can be off by one
    in the last place. The remainder is subtracted first in that case, making the division exact at ``scale + 1`` places.
    """
    dividend, divisor = (
        f"CAST({value} AS {_AMOUNT_TYPE})" for value in (numerator, denominator)
    )
    quotient = (
        f"TRY_CAST({numerator} AS {_DIVIDEND}) / TRY_CAST({denominator} AS {_DIVISOR})"
    )
    fallback = f"({dividend} - {dividend} % ({divisor} * 0.{'0' * scale}1)) / {divisor}"
    result_type = f"DECIMAL(38,{scale})"
    return f"IF({denominator} > 0, COALESCE(CAST({quotient} AS {result_type}), CAST({fallback} AS {result_type})), 0)"


def percentage(part: str, total: str) -> str:
    """Return ``part`` as a percentage of ``total``, to four decimals; 0 unless ``total`` is positive."""
    return ratio(f"CAST({part} AS DECIMAL(30,2)) * 100", total, 4)


def ratio_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Divide two values below 10^15, rounding half to even. The denominator must not be zero."""
    return f"BROUND(CAST({numerator} AS {_DIVIDEND}) / CAST({denominator} AS {_DIVISOR}), {scale})"
