"""What all cell rules share."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Cell = Column | str


def if_else(condition: Cell, then: Cell, otherwise: Cell) -> Column:
    """SQL's ``IF``. Unlike ``when``, it takes a string for the name of a column, as the cell rules do."""
    return F.call_function("if", condition, then, otherwise)


def apply_without_codegen(value: Cell, rule: Callable[[Column], Column]) -> Column:
    """``rule(value)`` for the few cells that need it: ``value`` is evaluated once, and no code is generated for either.

    Generated inline for a dozen columns, the slow paths make a method of over 8,000 bytes. The JVM never compiles
    such a method, which slows down every row.
    """
    return F.get(F.transform(F.array(value), rule), 0)


def matches(cell: Cell, pattern: str) -> Column:
    """Whether the regular expression is found in the cell; null for a null cell."""
    return F.rlike(cell, F.lit(pattern))


def first_match(cell: Cell, pattern: str) -> Column:
    """The first text that the regular expression matches, or null.

    ``regexp_substr`` gives the same, but evaluates its argument twice when it stands in a conditional branch.
    """
    return F.get(F.regexp_extract_all(cell, F.lit(pattern), 0), 0)


def translate(cell: Cell, mapping: Mapping[str, str]) -> Column:
    """The cell's entry in a small fixed mapping, or null. The optimizer folds the mapping into one map literal."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string,string>"), cell
    )
