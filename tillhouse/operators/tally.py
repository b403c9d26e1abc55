"""Compute several metrics with different groupings in one pass over a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    """The sum or mean of ``value`` per ``label`` and ``sublabel`` over the rows matching ``where``.

    All four are SQL expressions. A mean ignores nulls, and is 0 if every value is null.
    """

    name: str
    value: str = "1"
    label: str = "''"
    sublabel: str = "''"
    where: str = "TRUE"
    mean: bool = False


def aggregate_metrics(
    df: DataFrame,
    by: Sequence[str],
    metrics: Sequence[Metric],
    value_type: str = "DOUBLE",
) -> DataFrame:
    """Return one ``value`` per non-empty combination of ``by``, ``figure`` (metric), ``label`` and ``sublabel``."""
    metric_structs = ", ".join(
        f"""STRUCT('{metric.name}' AS figure, STRING({metric.label}) AS label, STRING({metric.sublabel}) AS sublabel,
            {metric.mean} AS is_mean, {metric.where} AS applies, CAST({metric.value} AS DECIMAL(38,2)) AS value)"""
        for metric in metrics
    )
    mean_expr = "COALESCE(DOUBLE(SUM(value)) / NULLIF(COUNT(value), 0), 0)"
    return (
        df.selectExpr(*by, f"INLINE(ARRAY({metric_structs}))")
        .filter("applies")
        .groupBy(*by, "figure", "label", "sublabel", "is_mean")
        .agg(
            F.expr(
                f"IF(is_mean, CAST({mean_expr} AS {value_type}), CAST(SUM(value) AS {value_type})) AS value"
            )
        )
        .drop("is_mean")
    )
