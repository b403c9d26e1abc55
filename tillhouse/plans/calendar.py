"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cells import translate

FIRST_DAY = date(2015, 1, 1)
LAST_DAY = date(2030, 12, 31)

# The fiscal year starts this many months before the calendar year that it is named for.
FISCAL_LEAD_MONTHS = 3

# Fixed-date Vietnamese public holidays, keyed by MM-dd.
FIXED_HOLIDAYS = {
    "01-01": "Tết Dương lịch",
    "04-30": "Ngày Giải phóng miền Nam",
    "05-01": "Ngày Quốc tế Lao động",
    "09-02": "Ngày Quốc khánh",
}

# Dates observed as the Lunar New Year holiday.
LUNAR_NEW_YEAR = """
    2015-02-14 2015-02-15 2015-02-16 2016-02-08 2017-01-28 2018-02-16 2019-02-05 2020-01-25 2021-02-12
    2022-02-01 2023-01-22 2024-02-10 2025-01-29 2026-02-17 2027-02-06 2028-01-26 2029-02-13 2030-02-03
""".split()


def days(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Generate one ``full_date`` row per day from ``first`` to ``last``, inclusive."""
    offsets = spark.range((last - first).days + 1, numPartitions=1)
    return offsets.selectExpr(f"DATE_ADD(DATE '{first}', INT(id)) AS full_date")


def calendar(
    spark: SparkSession, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension, one row per day. Weeks start on Sunday (day 1), and week 1 contains 1 January."""
    lunar_holidays = {day: f"Tết Nguyên đán {day[:4]}" for day in LUNAR_NEW_YEAR}
    holiday_name = F.coalesce(
        translate(F.date_format("full_date", "MM-dd"), FIXED_HOLIDAYS),
        translate(F.expr("STRING(full_date)"), lunar_holidays),
    )
    fiscal_date = f"ADD_MONTHS(full_date, {FISCAL_LEAD_MONTHS})"
    return (
        days(spark, first, last)
        .withColumn("holiday_name", holiday_name)
        .selectExpr(
            "INT(DATE_FORMAT(full_date, 'yyyyMMdd')) AS date_key",
            "full_date",
            "DATE_FORMAT(full_date, 'EEEE') AS day_name",
            "DAYOFWEEK(full_date) AS day_of_week",
            "DAYOFMONTH(full_date) AS day_of_month",
            "DAYOFYEAR(full_date) AS day_of_year",
            "INT((DAYOFYEAR(full_date) + DAYOFWEEK(TRUNC(full_date, 'YEAR')) - 2) DIV 7 + 1) AS week_of_year",
            "INT(DATE_FORMAT(full_date, 'yyyyMM')) AS month_key",
            "DATE_FORMAT(full_date, 'MMMM') AS month_name",
            "MONTH(full_date) AS month_of_year",
            "QUARTER(full_date) AS quarter_key",
            "CONCAT('Q', QUARTER(full_date)) AS quarter_name",
            "YEAR(full_date) AS year_key",
            "DATE_FORMAT(full_date, 'yyyy-MM') AS year_month",
            "DAYOFWEEK(full_date) IN (1, 7) AS is_weekend",
            "holiday_name IS NOT NULL AS is_holiday",
            "holiday_name",
            f"YEAR({fiscal_date}) AS fiscal_year",
            f"QUARTER({fiscal_date}) AS fiscal_quarter",
        )
    )


def with_calendar(df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add the calendar columns missing from ``df``. With one row per day, ``dim_date`` is always safe to broadcast."""
    existing_cols = [name for name in df.columns if name != "date_key"]
    return df.join(F.broadcast(dim_date.drop(*existing_cols)), "date_key", "left")
