"""Native Spark SQL equivalents of the cleaning and parsing column functions, built from the same patterns."""

from pyspark.sql import SparkSession

from tillhouse.functions import contacts, dates, numbers, text

_TIME_PATTERN, _ISO_ORDER = dates.build_iso_rewrite(
    dates.DATE_FORMATS, dates.PLAUSIBLE_YEARS
)


def _first_match(value: str, pattern: str, group: int = 0) -> str:
    return f"GET(REGEXP_EXTRACT_ALL({value}, r'{pattern}', {group}), 0)"


def _zero_if_out_of_range(value: str, maximum: int) -> str:
    return f"IF({value} BETWEEN 0 AND {maximum}, {value}, 0)"


_NORMALIZED_TEXT_SQL = rf"REGEXP_REPLACE(REGEXP_REPLACE(cell, r'{text.OUTER_WHITESPACE_PATTERN}|\p{{Cc}}', ''), r'{text.WHITESPACE_PATTERN}+', ' ')"
_CLEANED_TEXT_SQL = _first_match(
    _NORMALIZED_TEXT_SQL, f"{text.NOT_MISSING_PATTERN}(?s).+"
)
_NAME_WITHOUT_TITLE_SQL = _first_match(
    f"TRIM(REGEXP_REPLACE(clean_text(cell), r'{contacts.LEADING_TITLE_PATTERN}', ''))",
    ".+",
)
_PHONE_DIGITS_SQL = _first_match(
    "REGEXP_REPLACE(cell, '[^0-9]+', '')", contacts.PHONE_DIGITS_PATTERN
)
_NUMBER_SQL = _first_match("cell", numbers.NUMBER_PATTERN, 1)

# Maps each function's signature to its body. Order matters: a function may call those defined before it.
SQL_FUNCTIONS = {
    "clean_text(cell STRING) RETURNS STRING": f"UPPER({_CLEANED_TEXT_SQL})",
    "title_case(cleaned STRING) RETURNS STRING": f"""REPLACE(
        INITCAP(REGEXP_REPLACE(cleaned, r'{text.INNER_WORD_START_PATTERN}', '{text.WORD_BREAK}')), '{text.WORD_BREAK}')""",
    "person_name(cell STRING) RETURNS STRING": f"INITCAP({_NAME_WITHOUT_TITLE_SQL})",
    "phone_number(cell STRING) RETURNS STRING": f"REGEXP_REPLACE({_PHONE_DIGITS_SQL}, '^{contacts.COUNTRY_CODE}', '0')",
    "email_address(cell STRING) RETURNS STRING": _first_match(
        "LOWER(clean_text(cell))", contacts.EMAIL_PATTERN
    ),
    "parse_time(cell STRING) RETURNS TIMESTAMP_NTZ": f"""TRY_CAST(
        NULLIF(REGEXP_REPLACE(cell, r'{_TIME_PATTERN}', '{_ISO_ORDER}'), '--') AS TIMESTAMP_NTZ)""",
    "parse_date(cell STRING) RETURNS DATE": "DATE(parse_time(cell))",
    "date_key(day DATE) RETURNS INT": "YEAR(day) * 10000 + MONTH(day) * 100 + DAY(day)",
    "parse_decimal(cell STRING) RETURNS DECIMAL(38,26)": f"""TRY_CAST(
        IF(FLOAT({_NUMBER_SQL}) = 0, '0', {_NUMBER_SQL}) AS DECIMAL(38,26))""",
    "parse_whole(cell STRING, fallback BIGINT DEFAULT 0) RETURNS BIGINT": """COALESCE(
        BIGINT(parse_decimal(cell)), fallback)""",
    "parse_money(cell STRING, fallback DECIMAL(18,2) DEFAULT 0) RETURNS DECIMAL(18,2)": """COALESCE(
        CAST(parse_decimal(cell) AS DECIMAL(18,2)), fallback)""",
    "age_in_years(born DATE, today DATE) RETURNS INT": _zero_if_out_of_range(
        "FLOOR((date_key(today) - date_key(born)) / 10000)", dates.MAX_AGE_YEARS
    ),
    "tenure_in_days(began DATE, ended DATE, today DATE) RETURNS INT": _zero_if_out_of_range(
        "DATEDIFF(COALESCE(ended, today), began)", dates.MAX_TENURE_DAYS
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register the temporary SQL functions, for use as in ``SELECT clean_text(name), parse_date(born) FROM ...``."""
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
