"""Queries that apply the cleaning rules and label vocabularies to the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import contacts, dates, numbers, text
from tillhouse.functions.sql_forms import register_sql_functions
from tillhouse.plans.profiles import unpivot_fields, spelling_counts
from tillhouse.plans.staging import VOCABULARIES
from tillhouse.sources.feeds import InputFolder
from tillhouse.sources.specs import (
    CUSTOMER,
    EMPLOYEE,
    INVENTORY,
    PRODUCT,
    PURCHASE,
    SALES,
    Source,
)


def _feed(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return InputFolder(spark, data_dir).spread(source.feed_table, by="row_id")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer codes, names, addresses and cities as staging does, and add a title-case version."""
    feed = _feed(spark, data_dir, CUSTOMER)
    unpivoted = unpivot_fields(
        feed, ["customer_code", "full_name", "address", "city"], "row_id"
    )
    cleaned = unpivoted.select(
        "row_id", "field", text.clean_text("cell").alias("cleaned")
    )
    return cleaned.withColumn("title", text.title_case("cleaned"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sale dates (eleven formats, day first) into a timestamp and date key; null if unparseable."""
    parsed = _feed(spark, data_dir, SALES).select(
        "row_id", dates.parse_time("sale_date").alias("time")
    )
    return parsed.select(
        "row_id",
        dates.ntz_to_utc("time").alias("parsed_at"),
        dates.date_key("time").alias("date_key"),
    )


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse purchase quantities and amounts as both integers and monetary values; 0 if unparseable."""
    feed = _feed(spark, data_dir, PURCHASE)
    return unpivot_fields(
        feed, ["quantity", "unit_cost", "discount", "tax"], "row_id"
    ).select(
        "row_id",
        "field",
        numbers.is_number("cell").alias("is_readable"),
        numbers.parse_whole("cell").alias("whole"),
        numbers.parse_money("cell").alias("money"),
    )


def apply_cell_rules_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the text, contact, date, number, age and tenure SQL functions to the raw customer rows."""
    register_sql_functions(spark)
    return spark.sql(
        """SELECT
            row_id,
            clean_text(raw.customer_code) AS customer_code,
            title_case(clean_text(raw.city)) AS city,
            person_name(raw.full_name) AS full_name,
            phone_number(raw.phone) AS phone,
            email_address(raw.email) AS email,
            born AS birth_date,
            joined AS member_since,
            date_key(joined) AS member_date_key,
            parse_whole(points) AS points_whole,
            parse_money(points) AS points_money,
            age_in_years(born, batch_date) AS age,
            tenure_in_days(joined, NULL, batch_date) AS tenure_days
        FROM (SELECT *, parse_date(birth_date) AS born, parse_date(member_since) AS joined FROM {customers}) AS raw""",
        customers=_feed(spark, data_dir, CUSTOMER),
    )


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize customer names, phone numbers and email addresses; null if invalid."""
    feed = _feed(spark, data_dir, CUSTOMER)
    return feed.select(
        "row_id",
        contacts.person_name("full_name").alias("full_name"),
        contacts.phone_number("phone").alias("phone"),
        contacts.email_address("email").alias("email"),
    )


def _count_spellings(
    spark: SparkSession, data_dir: str, source: Source, *fields: str
) -> DataFrame:
    feed = InputFolder(spark, data_dir)[source.feed_table]
    counts = spelling_counts(
        feed, {field: VOCABULARIES[source.name][field] for field in fields}
    )
    return counts if len(fields) > 1 else counts.drop("field")


def label_sales_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and row count for each raw payment method, channel and sales group in the sales feed."""
    return _count_spellings(
        spark, data_dir, SALES, "payment_method", "channel", "sales_group"
    )


def label_purchase_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and row count for each raw payment method, quality status and payment status in purchases."""
    return _count_spellings(
        spark, data_dir, PURCHASE, "payment_method", "quality_status", "payment_status"
    )


def label_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and row count for each raw stock movement type."""
    return _count_spellings(spark, data_dir, INVENTORY, "movement_type")


def label_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and row count for each raw product category."""
    return _count_spellings(spark, data_dir, PRODUCT, "category")


def label_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and row count for each raw city, gender and customer type in the customer feed."""
    return _count_spellings(
        spark, data_dir, CUSTOMER, "city", "gender", "customer_type"
    )


def label_employee_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard position and row count for each raw job title."""
    return _count_spellings(spark, data_dir, EMPLOYEE, "job_title")


def label_employee_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and row count for each raw department and work shift."""
    return _count_spellings(spark, data_dir, EMPLOYEE, "department", "shift")
