"""Normalize personal names, phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.cells import Cell, first_match
from tillhouse.functions.text import clean_text

# Honorific prefixes, each including its required trailing delimiter.
TITLES = ("ÔNG ", "BÀ ", "ANH ", "CHỊ ", "ÔNG.", "BÀ.", "MR.", "MRS.", "MS.")
COUNTRY_CODE = "84"

LEADING_TITLE_PATTERN = r"\A(?:{})".format(
    "|".join(title.replace(".", r"\.") for title in TITLES)
)
PHONE_DIGITS_PATTERN = r"\A.{9,15}\z"
EMAIL_PATTERN = r"\A[a-z0-9._%+-]++@[a-z0-9.-]+\.[a-z]{2,}+\z"


def person_name(cell: Cell) -> Column:
    """Clean a name, strip one leading title and capitalise each word. Returns null if the result is empty."""
    name_without_title = F.regexp_replace(clean_text(cell), LEADING_TITLE_PATTERN, "")
    return F.initcap(first_match(F.trim(name_without_title), ".+"))


def phone_number(cell: Cell) -> Column:
    """Normalize a phone number to digits in national format. Returns null unless the input has 9 to 15 digits."""
    digits = first_match(F.regexp_replace(cell, "[^0-9]+", ""), PHONE_DIGITS_PATTERN)
    return F.regexp_replace(digits, rf"\A{COUNTRY_CODE}", "0")


def email_address(cell: Cell) -> Column:
    """Clean and lowercase an email address. Returns null unless it matches the format name@host.domain."""
    return first_match(F.lower(clean_text(cell)), EMAIL_PATTERN)
