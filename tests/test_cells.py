"""Tests for the cell cleaning and parsing rules. All values are synthetic, and most are deliberately malformed."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import by_hand
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillhouse.functions import contacts, dates, labels, money, numbers, text
from tillhouse.functions.sql_forms import register_sql_functions


@pytest.fixture
def apply(spark):
    """Return a helper that applies a rule to cell values and maps each input to its result."""

    def apply_rule(rule, cells):
        df = spark.createDataFrame(
            pa.table({"cell": pa.array(list(cells), pa.string())})
        )
        return dict(df.select("cell", rule("cell")).collect())

    return apply_rule


def generate_fuzz_strings(fragments, count=1500, max_fragments=6):
    rng = random.Random(1)
    return [
        None,
        *(
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(count)
        ),
    ]


def test_clean_text_and_title_case_match_python_reference(apply):
    cells = generate_fuzz_strings(
        [
            *" \t\n\xa0 \x07\x85\x1f-'1",
            "a",
            "Đ",
            "ữ",
            "é",
            "n",
            "na",
            "n/a",
            "#",
            "None",
            "xy",
        ]
    )
    assert apply(text.clean_text, cells) == {
        cell: by_hand.clean_cell(cell) for cell in cells
    }
    title_cased = apply(lambda cell: text.title_case(text.clean_text(cell)), cells)
    assert title_cased == {
        cell: by_hand.to_title_case(by_hand.clean_cell(cell)) for cell in cells
    }


def test_clean_text_does_not_truncate_long_input(apply):
    cells = ["word " * 200_000 + "end", "x" + " " * 500_000 + "y"]
    assert apply(text.clean_text, cells) == {
        cells[0]: cells[0].upper(),
        cells[1]: "X Y",
    }


def test_clean_text_can_preserve_case_and_apply_default(apply):
    expected = {" Hà  Nội ": "Hà Nội", "n/a": "?", None: "?"}
    assert (
        apply(
            lambda cell: text.clean_text(F.col(cell), upper=False, default="?"),
            expected,
        )
        == expected
    )


def test_placeholders_can_be_nulled_without_cleaning(apply):
    expected = {
        " keep  me ": " keep  me ",
        " null ": None,
        "-": None,
        "": None,
        None: None,
    }
    assert apply(lambda cell: text.null_if_placeholder(cell, "-"), expected) == expected


def test_number_parsing_matches_python_reference(apply):
    edge_cases = [
        "999999999999.999",
        "1e12",
        "-1e-999999999",
        "1e999999999",
        "0e999999999",
        "0." + "9" * 40,
        "0" * 50 + "7",
    ]
    cells = [
        *edge_cases,
        "NaN",
        "inf",
        "١٢",
        "5d",
        "0.005",
        *generate_fuzz_strings([*"0123456789", "999", *".+-eE ,\xa0"]),
    ]
    assert apply(numbers.is_number, cells) == {
        cell: by_hand.number(cell) is not None for cell in cells
    }
    assert apply(numbers.parse_flag, cells) == {
        cell: bool(by_hand.number(cell)) for cell in cells
    }
    assert apply(numbers.parse_whole, cells) == {
        cell: by_hand.parse_int(cell) for cell in cells
    }
    assert apply(numbers.parse_money, cells) == {
        cell: by_hand.parse_money(cell) for cell in cells
    }


def test_number_parsing_applies_default_and_clamps_to_bounds(apply):
    expected = {"-3": 0, "12.7": 10, "abc": 5, None: 5, "7": 7}
    assert (
        apply(
            lambda cell: numbers.parse_whole(cell, 5, minimum=0, maximum=10), expected
        )
        == expected
    )
    assert (
        apply(
            lambda cell: numbers.parse_money(cell, Decimal(5), minimum=0, maximum=10),
            expected,
        )
        == expected
    )


def test_date_parsing_matches_python_reference(apply):
    rng = random.Random(2)
    parts = [
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "0",
        "2024",
        "2025",
        "1989",
        "1990",
        "2030",
        "2031",
        "25",
    ]
    times = [
        "",
        "",
        "",
        " 7:5",
        " 23:59:59",
        " 24:00:00",
        " 1:2:60",
        "T10:00:00",
        " ",
        "\xa0",
    ]
    separators = [*"//-.", ""]
    cells = [
        rng.choice(separators).join(rng.choices(parts, k=3)) + rng.choice(times)
        for _ in range(20_000)
    ]
    parsed = apply(dates.parse_time, [None, "", "hôm qua", *cells])
    assert parsed == {cell: by_hand.time_in(cell) for cell in parsed}
    assert sum(timestamp is not None for timestamp in parsed.values()) > 300


def test_date_parsing_prefers_day_first(apply):
    expected = {
        "05/03/2025": datetime(2025, 3, 5),
        "03/25/2025": datetime(2025, 3, 25),
        "31/02/2025": None,
    }
    assert apply(dates.parse_time, expected) == expected


def test_leap_day_age_increments_on_march_first_in_non_leap_years(apply):
    expected = {
        "2025-02-28": 24,
        "2025-03-01": 25,
        "2024-02-29": 24,
        "1999-01-01": 0,
        None: 0,
    }
    assert (
        apply(
            lambda as_of: dates.age_in_years(
                F.lit(date(2000, 2, 29)), F.to_date(as_of)
            ),
            expected,
        )
        == expected
    )


def test_tenure_ends_on_termination_date(apply):
    hire_date = F.lit(date(2020, 1, 1))
    today = F.lit(date(2024, 1, 1))
    expected = {None: 1461, "2020-01-11": 10, "2019-01-01": 0}
    assert (
        apply(
            lambda end_date: dates.tenure_in_days(
                hire_date, F.to_date(end_date), today
            ),
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            contacts.person_name,
            {
                "ông  lê an-nhi": "Lê An-nhi",
                "ANHTUAN": "Anhtuan",
                "Mr.Bà Ba": "Bà Ba",
                "Ms.": None,
            },
        ),
        (
            contacts.phone_number,
            {"+84 912 345 678": "0912345678", "841234567": "01234567"},
        ),
        (contacts.phone_number, {"1" * 8: None, "1" * 15: "1" * 15, "1" * 16: None}),
        (
            contacts.email_address,
            {" A@B.VN ": "a@b.vn", "a@b": None, "a b@c.vn": None, "é@b.vn": None},
        ),
        (
            labels.SALES_CHANNEL.label,
            {"SHOPEE": "Online", None: "InStore", "KIOSK": "KIOSK"},
        ),
        (
            labels.POSITION.label,
            {"QL": "Quản lý", None: None, "IT SUPPORT": "It Support"},
        ),
        (labels.GENDER.label, {"NỮ": "Nữ", "0": "Nam", "X": None}),
    ],
)
def test_normalizes_contacts_and_labels(apply, rule, expected):
    assert apply(rule, expected) == expected


def test_sql_functions_match_dataframe_api(spark):
    birth_date = dates.parse_date("cell")
    today = F.lit(date(2025, 2, 28))
    rules = {
        "clean_text(cell)": text.clean_text("cell"),
        "title_case(clean_text(cell))": text.title_case(text.clean_text("cell")),
        "person_name(cell)": contacts.person_name("cell"),
        "phone_number(cell)": contacts.phone_number("cell"),
        "email_address(cell)": contacts.email_address("cell"),
        "parse_time(cell)": dates.parse_time("cell"),
        "date_key(parse_date(cell))": dates.date_key(birth_date),
        "parse_whole(cell, 7)": numbers.parse_whole("cell", 7),
        "parse_money(cell)": numbers.parse_money("cell"),
        "age_in_years(parse_date(cell), DATE '2025-02-28')": dates.age_in_years(
            birth_date, today
        ),
        "tenure_in_days(parse_date(cell), NULL, DATE '2025-02-28')": dates.tenure_in_days(
            birth_date, F.lit(None), today
        ),
    }
    fragments = [
        *" \t\xa0\x07-.'e9",
        "n/a",
        "Ông ",
        "lê",
        "a@b.vn",
        "8491",
        "0.005",
        "29/02/2000",
        "2030-1-2",
        " 7:05:09",
    ]
    df = spark.createDataFrame(
        pa.table(
            {
                "cell": [
                    "1e-999999999",
                    "1e999",
                    *generate_fuzz_strings(fragments, 4000, 4),
                ]
            }
        )
    )
    register_sql_functions(spark)
    assert df.selectExpr(*rules).collect() == df.select(*rules.values()).collect()


def test_ratio_rounding_is_exact_at_any_magnitude(spark):
    """Each quotient is a rounding tie at the fifth decimal place, or its numerator is one cent away from a tie."""
    pairs = [
        (sign * (odd * 10**exponent + offset), 20_000 * 10**exponent)
        for exponent in (0, 6, 12, 20)
        for odd in (1, 3, 12_345)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    amounts = [tuple(Decimal(f"{value}e-2") for value in pair) for pair in pairs]
    df = spark.createDataFrame(amounts, "top decimal(38,2), bottom decimal(38,2)")
    half_even_sql = (
        f"IF(bottom < 1e15, {money.ratio_half_even('top', 'bottom', 4)}, NULL)"
    )
    quotients = df.selectExpr(money.ratio("top", "bottom", 4), half_even_sql).collect()
    for (numerator, denominator), (half_up, half_even) in zip(
        pairs, quotients, strict=True
    ):
        exact = Fraction(numerator, denominator) * 10_000
        assert half_up * 10_000 == int(abs(exact) + Fraction(1, 2)) * (
            1 if numerator > 0 else -1
        )
        assert half_even is None or half_even * 10_000 == round(exact)
