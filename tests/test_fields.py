"""Tests for field-level parsing and validation. The malformed values are synthetic."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from shopstrata.functions import numbers
from shopstrata.functions.dates import detect_date_format
from shopstrata.functions.numbers import round_money
from shopstrata.functions.text import normalize_status
from shopstrata.operators.cleaning import FIELD_RULES, is_invalid
from shopstrata.operators.relational import create_dataframe
from tests.support.sessions import override_spark_conf

AUGUST_15 = date(2026, 8, 15)

VALID_VALUES = {
    "customer_id": {" 007 ": "007", "c1": "c1", "\t": "\t"},
    "name": {
        "  Ann   Lee ": "Ann Lee",
        "\tAnn\x0b\x0cLee": " Ann Lee",
        "\u00a0": "\u00a0",
    },
    "status": {" delivered ": "DELIVERED", "CanCelled": "CANCELLED"},
    "order_date": {
        "2026-08-15": AUGUST_15,
        " 08/15/2026 ": AUGUST_15,
        "15-08-2026": AUGUST_15,
        "8/15/26": AUGUST_15,
        "08/15/26": AUGUST_15,
        "12-11-2024": date(2024, 11, 12),
        "1/2/99": date(2099, 1, 2),
        "2/29/00": date(2000, 2, 29),
        "1582-10-10": date(1582, 10, 10),
    },
    "quantity": {
        "03": 3,
        " +1 ": 1,
        "2.7": 2,
        "1e2": 100,
        "1.": 1,
        "2147483647.9": 2147483647,
    },
    "price": {"0": 0.0, ".99": 0.99, " 1.25E2": 125.0, "1.005": 1.005, "1e-999": 0.0},
}
INVALID_VALUES = {
    "customer_id": [],
    "name": ["\t \t"],
    "status": ["Pending", "Delivered\t", "Canceled"],
    "order_date": [
        "8/15/2026",
        "15/08/2026",
        "2026-8-5",
        "08-15-2026",
        "2026-02-29",
        "1900-02-29",
        "0000-01-01",
        "2026-08-15 10:00:00",
        "2026-08-15T00:00:00",
        "2026-08-15\n",
        "+2026-08-15",
    ],
    "quantity": [
        "0",
        "0.9",
        "-1",
        "2147483648",
        "1e999",
        "two",
        "1\t",
        "1d",
        "1 2",
        "٣",
    ],
    "price": [
        "-0.01",
        "12,50",
        "$18.40",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1f",
        ".",
        "e5",
    ],
}
LEGACY_SPARK_CONF = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
    "spark.sql.session.timeZone": "Pacific/Apia",
}


def applied(spark, expression, values, column="value", kind="string"):
    df = create_dataframe(spark, [(value,) for value in values], f"{column} {kind}")
    # Force a shuffle to exercise codegen; otherwise Spark would interpret the expression.
    return dict(df.repartition(2).select(column, expression).collect())


@pytest.mark.parametrize(
    "settings", [{}, LEGACY_SPARK_CONF], ids=["defaults", "old defaults"]
)
@pytest.mark.parametrize("column", VALID_VALUES)
def test_rule_cleans_valid_values_and_rejects_invalid_values(spark, column, settings):
    expected = VALID_VALUES[column] | dict.fromkeys(
        [None, "", "  ", *INVALID_VALUES[column]]
    )
    with override_spark_conf(spark, settings):
        clean_expr = F.when(~is_invalid(column), FIELD_RULES[column].clean(column))
        assert applied(spark, clean_expr, expected, column) == expected


def test_detect_date_format_returns_matching_format(spark):
    expected = {
        "2026-08-15": "yyyy-MM-dd",
        "08/15/2026": "MM/dd/yyyy",
        "15-08-2026": "dd-MM-yyyy",
        "08/15/26": "M/d/yy",
        "02/30/2026": None,
    }
    assert applied(spark, detect_date_format("value"), expected) == expected


def test_normalize_status_uppercases_unicode(spark):
    expected = {" on hold ": "ON HOLD", "livré": "LIVRÉ", "groß": "GROSS", None: None}
    assert applied(spark, normalize_status("value"), expected) == expected


def test_round_money_rounds_half_up_and_treats_null_as_zero(spark):
    expected = {2.675: 2.68, 0.125: 0.13, -0.125: -0.13, 0.004: 0.0, None: 0.0}
    assert applied(spark, round_money("value"), expected, kind="double") == expected


def test_parse_number_skips_regex_for_plain_numbers(spark, monkeypatch):
    monkeypatch.setattr(numbers, "NUMBER", "(?!)")
    expected = {"2": 2.0, "10.50": 10.5, "1e2": 100.0, " 2": None}
    assert applied(spark, numbers.parse_number("value"), expected) == expected


def test_parse_number_agrees_with_regex_on_short_strings(spark):
    sequences_by_length = (
        product("09.e-xXpd \t", repeat=length) for length in range(5)
    )
    suffixes = [
        "".join(chars) for sequences in sequences_by_length for chars in sequences
    ]
    inputs = [*suffixes, *(f"0{suffix}" for suffix in suffixes), "1٣1"]
    regex_expr = F.when(
        F.col("value").rlike(numbers.NUMBER), F.col("value").try_cast("double")
    )
    assert all(
        applied(
            spark, numbers.parse_number("value").eqNullSafe(regex_expr), inputs
        ).values()
    )


def test_parse_quantity_skips_cast_to_double_for_single_digits(spark, monkeypatch):
    monkeypatch.setattr(numbers, "parse_number", lambda column: F.lit(-1.0))
    expected = dict.fromkeys([*map(chr, range(256)), "٣", "10", "1.", "", None], -1)
    expected |= {str(digit): digit for digit in range(10)}
    assert applied(spark, numbers.parse_quantity("value"), expected) == expected
