"""Test field validation rules and their underlying string expressions. The malformed values are synthetic."""

import sys
import unicodedata
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from ledgerflow import catalog
from ledgerflow.functions.rules import DecimalRule, TextRule, IntegerRule
from ledgerflow.functions.text import WHITE_SPACE, casefold_key
from ledgerflow.operators.validation import validate_fields
from ledgerflow.runtime import create_local_df
from ledgerflow.specs import Field
from tests.support import row_model

INVALID_CURRENCY_ERROR = "expected one of ['EUR', 'GBP', 'RUB', 'USD']"
CASES = {
    catalog.SHORT_ID: {
        7: ["7", "+7", "007", " 7\t", "0" * 50 + "7"],
        4294967295: ["4294967295"],
        "expected integer": ["1.0", "1e3", "", None, "1_000", "٧", "--4", "7\x01"],
        "minimum is 1": ["0", "-1", "-" + "8" * 30],
        "maximum is 4294967295": ["4294967296", "9" * 300],
    },
    IntegerRule(-5, 5): {-5: ["-5"], 0: ["-0"], "minimum is -5": ["-6"]},
    catalog.AMOUNT: {
        Decimal("0.01"): ["0.01", "1e-2", "+.01"],
        Decimal("5"): ["5.", "5", "0.5e1", "0." + "0" * 60 + "5e61"],
        Decimal("12.34"): ["1.234e1"],
        Decimal("9999999999999999.99"): ["9999999999999999.99"],
        "value must be finite": ["NaN", "-inf", "+Infinity"],
        "expected decimal": ["abc", ".", "5d", "1e", "12,50", "", None],
        "minimum is 0.01": [
            "0",
            "-25.00",
            "0.001",
            "0.00" + "9" * 50,
            "0e99",
            "1e-" + "9" * 400,
        ],
        "maximum scale is 2": ["1.005", "1.500", "100e-3", "0.010"],
        "out of range": ["1e16", "1" + "0" * 16, "1e2147483647", "1e" + "9" * 400],
    },
    DecimalRule(5, 1, Decimal("2.5")): {
        Decimal("2.5"): ["25e-1"],
        "minimum is 2.5": ["2.4", "2.49999", "2"],
    },
    DecimalRule(5, 1): {
        Decimal("-9999.9"): ["-9999.9"],
        Decimal(0): ["0"],
        "out of range": ["-1e4"],
    },
    catalog.DATE: {
        date(2024, 2, 29): ["2024-02-29", "2024-2-29\n"],
        date(1582, 10, 10): ["1582-10-10"],
        date(1, 1, 5): ["0001-1-5"],
        "expected YYYY-MM-DD": [
            "2023-02-29",
            "2023",
            "23-01-05",
            "0000-01-05",
            "2023-01-05T10",
            "2023-001-05",
            None,
        ],
    },
    catalog.FACT_CURRENCY: {
        "USD": ["usd", "\tUsD"],
        INVALID_CURRENCY_ERROR: ["JPY", "ЕUR"],
        "value is required": ["", " "],
    },
    catalog.REGISTRATION_TYPE: {
        "vip": ["VIP"],
        "expected one of ['premium', 'standard', 'vip']": ["gold"],
    },
    catalog.COUNTRY: {
        "UK": ["uk"],
        "РУ": ["ру"],
        "SS": ["ß"],
        "Country must be a two-letter code": ["USA", "U1", "aß"],
        "value is required": [None],
    },
    TextRule(3): {
        "a b": [f"{WHITE_SPACE}a b{WHITE_SPACE}"],
        "🎲🎲🎲": ["🎲🎲🎲"],
        "maximum length is 3": ["abcd"],
    },
}


def evaluate_rule(spark, rule, raw_values) -> list:
    input_df = create_local_df(
        spark, enumerate(raw_values), "line bigint, value string"
    )
    rows = validate_fields(input_df, [Field("value", rule)]).orderBy("line").collect()
    assert all((row.parsed is None) != (row.message is None) for row in rows)
    return rows


@pytest.mark.parametrize("rule", CASES, ids=str)
def test_rule_returns_parsed_value_or_first_error(spark, rule):
    expected = {
        raw_value: outcome
        for outcome, raw_values in CASES[rule].items()
        for raw_value in raw_values
    }
    outcomes = [
        row.message or row.parsed for row in evaluate_rule(spark, rule, expected)
    ]
    assert dict(zip(expected, outcomes)) == expected


@pytest.mark.parametrize(
    ("rule", "pattern", "in_python"),
    [
        (catalog.ID, r"[+-]?[0-9]{0,20}[.e]?", row_model.whole_number),
        (catalog.DATE, r"[0-9]{3,4}-[01]?[0-9]-[0-3]?[0-9]", row_model.calendar_date),
        (
            catalog.RATE,
            r"\+?[0-9]{0,13}\.?[0-9]{0,7}(e-?[0-9]{1,2})?",
            lambda text: row_model.parse_decimal(text, 6),
        ),
    ],
)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(data=strategies.data())
def test_rule_matches_standard_library_parsing(spark, rule, pattern, in_python, data):
    raw_values = data.draw(
        strategies.lists(
            strategies.from_regex(pattern, fullmatch=True), min_size=40, max_size=40
        )
    )
    assert [row.parsed for row in evaluate_rule(spark, rule, raw_values)] == list(
        map(in_python, raw_values)
    )


def test_casefold_key_groups_strings_like_python_casefold(spark):
    chars = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code))[0] != "C"
    ]
    cased_chars = [
        char
        for char in chars
        if len({char, char.lower(), char.upper(), char.casefold()}) > 1
    ]
    strings = {
        *cased_chars,
        *map(str.casefold, cased_chars),
        "Straße",
        "STRASSE",
        "ΟΔΟΣ",
        "οδος",
        "οδοσ",
        "sık",
        "SIK",
    }
    spark_groups = defaultdict(set)
    python_groups = defaultdict(set)
    for text, key in (
        create_local_df(spark, zip(strings), "text string")
        .select("*", casefold_key(F.col("text")))
        .collect()
    ):
        spark_groups[key].add(text)
        python_groups[text.casefold()].add(text)
    assert set(map(frozenset, spark_groups.values())) == set(
        map(frozenset, python_groups.values())
    )
