"""Tests for parsing numbers, dates and labels from strings. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tickmere.functions.dates import (
    parse_iso_date,
    parse_date_argument,
    parse_range_bound,
)
from tickmere.functions.labels import normalise_label
from tickmere.functions.numbers import as_amount, as_decimal, as_market_size
from tickmere.sources.tables import small_table


def read(spark, expression, texts) -> dict:
    df = small_table(spark, [(text,) for text in texts], "text string")
    return dict(df.repartition(1).select("text", expression).collect())


def to_decimals(cases: dict) -> dict:
    return {
        text: None if number is None else Decimal(number)
        for text, number in cases.items()
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_decimal_parsing(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid = {
        "12.5": "12.5",
        " 7 ": "7",
        "+5": "5",
        "-3.2": "-3.2",
        ".5": "0.5",
        "5.": "5",
        "1e3": "1000",
        "1E-2": "0.01",
    }
    rounded = {
        "0.123456785": "0.12345679",
        "-0.000000005": "-0.00000001",
        "1e-999999999": "0",
        "9" * 30: "9" * 30,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            "N/A",
            "nan",
            "inf",
            "1,234",
            "12.5x",
            "1_000",
            "٣",
            "1d",
            "9" * 31,
            "1e999999999",
        ]
    )
    cases = to_decimals(valid | rounded | invalid)
    assert read(spark, as_decimal("text"), cases) == cases


def test_market_sizes_support_only_billion_and_trillion_suffixes(spark):
    valid = {
        "2.1T": "2.1e12",
        "500.25B": "500.25e9",
        " 3.1 T ": "3.1e12",
        "B1B": "1e9",
        "0.123456785B": "123456790",
    }
    cases = to_decimals(
        valid | dict.fromkeys([None, "850M", "1B2T", "12", "1.5b", "B", "9" * 19 + "T"])
    )
    assert read(spark, as_market_size("text"), cases) == cases


def test_amounts_support_all_magnitude_suffixes(spark):
    valid = {
        "1.20k": "1200",
        "850M ": "850e6",
        "2B": "2e9",
        "3 T": "3e12",
        "7": "7",
        "0.00000001k": "0.00001",
    }
    cases = to_decimals(
        valid | dict.fromkeys([None, "", "k", "1K", "1BB", "9" * 28 + "k"])
    )
    assert read(spark, as_amount("text"), cases) == cases


def test_iso_date_parsing_is_strict(spark):
    invalid = [
        None,
        "",
        "2021-02-29",
        "2021-1-05",
        "2021-01-05 ",
        "2021-01-05\n",
        "2021-01-05 16:00:00",
        "0000-01-01",
        "2021",
    ]
    cases = {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)}
    assert read(spark, parse_iso_date("text"), cases) == cases


def test_range_bounds_parse_consistently_in_columns_and_arguments(spark):
    valid = {"01/1/2019": date(2019, 1, 1), "2/28/2021": date(2021, 2, 28)}
    invalid = [
        "",
        "2/29/2021",
        "13/1/2021",
        "1/1/21",
        "001/1/2021",
        " 1/1/2021",
        "1/1/2021\n",
        "2021-01-01",
    ]
    cases = {**valid, **dict.fromkeys(invalid), None: date(2021, 5, 7)}
    assert (
        read(
            spark, parse_range_bound("text", "TIMESTAMP_NTZ '2021-05-07 23:30'"), cases
        )
        == cases
    )
    assert {text: parse_date_argument(text) for text in valid} == valid
    for text in invalid:
        with pytest.raises(ValueError):
            parse_date_argument(text)


def test_labels_are_normalised_to_column_names(spark):
    cases = {
        "Market Cap (intraday)": "Market_Cap__intraday_",
        "Trailing P/E": "Trailing_P_over_E",
        "Price/Cash Flow (€, ttm)": "Price_over_Cash_Flow__€,_ttm_",
        None: None,
    }
    assert read(spark, normalise_label("text"), cases) == cases
