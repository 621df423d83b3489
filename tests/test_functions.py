"""Tests for column expressions, using hand-picked values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ourives.functions import csv, dates, display, names
from tests.support import make_dataframe, collect_sorted_rows

# The malformed values are synthetic.
PARSE_CASES = {
    "int": {
        "+7": 7,
        " 007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "12.5": None,
    }
    | {"1e3": None, "1\t": None, "1\n": None, " ": None, "٣": None},
    "bigint": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "7L": None,
    },
    "date": {" 2024-02-29 ": date(2024, 2, 29), "2023-02-29": None, "31/12/2020": None}
    | {"2024-01": None, "2024-1-5": None, "2024-01-05 x": None, "0000-01-01": None},
    "decimal(10,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "3": Decimal("3"),
    }
    | {
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1,50": None,
        ".": None,
    },
    "string": {" as it is ": " as it is "},
}


@pytest.mark.parametrize("sql_type", PARSE_CASES)
def test_try_cast_field_accepts_only_standard_formats(spark, sql_type):
    fields_df = make_dataframe(
        spark, [(text,) for text in PARSE_CASES[sql_type]], field="string"
    )
    parsed_df = fields_df.select("field", csv.try_cast_field("field", sql_type))
    assert dict(collect_sorted_rows(parsed_df)) == PARSE_CASES[sql_type]


def test_splits_lines_on_unquoted_commas(spark):
    expected = {
        "a, b ,": ["a", " b ", ""],
        '"1,5 m","",x': ["1,5 m", "", "x"],
        '"TV 32"" HD",2': ['TV 32" HD', "2"],
        'TV 32",2': ['TV 32"', "2"],
        '"open,2': ['"open', "2"],
        '"': ['"'],
        f'"{"y," * 20_000}",1': ["y," * 20_000, "1"],
    }
    lines_df = make_dataframe(spark, [(line,) for line in expected], line="string")
    split_df = lines_df.withColumn("fields", csv.split_fields("line"))
    assert (
        dict(collect_sorted_rows(split_df.select("line", csv.parse_header("fields"))))
        == expected
    )


def test_currency_formatting_round_trips(spark):
    amounts_df = make_dataframe(
        spark, [("0.90",), ("1234.50",), (None,)], amount="decimal(10,2)"
    )
    formatted_df = amounts_df.select(display.format_currency("amount").alias("label"))
    assert collect_sorted_rows(
        formatted_df.select("label", display.parse_currency("label"))
    ) == [
        (None, None),
        ("R$ 0.90", Decimal("0.90")),
        ("R$ 1234.50", Decimal("1234.50")),
    ]


def test_splits_duration_into_hours_and_minutes(spark):
    durations_df = make_dataframe(spark, [(135,), (-61,), (None,)], minutes="int")
    split_df = durations_df.select(
        display.whole_hours("minutes"), display.remainder_minutes("minutes")
    )
    assert collect_sorted_rows(split_df) == [(None, None), (-2, -1), (2, 15)]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    dates_df = make_dataframe(
        spark, [("2023-02-28",), ("2023-03-01",), ("2024-02-29",)], day="date"
    )
    assert collect_sorted_rows(
        dates_df.select(dates.age_on("day", "DATE '2000-02-29'"))
    ) == [(22,), (23,), (24,)]


def test_timestamp_ntz_literal_ignores_session_time_zone(spread_spark):
    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30)
    literal_df = spread_spark.range(1).select(
        dates.timestamp_ntz_literal(dst_gap_timestamp)
    )
    assert collect_sorted_rows(literal_df) == [(dst_gap_timestamp,)]


def test_normalize_text_uppercases_and_strips_accents_and_punctuation(spark):
    expected = {
        " José  d'Ávila\t": "JOSE D AVILA",
        "Jose\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}Sá": "JOSE SA",
        "não informado": None,
        " - ": None,
    }
    texts_df = make_dataframe(spark, [(text,) for text in expected], text="string")
    assert (
        dict(collect_sorted_rows(texts_df.select("text", names.normalize_text("text"))))
        == expected
    )
