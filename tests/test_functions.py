"""Tests for parsing, date arithmetic and rounding functions."""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.functions.amounts import rounded_mean, rounded_ratio, rounded_total, total
from carelake.functions.dates import (
    date_key,
    time_literal,
    utc_day,
    utc_midnight,
    utc_month,
    full_years_between,
)
from carelake.functions.parsing import parse_amount, parse_date, parse_time
from carelake.functions.text import is_in, text_literal
from tests.support import at, create_df, collect_ordered

# Synthetic inputs mapped to their expected values. Many are deliberately malformed.
AMOUNTS = {
    "12.50": 12.5,
    " -3 ": -3.0,
    "+.5": 0.5,
    "007": 7.0,
    "-1" + "0" * 40: -1e40,
} | dict.fromkeys(
    [
        None,
        "",
        " ",
        "$1,204.50",
        "12,50",
        "N/A",
        "NaN",
        "Infinity",
        "12d",
        "1.2.3",
        "--1",
        ".",
    ]
)
DATES = {
    "2024-02-29": date(2024, 2, 29),
    " 1500-01-01 ": date(1500, 1, 1),
} | dict.fromkeys(
    [None, "", "2023-02-30", "03/14/2021", "unknown", "2021", "0000-01-01"]
)
TIMES = {
    "2024-03-10": at("2024-03-10 00:00"),
    "2024-03-10 02:30:00": at("2024-03-10 02:30"),
    " 2024-03-10T02:30:00.25Z ": at("2024-03-10 02:30:00.25"),
    " 2024-03-10T02:30:00 ": at("2024-03-10 02:30"),
    "2024-12-31T23:30:00-05:00": at("2025-01-01 04:30"),
} | dict.fromkeys(
    [
        None,
        "",
        "void",
        "now",
        "10:00:00",
        "2023-02-30T10:00:00Z",
        "2024-01-01T25:00:00Z",
    ]
)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parse, cases", [(parse_amount, AMOUNTS), (parse_date, DATES), (parse_time, TIMES)]
)
def test_parsers_return_parsed_value_or_null(spark, configure, ansi, parse, cases):
    configure({"spark.sql.ansi.enabled": ansi})
    input_df = create_df(spark, "text string", [(text,) for text in cases])
    assert dict(collect_ordered(input_df, "text", parse("text"))) == cases


def test_day_and_month_functions_use_utc(spark):
    df = create_df(
        spark,
        "t timestamp",
        [(at("2025-01-01 00:00"),), (at("1969-12-31 23:59:59.5"),)],
    )
    assert collect_ordered(
        df,
        utc_day("t"),
        utc_month("t"),
        date_key(utc_day("t")),
        utc_midnight(utc_day("t")),
    ) == [
        (date(2025, 1, 1), "2025-01", 20250101, at("2025-01-01")),
        (date(1969, 12, 31), "1969-12", 19691231, at("1969-12-31")),
    ]


def test_time_literal_treats_naive_datetime_as_utc(spark):
    naive = datetime(2025, 6, 1, 12, 0, 0, 1)
    aware = datetime(2025, 6, 1, 14, 0, 0, 1, timezone(timedelta(hours=2)))
    expected = at("2025-06-01 12:00:00.000001")
    assert collect_ordered(
        spark.range(1), f"{time_literal(naive)} AS a", f"{time_literal(aware)} AS b"
    ) == [(expected,) * 2]


def test_full_years_between_rounds_down_and_handles_leap_days(spark):
    cases = [
        ("2004-01-02", "2022-01-01", 17),
        ("2004-01-01", "2022-01-01", 18),
        ("2020-02-29", "2021-02-27", 0),
        ("2020-02-29", "2021-02-28", 1),
        ("2020-02-29", "2024-02-28", 3),
        ("2022-01-02", "2022-01-01", -1),
        ("2023-01-01", "2022-01-01", -1),
    ]
    dates_df = create_df(
        spark,
        "a date, b date",
        [(date.fromisoformat(a), date.fromisoformat(b)) for a, b, _ in cases],
    )
    assert collect_ordered(dates_df, full_years_between("a", "b")) == [
        (years,) for *_, years in cases
    ]


def test_amount_aggregates_use_decimal_arithmetic(spark):
    amounts_df = create_df(
        spark,
        "a double, b double, c double",
        [(0.1, 1.005, None), (0.2, None, None), (-0.3, None, None)],
    )
    agg_exprs = [
        total("a"),
        rounded_total("b"),
        rounded_mean("b"),
        rounded_total("-b"),
        rounded_mean("c"),
    ]
    assert collect_ordered(amounts_df, *agg_exprs) == [(0.0, 1.01, 1.01, -1.01, None)]


@pytest.mark.parametrize("digits", [22, 23, 40, 400])
def test_aggregates_include_arbitrarily_large_amounts(spark, digits):
    amounts_df = create_df(
        spark, "text string", [("9" * digits,), ("1.00",)]
    ).selectExpr(f"{parse_amount('text')} AS a")
    expected = float("9" * digits)
    assert collect_ordered(
        amounts_df, total("a"), rounded_total("a"), rounded_mean("a")
    ) == [(expected, expected, expected / 2)]


def test_total_preserves_precision_when_large_amounts_cancel(spark):
    assert collect_ordered(
        create_df(spark, "a double", [(1e40,), (0.01,), (-1e40,)]), total("a")
    ) == [(0.01,)]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**12)),
        min_size=30,
        max_size=60,
    )
)
def test_rounded_ratio_matches_decimal_arithmetic(spark, pairs):
    pairs = [*pairs, (1, 8), (-1, 8), (10**12 - 1, 2 * 10**14)]
    expected = [
        (float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for a, b in pairs
    ]
    assert (
        collect_ordered(
            create_df(spark, "a long, b long", pairs), rounded_ratio("a", "b", 2)
        )
        == expected
    )


def test_text_literal_preserves_special_characters(spark):
    for text in ["it's", "a\\b\\", "two\nlines", "${spark.master}", "100%_", ""]:
        assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text


def test_is_in_never_returns_null(spark):
    values_df = create_df(spark, "v string", [("a",), ("b",), (None,)])
    assert collect_ordered(values_df, is_in("v", ["a"]), is_in("v", [])) == [
        (True, False),
        (False, False),
        (False, False),
    ]
