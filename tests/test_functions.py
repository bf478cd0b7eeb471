"""Tests for column expressions against plain Python reference implementations."""

import math
import re
import time
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from caremill.functions.aggregates import most_frequent, nulls_last, total
from caremill.functions.names import normalize_name, strip_digits
from caremill.functions.numbers import (
    ceil_div,
    double_to_int,
    finite_or_null,
    floor_div,
    parse_amount,
    percent,
    text_to_int,
)
from caremill.functions.packed import pairs
from caremill.functions.times import epoch_day, epoch_micros, parse_date, parse_time
from caremill.operators.frames import create_literal_df
from caremill.session import session_settings
from tests import awkward


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results in input order."""
    df = create_literal_df(spark, enumerate(values), f"place int, x {data_type}")
    return [
        result
        for _, result in sorted(
            df.select("place", expression).collect(), key=lambda row: row[0]
        )
    ]


def many(strategy):
    return st.lists(strategy, min_size=200, max_size=200)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def parse_integer_part(text, bits):
    match = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]+)? *", text or "")
    return (
        int(match[1])
        if match and -(2 ** (bits - 1)) <= int(match[1]) < 2 ** (bits - 1)
        else None
    )


@given(texts=many(st.text("0123456789+-. e", max_size=12)))
@example(
    texts=[
        *awkward.NUMERIC_STRINGS,
        None,
        "0" * 40 + "7",
        "9" * 40,
        "-2147483648",
        "-2147483649",
        "+0002147483647",
    ]
)
def test_text_to_int_returns_integer_part_or_null(spark, either_mode, texts):
    assert evaluate_expression(spark, text_to_int("x"), texts) == [
        parse_integer_part(text, 32) for text in texts
    ]


def test_text_to_int_supports_bigint(spark):
    texts = ["12345678901.0", "9223372036854775807", "9223372036854775808", "abc"]
    assert evaluate_expression(spark, text_to_int("x", "bigint"), texts) == [
        parse_integer_part(text, 64) for text in texts
    ]


def test_double_to_int_truncates_toward_zero_within_int32_range(spark, either_mode):
    expected = {3.9: 3, -3.9: -3, 2147483647.9: 2147483647, -2147483648.9: -2147483648}
    invalid_values = [2147483648.0, -2147483649.0, math.nan, math.inf, -math.inf, None]
    actual = evaluate_expression(
        spark, double_to_int("x"), [*expected, *invalid_values], "double"
    )
    assert actual == [*expected.values(), *[None] * len(invalid_values)]


def test_non_finite_values_become_null(spark):
    values = [-1.5, 1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, finite_or_null("x"), values, "double") == [
        -1.5,
        1e308,
        None,
        None,
        None,
        None,
    ]


def test_parse_amount_returns_exact_decimal_or_null(spark, either_mode):
    valid_amounts = ["2", "-12.5", "0.07", "999999999999.99"]
    invalid_amounts = [
        "$12.50",
        "1,204.00",
        " 5",
        "5\n",
        "+5",
        "1.234",
        "1.",
        "1234567890123",
        "n/a",
        "",
        None,
    ]
    actual = evaluate_expression(
        spark, parse_amount("x"), valid_amounts + invalid_amounts
    )
    assert actual == [*map(Decimal, valid_amounts), *[None] * len(invalid_amounts)]


@given(numbers=many(st.integers(-(2**62), 2**62)))
def test_integer_division_is_exact(spark, numbers):
    quotients = array(floor_div(col("x"), 7), ceil_div(col("x"), 7))
    assert evaluate_expression(spark, quotients, numbers, "bigint") == [
        [n // 7, -(-n // 7)] for n in numbers
    ]


def test_percent_is_null_for_zero_or_null_denominator(spark):
    assert evaluate_expression(spark, percent(lit(1), "x"), [4, 0, None], "int") == [
        25.0,
        None,
        None,
    ]


@given(times=many(st.datetimes()))
def test_timestamp_and_date_strings_convert_to_epoch_offsets(spark, times):
    times = [ts.replace(microsecond=0) for ts in times]
    texts = [f"{ts.isoformat()}Z" for ts in times] + [
        ts.date().isoformat() for ts in times
    ]
    times += [datetime.combine(ts.date(), datetime.min.time()) for ts in times]
    parsed = parse_time("x")
    actual = evaluate_expression(
        spark, array(epoch_micros(parsed), epoch_day(parsed)), texts
    )
    epoch_offsets = [ts - datetime(1970, 1, 1) for ts in times]
    assert actual == [
        [offset // timedelta(microseconds=1), offset.days] for offset in epoch_offsets
    ]


def test_parse_time_returns_null_for_invalid_input(spark, either_mode):
    assert set(
        evaluate_expression(
            spark,
            parse_time("x"),
            [*awkward.BAD_TIMES, "2021-01-01Z", "2023-02-29", None],
        )
    ) == {None}


def test_parse_time_preserves_timestamp_in_dst_gap(spark):
    assert evaluate_expression(spark, parse_time("x"), ["2021-03-14T02:30:00Z"]) == [
        datetime(2021, 3, 14, 2, 30)
    ]


def test_parse_date_returns_null_for_timestamps_and_invalid_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-02-29T00:00:00Z"]
    assert evaluate_expression(spark, parse_date("x"), texts) == [
        date(2024, 2, 29),
        None,
        None,
    ]


def readable_pairs(packed):
    matches = [re.search("([^:]+):([0-9]+)", token) for token in packed.split(";")]
    return [
        (match[1], int(match[2]))
        for match in matches
        if match and int(match[2]) < 2**31
    ]


@given(texts=many(st.text("ab :;:019.-é\n", max_size=24)))
@example(
    texts=[
        *awkward.MALFORMED_SYMPTOMS,
        ";".join(awkward.MALFORMED_SYMPTOMS),
        "Rash:34;Joint Pain:12",
        "Rash:" + "0" * 30 + "9",
    ]
)
def test_extracts_valid_pairs_from_delimited_text(spark, texts):
    actual = evaluate_expression(spark, pairs("x"), texts)
    assert [list(map(tuple, parsed_pairs)) for parsed_pairs in actual] == list(
        map(readable_pairs, texts)
    )


def test_long_tokens_are_parsed_in_linear_time(spark):
    long_name = "x" * 200_000
    start_time = time.monotonic()
    actual = evaluate_expression(
        spark, pairs("x"), [long_name, f"{long_name}:y:7", f"{long_name}:8"]
    )
    assert [list(map(tuple, parsed_pairs)) for parsed_pairs in actual] == [
        [],
        [("y", 7)],
        [(long_name, 8)],
    ]
    assert time.monotonic() - start_time < 30


def test_strip_digits_removes_only_ascii_digits(spark):
    assert evaluate_expression(
        spark, strip_digits("x"), ["Abc123", "1a2b", "12", "٣ x", None]
    ) == ["Abc", "ab", "", "٣ x", None]


def test_column_names_are_normalized_without_trimming(spark):
    texts = ["Post-viral (Type 2)", " St. Q's  Élan"]
    assert evaluate_expression(spark, normalize_name("x"), texts) == [
        "post_viral_type_2",
        "_st._q's__élan",
    ]


def test_shared_aggregates_handle_nulls_and_ties(spark):
    df = create_literal_df(
        spark, [(None, 9), ("b", 3), ("a", 3), ("c", 1)], "value string, copies int"
    )
    result_df = df.agg(
        most_frequent("value", "copies"),
        F.min(nulls_last("value"))["value"],
        total("copies", col("copies") > 9),
    )
    assert tuple(result_df.first()) == ("a", "a", 0)
