"""Tests for bucketed lag, lead, row numbers and quantiles against sorted Python lists."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from caremill.functions.numbers import floor_div
from caremill.operators.frames import create_literal_df
from caremill.operators.ordered import (
    BucketedWindow,
    apply_skew_aware_window,
    quantile,
    compute_value_distribution,
)
from tests.comparing import assert_same_rows

SCHEMA = "key string, time int, value string"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = {"hot": 120, None: 40, "pair": 2, "single": 1}
    return {
        key: [
            (time, rng.choice(["a", "b", None]))
            for time in sorted(rng.sample(range(-150, 150), size))
        ]
        for key, size in sizes.items()
    }


def everything(rows, ordering):
    lag_lead_df = ordering.with_next(
        ordering.with_previous(rows, "value", "before"), "value", "after"
    )
    return ordering.with_places(lag_lead_df).select(
        "key", "time", "before", "after", "place", "group_size"
    )


def expected(groups):
    for key, rows in groups.items():
        padded = [None, *(value for _, value in rows), None]
        for row_number, (time, _) in enumerate(rows, start=1):
            yield key, time, padded[row_number - 1], padded[
                row_number + 1
            ], row_number, len(rows)


def table(spark, groups):
    return create_literal_df(
        spark,
        [(key, *row) for key, rows in groups.items() for row in reversed(rows)],
        SCHEMA,
    )


@pytest.mark.parametrize("width", [None, 1, 7, 1000])
def test_bucketed_window_matches_plain_window_for_any_width(spark, groups, width):
    window = BucketedWindow(["key"], ["time"], width and floor_div(col("time"), width))
    assert_same_rows(everything(table(spark, groups), window), expected(groups))


def test_skew_aware_window_handles_hot_and_regular_keys(spark, groups, as_if_large):
    window = BucketedWindow(["key"], ["time"], floor_div(col("time"), 10))
    assert_same_rows(
        apply_skew_aware_window(table(spark, groups), window, everything),
        expected(groups),
    )


def test_quantiles_are_exact_for_any_magnitude(spark):
    rng = random.Random(2)
    edge_values = [0.0, -0.0, 1e-300, -1e300, 1.7e308, 100.0, 100.0, 100.0, 100.0000001]
    rows = [
        (rng.choice(["a", "b", None]), rng.choice([rng.gauss(0, 200), *edge_values]))
        for _ in range(600)
    ]
    by_key = defaultdict(list)
    for key, value in sorted([*rows, ("alone", 5.0)], key=lambda row: row[1]):
        by_key[key].append(value)
    probabilities = [
        Fraction(1, 100),
        Fraction(1, 4),
        Fraction(1, 2),
        Fraction(3, 4),
        Fraction(1),
    ]
    distribution_df = compute_value_distribution(
        create_literal_df(spark, [*rows, ("alone", 5.0)], "key string, value double"),
        ["key"],
        "value",
    )
    quantiles_df = distribution_df.groupBy("key").agg(
        *[quantile("value", p) for p in probabilities]
    )
    actual = {key: values for key, *values in quantiles_df.collect()}
    assert actual == {
        key: [values[math.ceil(p * len(values)) - 1] for p in probabilities]
        for key, values in by_key.items()
    }
