"""Tests for interval and time-window operators against brute-force, day-by-day results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from caremill.operators.frames import create_literal_df
from caremill.operators.intervals import (
    count_earlier_events,
    flag_event_within,
    merge_day_intervals,
    compute_overlap_depth,
)
from tests.comparing import assert_same_rows

KEYS = ["a", "a", "b", "c", None]


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(3)
    starts = [(rng.choice(KEYS), rng.randrange(-200, 200)) for _ in range(90)]
    intervals = [
        (key, first, first + rng.choice([0, 0, 1, 5, 40])) for key, first in starts
    ]
    return intervals + intervals[:10]


def make_intervals_df(spark, intervals):
    return create_literal_df(
        spark, intervals, "key string, first_day int, last_day int"
    )


def generate_time_points(seed, count):
    rng = random.Random(seed)
    return [
        (rng.choice(KEYS), rng.choice([None, *range(-40, 40)])) for _ in range(count)
    ]


@pytest.mark.parametrize("max_gap", [0, 6])
def test_merges_intervals_within_max_gap(spark, spans, max_gap):
    expected = []
    for key in set(KEYS):
        runs = []
        for day in sorted(
            {
                day
                for span_key, first, last in spans
                if span_key == key
                for day in range(first, last + 1)
            }
        ):
            if not runs or day - runs[-1][-1] - 1 > max_gap:
                runs.append([])
            runs[-1].append(day)
        expected += [(key, run[0], run[-1], len(run)) for run in runs]
    assert_same_rows(
        merge_day_intervals(make_intervals_df(spark, spans), ["key"], max_gap), expected
    )


def test_overlap_depth_counts_intervals_covering_each_day(spark, spans):
    segments = compute_overlap_depth(make_intervals_df(spark, spans), ["key"]).collect()
    actual = [
        (key, day, depth)
        for key, first, last, depth in segments
        for day in range(first, last + 1)
    ]
    daily_counts = Counter(
        (key, day) for key, first, last in spans for day in range(first, last + 1)
    )
    assert_same_rows(
        actual, [(*key_and_day, depth) for key_and_day, depth in daily_counts.items()]
    )


@pytest.mark.parametrize("length", [1, 6])
def test_window_bounds_are_inclusive(spark, as_if_large, length):
    query_rows = generate_time_points(4, 300) + [("a", 0)] * 50
    events = generate_time_points(5, 30)
    flagged_df = flag_event_within(
        create_literal_df(spark, query_rows, "key string, opens int"),
        create_literal_df(spark, events, "key string, at int"),
        ["key"],
        col("opens"),
        length,
        "found",
    )

    def has_event(key, start):
        return None not in (key, start) and any(
            (key, start + offset) in events for offset in range(length + 1)
        )

    assert_same_rows(
        flagged_df.select("key", "opens", "found"),
        [(*row, has_event(*row)) for row in query_rows],
    )


def test_counts_only_earlier_events(spark, as_if_large):
    query_rows = generate_time_points(6, 100) + [("a", 0)] * 50
    events = {
        "visits": generate_time_points(7, 120),
        "stays": generate_time_points(8, 5),
    }
    event_dfs = {
        name: create_literal_df(spark, rows, "key string, at int")
        for name, rows in events.items()
    }
    counts_df = count_earlier_events(
        create_literal_df(spark, query_rows, "key string, day int"),
        event_dfs,
        ["key"],
        col("day"),
    )

    def count_earlier(rows, key, day):
        return sum(
            None not in (key, day, event_day) and event_key == key and event_day < day
            for event_key, event_day in rows
        )

    expected = [
        (*row, *[count_earlier(rows, *row) for rows in events.values()])
        for row in query_rows
    ]
    assert_same_rows(counts_df.select("key", "day", *events), expected)
