"""Interval and time window operators that avoid self-joins.

Days are integers, as returned by ``epoch_day``. Rows are aggregated to one per key and day before
any window function runs, so window partitions are bounded by the date range even for skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lead,
    lit,
)

from caremill.functions.numbers import floor_div
from caremill.operators.frames import inline_records, union_by_name
from caremill.operators.joins import lookup_join


def merge_day_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int = 0
) -> DataFrame:
    """Merge each key's ``first_day..last_day`` intervals separated by at most ``max_gap`` uncovered days.

    Returns the keys, ``first_day``, ``last_day`` and ``covered_days``, counting overlapping days once.
    """
    first = col("first_day")
    last = col("last_day")
    previous_max_end = col("_reach")
    by_day = Window.partitionBy(*keys).orderBy("first_day")
    starts_new_interval = previous_max_end.isNull() | (
        first - previous_max_end - 1 > max_gap
    )
    newly_covered = greatest(last - greatest(first - 1, previous_max_end), lit(0))
    return (
        intervals.groupBy(*keys, "first_day")
        .agg(F.max(last).alias("last_day"))
        .withColumn(
            "_reach",
            F.max(last).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("_span", count_if(starts_new_interval).over(by_day))
        .groupBy(*keys, "_span")
        .agg(
            F.min(first).alias("first_day"),
            F.max(last).alias("last_day"),
            F.sum(newly_covered).cast("int").alias("covered_days"),
        )
        .drop("_span")
    )


def compute_overlap_depth(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's intervals into ``first_day..last_day`` segments, each covered by ``depth`` intervals."""
    deltas = inline_records(
        [{"day": col("first_day"), "step": 1}, {"day": col("last_day") + 1, "step": -1}]
    )
    by_day = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals.select(*keys, deltas)
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
        .select(
            *keys,
            col("day").alias("first_day"),
            (lead("day").over(by_day) - 1).alias("last_day"),
            F.sum("step").over(by_day).alias("depth"),
        )
        .where(col("depth") > 0)
    )


def flag_event_within(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    length: int,
    flag_column: str,
) -> DataFrame:
    """Add ``flag_column``, true if the key has an event from ``start`` to ``start + length``, inclusive.

    ``events`` holds the keys and an integer time ``at``, in the same unit as ``start`` and ``length``.
    With time split into buckets of ``length``, a window covers the end of one bucket and the start of
    the next. Checking only that bucket's last event and the next bucket's first avoids a range join.
    """
    event_time = col("at")
    bucket = floor_div(event_time, length)
    bucket_entries = inline_records(
        [
            {"_period": bucket, "_last": event_time, "_next": None},
            {"_period": bucket - 1, "_last": None, "_next": event_time},
        ]
    )
    bucket_bounds = (
        events.dropna(subset=[*keys, "at"])
        .select(*keys, bucket_entries)
        .groupBy(*keys, "_period")
        .agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    )
    has_event = (col("_last") >= start) | (col("_next") <= start + length)
    return (
        lookup_join(
            df.withColumn("_period", floor_div(start, length)),
            bucket_bounds,
            [*keys, "_period"],
        )
        .withColumn(flag_column, coalesce(has_event, lit(False)))
        .drop("_period", "_last", "_next")
    )


def count_earlier_events(
    df: DataFrame,
    events: Mapping[str, DataFrame],
    keys: Sequence[str],
    cutoff_day: Column,
) -> DataFrame:
    """Add one column per entry of ``events``, counting the key's events before ``cutoff_day``.

    Each events DataFrame holds the keys and the day ``at``. Events on the cutoff day are excluded.
    """
    with_cutoff = df.withColumn("at", cutoff_day)
    tagged_events = [
        event_df.select(*keys, "at", lit(event_type).alias("_kind")).dropna()
        for event_type, event_df in enumerate(events.values())
    ]
    preceding_days = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        union_by_name([with_cutoff.select(*keys, "at"), *tagged_events])
        .groupBy(*keys, "at")
        .agg(
            bool_or(isnull("_kind")).alias("_asked"),
            *[
                count_if(col("_kind") == event_type).alias(name)
                for event_type, name in enumerate(events)
            ],
        )
        .withColumns({name: F.sum(name).over(preceding_days) for name in events})
        .where("_asked")
        .drop("_asked")
    )
    return (
        lookup_join(with_cutoff, counts, [*keys, "at"])
        .drop("at")
        .fillna(0, list(events))
    )
