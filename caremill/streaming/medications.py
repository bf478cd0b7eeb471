"""Streaming jobs for medications."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lower, sequence
from pyspark.sql.streaming import StreamingQuery

from caremill.functions.numbers import floor_div
from caremill.functions.times import epoch_day, parse_time
from caremill.plans.standardize import standard_medications
from caremill.sinks.warehouse import Warehouse
from caremill.streaming.runner import (
    drop_copies,
    deduplicate_stream,
    start_append_query,
)

MEDICATIONS_TABLE = "medications"
ENCOUNTER_MEDICATIONS_TABLE = "encounter_medications"

MATCH_WINDOW = timedelta(hours=24)
# An encounter is replicated to two time buckets only if its match window crosses a bucket boundary.
_DAYS_PER_PERIOD = 4


def load_medications(
    medications: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Standardize and append incoming rows, dropping duplicates no matter how late they arrive."""
    return start_append_query(
        MEDICATIONS_TABLE,
        deduplicate_stream(standard_medications(medications)),
        warehouse,
        every,
    )


def match_medications(
    encounters: DataFrame,
    medications: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Join each encounter to its medications that start within the next 24 hours, and append the matches.

    Either side may arrive first. Both streams are deduplicated before the join, so each match is
    emitted once. The join key combines the encounter id with a time bucket of a few days, which
    reduces skew by spreading the refills of a hot encounter id across many keys.
    """

    def time_bucket(timestamp: Column) -> Column:
        return floor_div(epoch_day(timestamp), _DAYS_PER_PERIOD)

    encounter_start = col("encounter_start")
    medication_start = col("medication_start")
    valid_encounters = encounters.select(
        lower("id").alias("encounter_id"), col("start").alias("encounter_start")
    ).dropna()
    valid_medications = medications.select(
        lower("encounter").alias("encounter_id"),
        col("code").alias("medication_code"),
        parse_time("start").alias("medication_start"),
    ).dropna(subset=["encounter_id", "medication_start"])
    encounter_buckets = explode(
        sequence(
            time_bucket(encounter_start), time_bucket(encounter_start + MATCH_WINDOW)
        )
    )
    wait_time = medication_start - encounter_start
    matches = (
        drop_copies(valid_encounters)
        .withColumn("period", encounter_buckets)
        .join(
            drop_copies(valid_medications).withColumn(
                "period", time_bucket(medication_start)
            ),
            ["encounter_id", "period"],
        )
        .where(wait_time.between(timedelta(0), MATCH_WINDOW))
        .select("encounter_id", encounter_start, "medication_code", medication_start)
        .withColumn("wait_seconds", wait_time.cast("long"))
    )
    return start_append_query(
        ENCOUNTER_MEDICATIONS_TABLE, matches, warehouse, every, output_mode="append"
    )
