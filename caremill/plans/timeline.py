"""The patient timeline: conditions, medications and encounters in one chronological table.

Unlike the wide table, the timeline unions its sources, so there is no join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from caremill.functions.names import patient_key
from caremill.functions.numbers import floor_div
from caremill.functions.times import (
    MICROS_PER_HOUR,
    epoch_day,
    epoch_micros,
    parse_time,
)
from caremill.operators.frames import union_by_name
from caremill.operators.ordered import BucketedWindow, apply_skew_aware_window
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import Sources, read_sources
from caremill.storage import materialize

# Columns that uniquely identify an event for a given patient, in sort order.
_EVENT_COLUMNS = ["start_time", "source", "code", "encounter_id"]


def build_care_events(sources: Sources) -> DataFrame:
    """Union conditions, medications and encounters into a common schema, with the table name in ``source``."""

    def select_events(
        source: str, encounter_column: str, start: Column, stop: Column
    ) -> DataFrame:
        return getattr(sources, source).select(
            lit(source).alias("source"),
            patient_key(),
            lower(encounter_column).alias("encounter_id"),
            col("code").cast("string"),
            start.alias("start_time"),
            stop.alias("stop_time"),
        )

    return union_by_name(
        [
            select_events("conditions", "encounter", col("start"), col("stop")),
            select_events(
                "medications", "encounter", parse_time("start"), parse_time("stop")
            ),
            select_events("encounters", "id", col("start"), col("stop")),
        ]
    )


def build_timeline(events: DataFrame) -> DataFrame:
    """Deduplicate each patient's care events, number them from 1 and add calendar days since the previous event.

    Rows with a null patient id or start time are dropped. Deduplication keeps the latest stop time.
    """
    valid_events = events.dropna(subset=["patient_id", "start_time"])
    deduped = materialize(
        valid_events.groupBy("patient_id", *_EVENT_COLUMNS).agg(
            F.max("stop_time").alias("stop_time")
        )
    )
    hour_bucket = floor_div(epoch_micros("start_time"), MICROS_PER_HOUR)
    return apply_skew_aware_window(
        deduped,
        BucketedWindow(["patient_id"], _EVENT_COLUMNS, hour_bucket),
        _number_events,
    )


def _number_events(events: DataFrame, in_time: BucketedWindow) -> DataFrame:
    return in_time.with_previous(
        in_time.with_places(events), "start_time", "previous"
    ).select(
        "patient_id",
        col("place").alias("event_no"),
        *_EVENT_COLUMNS,
        "stop_time",
        (epoch_day("start_time") - epoch_day("previous")).alias("days_since_previous"),
    )


def patient_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the patient timeline, overwrite its warehouse table and return the stored rows."""
    timeline = build_timeline(build_care_events(read_sources(spark, data_dir)))
    return Warehouse(spark, output_dir).overwrite("patient_timeline", timeline)
