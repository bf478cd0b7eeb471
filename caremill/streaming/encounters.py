"""Streaming jobs for encounters and encounter updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, lower, when
from pyspark.sql.streaming import StreamingQuery

from caremill.functions.names import patient_key
from caremill.functions.numbers import finite_or_null, floor_div
from caremill.functions.times import MICROS_PER_HOUR, epoch_day, epoch_micros
from caremill.operators.frames import union_by_name
from caremill.sinks.warehouse import Warehouse
from caremill.streaming.runner import (
    deduplicate_stream,
    group_with_batch_time,
    is_new_group,
    start_batch_sink_query,
    upsert_batch,
)

DAILY_VOLUME_TABLE = "encounter_daily_volume"
CARE_EPISODES_TABLE = "care_episodes"
ROUTES = ("on_time", "late", "rejected")

# An episode of care ends when a patient has had no contact for longer than this.
EPISODE_GAP_HOURS = 168
# An encounter is late if it is reported more than this many days after its start.
LATE_AFTER_DAYS = 7


def track_daily_volume(
    encounters: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the distinct encounter count and maximum claim cost per day and encounter type.

    Late-arriving rows count toward their event date.
    """
    table = warehouse.table(DAILY_VOLUME_TABLE)
    valid_encounters = encounters.dropna(subset=["id", "start"]).select(
        lower("id").alias("encounter_id"),
        "start",
        lower("encounterclass").alias("encounter_type"),
        "total_claim_cost",
    )
    changes = group_with_batch_time(
        valid_encounters, "encounter_id", "start", "encounter_type"
    ).agg(
        is_new_group().cast("long").alias("encounter_count"),
        F.max(finite_or_null("total_claim_cost")).alias("max_allowed_amount"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # The table has one row per day and type, so it is small enough to overwrite in full.
        new_rows = batch_df.withColumn("encounter_date", col("start").cast("date"))
        combined = (
            union_by_name([table.read(), new_rows]) if table.exists() else new_rows
        )
        totals = combined.groupBy("encounter_date", "encounter_type").agg(
            F.sum("encounter_count").alias("encounter_count"),
            F.max("max_allowed_amount").alias("max_allowed_amount"),
        )
        table.overwrite(totals, label)

    return start_batch_sink_query(
        DAILY_VOLUME_TABLE, changes, write_batch, warehouse, every
    )


def merge_episodes(
    episodes: DataFrame, max_gap_hours: int = EPISODE_GAP_HOURS
) -> DataFrame:
    """Merge each patient's partial episodes that overlap or are at most ``max_gap_hours`` apart.

    Episodes that start in the same time bucket of that length always merge. Pre-aggregating them
    limits skew: the window function sees one row per bucket, even for high-volume patients.
    """
    max_gap_micros = max_gap_hours * MICROS_PER_HOUR
    first_micros = epoch_micros("first_start")
    last_micros = epoch_micros("last_start")
    episode_aggs = [
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        F.sum("contact_count").alias("contact_count"),
    ]
    patient_window = Window.partitionBy("patient_id").orderBy("period")
    return (
        episodes.groupBy(
            "patient_id", floor_div(first_micros, max_gap_micros).alias("period")
        )
        .agg(*episode_aggs)
        .withColumn(
            "reach",
            F.max(last_micros).over(
                patient_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "episode",
            count_if(first_micros - col("reach") > max_gap_micros).over(patient_window),
        )
        .groupBy("patient_id", "episode")
        .agg(*episode_aggs)
        .drop("episode")
    )


def build_care_episodes(
    encounters: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each patient's encounters into episodes of care. Late data may extend an episode or merge two."""
    table = warehouse.table(CARE_EPISODES_TABLE, sorted_by="patient_id")
    contacts = deduplicate_stream(
        encounters.select(patient_key(), "start").dropna()
    ).select(
        "patient_id",
        col("start").alias("first_start"),
        col("start").alias("last_start"),
        lit(1).alias("contact_count"),
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        episode_dfs = [batch_df]
        if table.exists():
            episode_dfs.insert(
                0, table.read_keys(batch_df.select("patient_id").distinct())
            )
        upsert_batch(
            table, merge_episodes(union_by_name(episode_dfs)), ["patient_id"], label
        )

    return start_batch_sink_query(
        CARE_EPISODES_TABLE, contacts, write_batch, warehouse, every
    )


def route_encounter_updates(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate updates and route each to the on-time, late or rejected (missing id or timestamp) table."""
    tables = {route: warehouse.table(f"encounter_updates_{route}") for route in ROUTES}
    lag = col("lag_days")
    routed = (
        deduplicate_stream(updates)
        .withColumn(
            "lag_days",
            when(isnotnull("id"), epoch_day("extracted_at") - epoch_day("start")),
        )
        .withColumn(
            "route",
            when(lag.isNull(), "rejected")
            .when(lag > LATE_AFTER_DAYS, "late")
            .otherwise("on_time"),
        )
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        for route, table in tables.items():
            table.append(batch_df.where(col("route") == route), label)

    return start_batch_sink_query(
        "encounter_update_routes", routed, write_batch, warehouse, every
    )


def count_routes(warehouse: Warehouse) -> DataFrame:
    """Return the update count and maximum lag per extract date and route."""
    return (
        union_by_name(warehouse.read(f"encounter_updates_{route}") for route in ROUTES)
        .groupBy(col("extracted_at").cast("date").alias("extract_date"), "route")
        .agg(count("*").alias("update_count"), F.max("lag_days").alias("max_lag_days"))
    )
