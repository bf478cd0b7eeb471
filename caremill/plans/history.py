"""Patient change tracking: a type 2 slowly changing dimension (SCD) and a field-level diff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    get,
    isnull,
    lit,
    posexplode,
    struct,
)

from caremill.functions.aggregates import nulls_last
from caremill.functions.names import patient_key
from caremill.functions.numbers import floor_div
from caremill.functions.times import MICROS_PER_SECOND, epoch_micros
from caremill.operators.duplicates import deduplicate_by_max, deduplicate_by_min
from caremill.operators.frames import union_by_name
from caremill.operators.joins import prepare_lookup
from caremill.operators.ordered import BucketedWindow, apply_skew_aware_window
from caremill.plans.incremental import get_latest_updates
from caremill.plans.standardize import standardize_registrations
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import read_tables
from caremill.storage import materialize

TRACKED_COLUMNS = ("address", "zip_code", "marital_status")


def build_history(
    patients: DataFrame,
    updates: DataFrame,
    tracked_cols: tuple[str, ...] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return one row per patient and period in which the standardized ``tracked_cols`` were unchanged.

    The initial extract gives the first version, with a null ``valid_from``; conflicts there resolve
    to the row that sorts first. Updates follow by extraction time, keeping the highest ``update_id`` on ties.
    """
    initial_states = deduplicate_by_min(
        standardize_registrations(patients).select("patient_id", *tracked_cols),
        ["patient_id"],
        nulls_last(*tracked_cols),
    )
    standardized_updates = standardize_registrations(updates).select(
        "patient_id",
        col("extracted_at").alias("valid_from"),
        "update_id",
        *tracked_cols,
    )
    updated_states = deduplicate_by_max(
        standardized_updates, ["patient_id", "valid_from"], col("update_id")
    )
    states = materialize(
        union_by_name([initial_states, updated_states])
        .dropna(subset="patient_id")
        .select("patient_id", "valid_from", struct(*tracked_cols).alias("state"))
    )
    minute_bucket = floor_div(epoch_micros("valid_from"), 60 * MICROS_PER_SECOND)
    return apply_skew_aware_window(
        states, BucketedWindow(["patient_id"], ["valid_from"], minute_bucket), _versions
    )


def _versions(states: DataFrame, in_time: BucketedWindow) -> DataFrame:
    changes = in_time.with_previous(states, "state", "earlier").where(
        ~col("state").eqNullSafe(col("earlier"))
    )
    return in_time.with_next(
        in_time.with_places(changes), "valid_from", "valid_to"
    ).select(
        "patient_id",
        col("place").cast("int").alias("version_no"),
        "state.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def find_changed_fields(patients: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per existing patient and raw column whose latest value matches none of their initial rows."""
    fields = [name for name in patients.columns if name != "patient_id"]
    latest_updates = get_latest_updates(updates, "patient_id").select(
        "patient_id", "update_id", array(*fields).alias("new")
    )
    initial_records = patients.select(
        patient_key("patient_id"), struct(*fields).alias("old")
    )
    # Force a sort-merge join: Spark sizes an array as one element and would broadcast more than fits in memory.
    joined = prepare_lookup(initial_records, ["patient_id"], "inner")(
        latest_updates.hint("merge")
    )
    old_value = col("old_value")
    new_value = col("new_value")
    return (
        joined.select(
            "patient_id",
            "update_id",
            "new",
            posexplode(array("old.*")).alias("place", "old_value"),
        )
        .groupBy(
            "patient_id", "update_id", "place", get("new", "place").alias("new_value")
        )
        .agg(
            F.min(old_value).alias("old_value"),
            bool_or(old_value.eqNullSafe(get("new", "place"))).alias("known"),
        )
        .where(~col("known"))
        .select(
            "patient_id",
            get(lit(fields), "place").alias("column_name"),
            old_value,
            new_value,
            "update_id",
        )
    )


def patient_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history table and return it."""
    history = build_history(
        *read_tables(spark, data_dir, "patients", "patient_updates")
    )
    return Warehouse(spark, output_dir).overwrite("patient_history", history)


def patient_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each known patient's latest record differs from the first extract."""
    return find_changed_fields(
        *read_tables(spark, data_dir, "patients", "patient_updates")
    )
