"""Encounter audits for rebilling, restatements, overlapping stays and misattributed events.

These issues pass single-column checks but distort costs, bed counts or the
tables that link events to encounters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_from_unix_date, lit, lower

from caremill.analytics.encounters import get_census_date_ranges
from caremill.functions.aggregates import total
from caremill.functions.names import patient_key
from caremill.functions.numbers import finite_or_null
from caremill.functions.times import first_of_month
from caremill.operators.frames import union_by_name, union_with_source
from caremill.operators.intervals import merge_day_intervals, compute_overlap_depth
from caremill.operators.joins import lookup_join
from caremill.plans.incremental import VERSION_COLUMNS, get_latest_updates
from caremill.sources.tables import read_table, read_tables
from caremill.storage import materialize


def find_rebilled_encounters(encounters: DataFrame) -> DataFrame:
    """Return encounter ids with multiple distinct claim amounts. ``surplus`` is their sum minus the largest."""
    claims = encounters.select(
        lower("id").alias("encounter_id"),
        finite_or_null("total_claim_cost").alias("amount"),
    )
    return (
        claims.dropna()
        .distinct()
        .groupBy("encounter_id")
        .agg(
            count("*").alias("claim_count"),
            F.min("amount").alias("least_amount"),
            F.max("amount").alias("greatest_amount"),
            (F.sum("amount") - F.max("amount")).alias("surplus"),
        )
        .where(col("claim_count") > 1)
    )


def compute_restatements(encounters: DataFrame, updates: DataFrame) -> DataFrame:
    """Total the rows and claim amounts removed and added by upserting ``updates``, per facility and start month.

    The latest update for an id replaces all its rows and may move it to another facility or month.
    Amounts are exact to the cent; null and non-finite amounts count as zero.
    """
    billing_columns = ["id", "organization", "start", "total_claim_cost"]
    upserts = materialize(
        get_latest_updates(
            updates.select(*VERSION_COLUMNS, *billing_columns), "id"
        ).select(*billing_columns)
    )
    existing = encounters.select(*billing_columns).withColumn("id", lower("id"))
    changes = {
        "withdrawn": lookup_join(existing, upserts.select("id"), ["id"], "left_semi"),
        "entered": upserts,
    }
    amount = finite_or_null("total_claim_cost").try_cast("decimal(18,2)")
    return (
        union_with_source(changes, "move")
        .groupBy(
            col("organization").alias("facility_id"),
            first_of_month("start").alias("month"),
        )
        .agg(
            *[
                count_if(col("move") == change_type).alias(f"rows_{change_type}")
                for change_type in changes
            ],
            *[
                total(amount, col("move") == change_type).alias(f"amount_{change_type}")
                for change_type in changes
            ],
        )
        .withColumn("net_change", col("amount_entered") - col("amount_withdrawn"))
    )


def find_double_booked_stays(encounters: DataFrame) -> DataFrame:
    """Return contiguous date ranges in which a patient is in the midnight inpatient census of multiple facilities."""
    facility_stays = merge_day_intervals(
        get_census_date_ranges(encounters), ["patient_id", "facility_id"]
    )
    overlaps = compute_overlap_depth(facility_stays, ["patient_id"]).where(
        col("depth") > 1
    )
    return merge_day_intervals(overlaps, ["patient_id"]).select(
        "patient_id",
        date_from_unix_date("first_day").alias("first_day"),
        date_from_unix_date("last_day").alias("last_day"),
        col("covered_days").alias("night_count"),
    )


def find_misattributed_events(
    encounters: DataFrame, conditions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Return patients whose conditions or medications reference an encounter belonging only to other patients.

    ``encounter_patient_id`` is the lowest patient id on that encounter. References to unknown encounters
    are excluded; the referential integrity profile counts them.
    """

    def select_keys(df: DataFrame, encounter_column: str, source: str) -> DataFrame:
        ids = df.select(
            lower(encounter_column).alias("encounter_id"), patient_key()
        ).dropna()
        return ids.withColumn("source", lit(source))

    encounter_keys = select_keys(encounters, "id", "visit")
    event_keys = [
        select_keys(conditions, "encounter", "condition"),
        select_keys(medications, "encounter", "medication"),
    ]
    sources = ("visit", "condition", "medication")
    counts = [
        count_if(col("source") == source).alias(f"{source}_rows") for source in sources
    ]
    pair_counts = (
        union_by_name([encounter_keys, *event_keys])
        .groupBy("encounter_id", "patient_id")
        .agg(*counts)
    )
    unmatched = materialize(
        pair_counts.where(col("visit_rows") == 0).drop("visit_rows")
    )
    encounter_patients = encounter_keys.groupBy("encounter_id").agg(
        F.min("patient_id").alias("encounter_patient_id")
    )
    return lookup_join(unmatched, encounter_patients, ["encounter_id"], "inner")


def rebilled_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encounters that were rebilled at a different amount."""
    return find_rebilled_encounters(read_table(spark, data_dir, "encounters"))


def encounter_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving and corrected encounters change previously reported monthly totals."""
    return compute_restatements(
        *read_tables(spark, data_dir, "encounters", "encounter_updates")
    )


def double_booked_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nights on which a patient is recorded in several facilities at once."""
    return find_double_booked_stays(read_table(spark, data_dir, "encounters"))


def misattributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions and medications that are recorded under another patient's encounter."""
    return find_misattributed_events(
        *read_tables(spark, data_dir, "encounters", "conditions", "medications")
    )
