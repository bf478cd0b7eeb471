"""Reports that relate medications to the diagnoses they were prescribed for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from caremill.analytics.cohorts import get_cases, get_treatments
from caremill.functions.aggregates import total
from caremill.functions.names import patient_key
from caremill.functions.numbers import percent
from caremill.operators.frames import union_by_name
from caremill.operators.joins import lookup_join
from caremill.sources.tables import read_tables
from caremill.storage import materialize

# Status, on the dispensing date, of the patient's diagnoses that match the medication's reason code.
DIAGNOSIS_STATUSES = ("active", "resolved", "diagnosed_later", "never_diagnosed")


def audit_medication_reasons(
    conditions: DataFrame, medications: DataFrame
) -> DataFrame:
    """Count dispensings per reason code by the patient's diagnosis status on the dispensing date.

    A diagnosis is active from its start date through its stop date, or indefinitely if it has no stop.
    Diagnoses and dispensings are unioned and aggregated to one row per day instead of joined, so window
    partitions are bounded by the number of calendar days, even for patients with many records.
    """
    diagnoses = conditions.dropna(subset=["patient", "code", "start"]).select(
        patient_key(),
        col("code").cast("string").alias("reason"),
        col("start").cast("date").alias("day"),
        coalesce(col("stop").cast("date"), lit(date.max)).alias("until"),
    )
    dispensings = get_treatments(medications).select(
        "patient_id", "reason", col("treatment_start").cast("date").alias("day")
    )
    daily_events = (
        union_by_name([diagnoses, dispensings])
        .groupBy("patient_id", "reason", "day")
        .agg(F.max("until").alias("until"), count_if(isnull("until")).alias("given"))
    )
    case_window = Window.partitionBy("patient_id", "reason")
    active_until = F.max("until").over(case_window.orderBy("day"))
    diagnosis_status = (
        when(active_until >= col("day"), "active")
        .when(active_until.isNotNull(), "resolved")
        .when(F.max("until").over(case_window).isNotNull(), "diagnosed_later")
        .otherwise("never_diagnosed")
    )
    status_counts = [
        total("given", col("standing") == status).alias(f"{status}_rows")
        for status in DIAGNOSIS_STATUSES
    ]
    classified = daily_events.withColumn("standing", diagnosis_status).where(
        col("given") > 0
    )
    return classified.groupBy("reason").agg(
        total("given").alias("row_count"), *status_counts
    )


def count_pathways(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Count cases per condition and pathway, with each pathway's percentage of treated cases.

    A ``pathway`` lists the medication codes dispensed for a case on or after onset, ordered by first
    start and then by code. Each code appears once, so the number of distinct codes bounds the array size.
    """
    treatments = get_treatments(medications).dropna(subset="medication_code")
    ordered_codes = sort_array(collect_list(struct("first_start", "medication_code")))[
        "medication_code"
    ]
    pathways = materialize(
        lookup_join(
            treatments, get_cases(conditions), ["patient_id", "reason"], "inner"
        )
        .where(col("treatment_start").cast("date") >= col("onset"))
        .groupBy("patient_id", "reason", "code", "medication_code")
        .agg(F.min("treatment_start").alias("first_start"))
        .groupBy("patient_id", "reason", "code")
        .agg(ordered_codes.alias("pathway"))
        .groupBy("code", "pathway")
        .agg(count("*").alias("case_count"))
    )
    treated_totals = pathways.groupBy("code").agg(F.sum("case_count").alias("treated"))
    with_totals = lookup_join(pathways, treated_totals, ["code"], "inner")
    return with_totals.select(
        "code",
        "pathway",
        "case_count",
        percent("case_count", "treated").alias("percentage"),
    )


def medication_reason_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispensings by whether their reason code matches the patient's diagnoses."""
    return audit_medication_reasons(
        *read_tables(spark, data_dir, "conditions", "medications")
    )


def treatment_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the medication sequences used to treat each condition."""
    return count_pathways(*read_tables(spark, data_dir, "conditions", "medications"))
