"""Patient counts, deduplication, demographic distribution and stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    shiftright,
    xxhash64,
)

from caremill.functions.aggregates import nulls_last
from caremill.functions.numbers import ceil_div, percent
from caremill.operators.duplicates import (
    count_rows_by_key,
    summarize_duplicates,
    deduplicate_by_min,
)
from caremill.operators.frames import row_count
from caremill.operators.ordered import BucketedWindow
from caremill.plans.standardize import standardize_patients

# Standardized patient rows that match on these columns (null-safe) count as one person.
PERSON_KEYS = ["first_name", "last_name", "marital_status", "sex"]
STRATUM_KEYS = ["race", "sex"]

# Number of leading bits of the 64-bit hash used to split each stratum into evenly sized buckets.
_SAMPLE_BUCKET_BITS = 14


def count_persons(patients: DataFrame) -> DataFrame:
    """Return one row with counts of total rows, distinct persons, duplicate rows and duplicate groups."""
    return summarize_duplicates(patients, PERSON_KEYS).withColumnRenamed(
        "distinct_rows", "distinct_patients"
    )


def find_duplicate_persons(patients: DataFrame) -> DataFrame:
    """Return persons with multiple records, with their distinct ID count and lowest patient ID."""
    return (
        count_rows_by_key(patients, [*PERSON_KEYS, "patient_id"])
        .groupBy(*PERSON_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            count("patient_id").alias("id_count"),
            F.min("patient_id").alias("first_patient_id"),
        )
        .where(col("row_count") > 1)
    )


def deduplicate_persons(patients: DataFrame) -> DataFrame:
    """Keep the full record with the lowest patient ID for each person."""
    return deduplicate_by_min(patients, PERSON_KEYS, nulls_last("patient_id"))


def compute_race_sex_distribution(patients: DataFrame) -> DataFrame:
    """Count records per race and sex, with a percentage of distinct persons and a chart label.

    Only the denominator is deduplicated, so the percentages sum to more than 100 if duplicates exist.
    """
    person_count = row_count(patients.select(*PERSON_KEYS).distinct())
    label = concat_ws(" - ", *[coalesce(name, lit("None")) for name in STRATUM_KEYS])
    counts = patients.groupBy(*STRATUM_KEYS).agg(count("*").alias("patient_count"))
    return counts.select(
        "*",
        percent("patient_count", person_count).alias("percentage"),
        label.alias("label"),
    )


def population(patients: DataFrame) -> DataFrame:
    """Return the distinct combinations of non-null patient ID, race and sex."""
    return (
        patients.select("patient_id", *STRATUM_KEYS)
        .dropna(subset="patient_id")
        .distinct()
    )


def sample_strata(patients: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Sample exactly one in ``one_in`` patients per race and sex, rounded up, with sampling weights.

    The patients with the lowest hashes are selected, so the sample is deterministic for a given seed.
    """
    hashed = population(patients).withColumn(
        "draw", xxhash64(lit(seed), "patient_id", *STRATUM_KEYS)
    )
    hash_window = BucketedWindow(
        STRATUM_KEYS,
        ["draw", "patient_id"],
        shiftright("draw", 64 - _SAMPLE_BUCKET_BITS),
    )
    stratum_size = col("group_size")
    sample_size = ceil_div(stratum_size, one_in)
    return (
        hash_window.with_places(hashed)
        .where(col("place") <= sample_size)
        .select(
            "patient_id",
            *STRATUM_KEYS,
            stratum_size.alias("stratum_size"),
            (stratum_size / sample_size).alias("weight"),
        )
    )


def distinct_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients."""
    return count_persons(standardize_patients(spark, data_dir))


def duplicate_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of records with the same first name, last name, marital status and sex."""
    return find_duplicate_persons(standardize_patients(spark, data_dir))


def deduplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated patients table with one row per person."""
    return deduplicate_persons(standardize_patients(spark, data_dir))


def race_sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of patients by race and sex."""
    return compute_race_sex_distribution(standardize_patients(spark, data_dir))


def stratified_patient_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% sample for manual review, stratified by race and sex."""
    return sample_strata(standardize_patients(spark, data_dir))
