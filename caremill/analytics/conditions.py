"""Condition prevalence, co-occurrence and frequent itemsets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    posexplode,
    size,
    sort_array,
)

from caremill.analytics.patients import STRATUM_KEYS, population
from caremill.functions.aggregates import sorted_set
from caremill.functions.names import patient_key
from caremill.functions.numbers import percent
from caremill.operators.joins import join_on
from caremill.plans.standardize import standardize_patients
from caremill.sources.tables import read_table
from caremill.storage import materialize


def compute_prevalence(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute the count and percentage of standardized patients ever diagnosed with each code, by race and sex."""
    patient_strata = materialize(population(patients))
    diagnoses = (
        conditions.dropna(subset=["patient", "code"])
        .groupBy(patient_key(), "code")
        .agg(bool_or(isnull("stop")).alias("unresolved"))
    )
    # Each patient has one row per code on the left and one per stratum on the right, so there are no hot keys.
    counts = (
        diagnoses.join(patient_strata, "patient_id")
        .groupBy("code", *STRATUM_KEYS)
        .agg(
            count("*").alias("patient_count"),
            count_if("unresolved").alias("unresolved_count"),
        )
    )
    stratum_sizes = patient_strata.groupBy(*STRATUM_KEYS).agg(
        count("*").alias("population")
    )
    counts_with_population = join_on(
        counts, stratum_sizes, STRATUM_KEYS, "inner", nulls_equal=True
    )
    return counts_with_population.withColumn(
        "percentage", percent("patient_count", "population")
    )


def collect_patient_codes(conditions: DataFrame) -> DataFrame:
    """Collect each patient's distinct ``codes`` into an ascending array, bounded by the vocabulary size."""
    diagnoses = conditions.dropna(subset=["patient", "code"])
    return (
        diagnoses.groupBy(patient_key())
        .agg(sorted_set("code").alias("codes"))
        .select("codes")
    )


def compute_co_occurrence(conditions: DataFrame, min_patients: int = 2) -> DataFrame:
    """Return the code pairs that co-occur in at least ``min_patients`` patients, with their lift.

    To avoid a self-join on diagnoses, identical code sets are aggregated and weighted by patient count.
    They are aggregated again by each code and the array suffix after it, before suffixes are exploded into pairs.
    """
    patient_count = F.sum("patients").alias("patients")
    code_sets = materialize(
        collect_patient_codes(conditions)
        .groupBy("codes")
        .agg(count("*").alias("patients"))
    )
    exploded_codes = code_sets.select("*", posexplode("codes").alias("index", "code_a"))
    pair_counts = (
        exploded_codes.groupBy(
            "code_a", F.slice("codes", col("index") + 2, size("codes")).alias("tail")
        )
        .agg(patient_count)
        .select("code_a", explode("tail").alias("code_b"), "patients")
        .groupBy("code_a", "code_b")
        .agg(F.sum("patients").alias("both_count"))
        .where(col("both_count") >= min_patients)
    )
    code_counts = exploded_codes.groupBy("code_a").agg(patient_count)
    lift = (
        col("both_count")
        / col("a_count")
        * (code_sets.agg(patient_count).scalar() / col("b_count"))
    )
    return (
        pair_counts.join(code_counts.toDF("code_a", "a_count"), "code_a")
        .join(code_counts.toDF("code_b", "b_count"), "code_b")
        .select(
            "code_a", "code_b", "both_count", "a_count", "b_count", lift.alias("lift")
        )
    )


def find_frequent_itemsets(
    conditions: DataFrame, support_denominator: int = 2000, min_patients: int = 3
) -> DataFrame:
    """Find all code sets with support of at least ``1 / support_denominator`` and ``min_patients`` or more patients."""
    code_sets = materialize(collect_patient_codes(conditions))
    patient_count = code_sets.count()
    min_count = max(min_patients, math.ceil(patient_count / support_denominator))
    # Subtract 0.5 so that FP-growth's internal rounding cannot raise the threshold.
    min_support = min((min_count - 0.5) / max(patient_count, 1), 1.0)
    itemsets = (
        FPGrowth(itemsCol="codes", minSupport=min_support).fit(code_sets).freqItemsets
    )
    return itemsets.where(col("freq") >= min_count).select(
        concat_ws(",", sort_array("items").cast("array<string>")).alias("codes"),
        size("items").alias("set_size"),
        col("freq").alias("patient_count"),
        (col("freq") / patient_count).alias("support"),
    )


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prevalence of each condition by race and sex."""
    return compute_prevalence(
        standardize_patients(spark, data_dir), read_table(spark, data_dir, "conditions")
    )


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of conditions that occur in the same patients."""
    return compute_co_occurrence(read_table(spark, data_dir, "conditions"))


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of conditions that frequently co-occur in patients."""
    return find_frequent_itemsets(read_table(spark, data_dir, "conditions"))
