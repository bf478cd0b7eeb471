"""Symptom severity reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from caremill.functions.aggregates import total
from caremill.functions.numbers import percent
from caremill.operators.ordered import quantile, compute_value_distribution
from caremill.plans.summaries import get_registered_patient_ids
from caremill.plans.symptoms import (
    SEVERE_SCORE,
    SYMPTOM_COLUMNS,
    all_scores_at_least,
    compute_patient_peak_scores,
    explode_symptoms,
)
from caremill.sources.tables import read_table, read_tables


def compute_share_with_all_symptoms(
    patients: DataFrame, symptoms: DataFrame, threshold: int = SEVERE_SCORE
) -> DataFrame:
    """Compute the share of registered patients whose peak scores reach ``threshold`` in all four categories."""
    qualifying_count = count_if(all_scores_at_least(threshold))
    return (
        get_registered_patient_ids(patients)
        .join(compute_patient_peak_scores(symptoms), "patient_id", "left")
        .agg(
            count("*").alias("patient_count"),
            qualifying_count.alias("qualifying_count"),
            percent(qualifying_count, count("*")).alias("percentage"),
        )
    )


def summarize_severity(symptoms: DataFrame) -> DataFrame:
    """Compute the reading count, mean, exact median, maximum and percent severe per pathology and symptom."""
    readings = (
        explode_symptoms(symptoms.distinct())
        .where(col("symptom_name").isin(*SYMPTOM_COLUMNS) & isnotnull("symptom_value"))
        .withColumnsRenamed(
            {"result": "pathology", "symptom_name": "symptom", "symptom_value": "value"}
        )
    )
    value = col("value")
    reading_count = F.sum("copies")
    return (
        compute_value_distribution(readings, ["pathology", "symptom"], "value")
        .groupBy("pathology", "symptom")
        .agg(
            reading_count.alias("reading_count"),
            (F.sum(value.cast("double") * col("copies")) / reading_count).alias(
                "mean_value"
            ),
            quantile("value", Fraction(1, 2)).alias("median_value"),
            F.max(value).alias("max_value"),
            percent(total("copies", value >= SEVERE_SCORE), reading_count).alias(
                "percent_severe"
            ),
        )
    )


def all_symptoms_threshold_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of patients scoring 30 or more in all four symptom categories."""
    return compute_share_with_all_symptoms(
        *read_tables(spark, data_dir, "patients", "symptoms")
    )


def symptom_severity_by_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the severity of each of the four symptoms by pathology."""
    return summarize_severity(read_table(spark, data_dir, "symptoms"))
