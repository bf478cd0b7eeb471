"""Explode delimited symptom strings into rows and pivot them into profiles with one column per symptom.

Scores are compared numerically, not lexicographically. Tokens with no valid name-value pair are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from caremill.functions.names import named, normalize_name
from caremill.functions.packed import extract_pair_name, extract_pair_value, pieces
from caremill.operators.frames import vocabulary
from caremill.plans.standardize import standardize_symptom_reports
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import read_table

# Symptom name in the source reports -> output column.
SYMPTOM_COLUMNS = {
    "Rash": "rash",
    "Joint Pain": "joint_pain",
    "Fatigue": "fatigue",
    "Fever": "fever",
}
SCORE_COLUMNS = list(SYMPTOM_COLUMNS.values())
# Scores at or above this threshold are severe.
SEVERE_SCORE = 30
# Grouping keys that define the grain of a profile.
PROFILE_KEYS = [
    "patient_id",
    "gender",
    "race",
    "ethnicity",
    "observations_age_start",
    "observations_age_end",
]


def explode_symptoms(symptoms: DataFrame) -> DataFrame:
    """Return one row per standardized report and token, with ``piece_no``, ``symptom_name`` and ``symptom_value``.

    The value is null for a malformed token. Reports without a symptom string produce no rows.
    """
    return (
        standardize_symptom_reports(symptoms)
        .select("*", posexplode(pieces("symptoms")).alias("piece_no", "piece"))
        .withColumns(
            {
                "piece_no": col("piece_no") + 1,
                "symptom_name": extract_pair_name("piece"),
                "symptom_value": extract_pair_value("piece"),
            }
        )
        .drop("symptoms", "piece")
    )


def symptom_score(symptom: str) -> Column:
    """Return the score for exploded rows that match ``symptom``, and null otherwise."""
    return when(col("symptom_name") == symptom, col("symptom_value"))


def peak_score_aggs() -> list[Column]:
    """Return aggregates over exploded rows for each symptom's maximum score, null if never reported."""
    return [
        F.max(symptom_score(symptom)).alias(column)
        for symptom, column in SYMPTOM_COLUMNS.items()
    ]


def all_scores_at_least(threshold: int) -> Column:
    """Return a predicate that is true when all four peak scores are at least ``threshold``."""
    return least(
        *[coalesce(col(score) >= threshold, lit(False)) for score in SCORE_COLUMNS]
    )


def compute_patient_peak_scores(symptoms: DataFrame) -> DataFrame:
    """Return the maximum score per symptom for each non-null patient id, across all reports."""
    return (
        explode_symptoms(symptoms)
        .dropna(subset="patient_id")
        .groupBy("patient_id")
        .agg(*peak_score_aggs())
    )


def build_symptom_profile(symptoms: DataFrame) -> DataFrame:
    """Return the four peak scores by patient, demographics and age range, across pathologies."""
    return explode_symptoms(symptoms).groupBy(*PROFILE_KEYS).agg(*peak_score_aggs())


def build_profile_by_pathology(symptoms: DataFrame) -> DataFrame:
    """Build the symptoms table: like ``build_symptom_profile``, but pivoted to ``<pathology>_<symptom>`` columns.

    Pathologies come from the data, and spellings that normalize to the same name share columns.
    """
    reports = (
        standardize_symptom_reports(symptoms)
        .dropna(subset="symptoms")
        .withColumn("stem", _column_prefix("result"))
    )
    pivot_aggs = [
        F.max(when(col("stem") == prefix, symptom_score(symptom))).alias(
            f"{prefix}_{column}"
        )
        for prefix in vocabulary(reports, col("stem"))
        for symptom, column in SYMPTOM_COLUMNS.items()
    ]
    return (
        explode_symptoms(reports).groupBy(*PROFILE_KEYS).agg(*pivot_aggs)
        if pivot_aggs
        else reports.select(*PROFILE_KEYS)
    )


def aggregate_across_pathologies(df: DataFrame) -> DataFrame:
    """Derive the ``build_symptom_profile`` result from a pivoted symptoms table, without another explode or shuffle."""
    null_score = lit(None).cast("int")
    columns_by_score = {
        score: [named(name) for name in df.columns if name.endswith(f"_{score}")]
        for score in SCORE_COLUMNS
    }
    return df.select(
        *PROFILE_KEYS,
        *[
            array_max(array(null_score, *columns_by_score[score])).alias(score)
            for score in SCORE_COLUMNS
        ],
    )


def unpivot_symptoms(df: DataFrame) -> DataFrame:
    """Unpivot the symptoms table to its keys, ``column_name`` and ``value``, dropping null values."""
    entries = [
        struct(lit(name).alias("column_name"), named(name).alias("value"))
        for name in df.columns
        if name not in PROFILE_KEYS
    ]
    entries_array = array(*entries).cast(
        "array<struct<column_name: string, value: int>>"
    )
    return df.select(*PROFILE_KEYS, inline(entries_array)).dropna(subset="value")


def column_names(symptoms: DataFrame) -> DataFrame:
    """Map each pathology and symptom to its column name, flagging collisions between spellings."""
    symptom = explode(lit(list(SYMPTOM_COLUMNS))).alias("symptom")
    return (
        symptoms.dropna(subset="symptoms")
        .groupBy("pathology")
        .agg(count("*").alias("row_count"))
        .withColumn("stem", _column_prefix("pathology"))
        .withColumn("collides", count("*").over(Window.partitionBy("stem")) > 1)
        .select("*", symptom)
        .withColumn("column_name", concat_ws("_", "stem", normalize_name("symptom")))
        .select("pathology", "symptom", "column_name", "row_count", "collides")
    )


def _column_prefix(pathology_column: str) -> Column:
    return normalize_name(coalesce(pathology_column, lit("null")))


def symptom_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid name-value pair in the symptom strings."""
    pairs = explode_symptoms(read_table(spark, data_dir, "symptoms")).dropna(
        subset="symptom_value"
    )
    return pairs.select(
        "patient_id", "result", "piece_no", "symptom_name", "symptom_value"
    )


def symptom_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symptom profile that is joined into the wide table."""
    return build_symptom_profile(read_table(spark, data_dir, "symptoms"))


def symptom_profile_by_pathology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Write the symptoms table and return its non-null values in long format, which has a fixed schema."""
    pivoted = build_profile_by_pathology(read_table(spark, data_dir, "symptoms"))
    return unpivot_symptoms(
        Warehouse(spark, output_dir).append("symptoms", pivoted, label)
    )


def pathology_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the column names of the symptoms table without building it."""
    return column_names(read_table(spark, data_dir, "symptoms"))
