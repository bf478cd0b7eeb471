"""Patient deduplication analysis: how well candidate keys distinguish patients, and which ids would be removed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if

from caremill.analytics.patients import PERSON_KEYS
from caremill.functions.names import patient_key
from caremill.functions.times import parse_date
from caremill.operators.frames import inline_records, union_with_source
from caremill.operators.joins import lookup_join
from caremill.plans.standardize import standard_patients, standardize_patients
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import read_sources
from caremill.storage import materialize

# Candidate deduplication keys for standardized patient rows. The reports use the first.
CANDIDATE_KEYS = (
    PERSON_KEYS,
    ["first_name", "last_name", "sex", "zip_code"],
    ["first_name", "last_name", "birth_date"],
    ["social_security_number"],
    ["patient_id"],
)


def compare_candidate_keys(
    patients: DataFrame, candidates: Sequence[Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Count distinct patients and duplicates for each candidate key in a single pass, treating nulls as equal.

    A group with two different valid birth dates is most likely a false match, so a high
    ``mixed_birth_groups`` count means the key is not selective enough for a registry of this size.
    """
    exploded_keys = inline_records(
        {"person_key": ", ".join(cols), "person": array(*cols)} for cols in candidates
    )
    group_size = col("copies")
    return (
        patients.withColumn("birth", parse_date("birth_date"))
        .select("birth", exploded_keys)
        .groupBy("person_key", "person")
        .agg(
            count("*").alias("copies"),
            (F.min("birth") != F.max("birth")).alias("is_mixed"),
        )
        .groupBy("person_key")
        .agg(
            count("*").alias("distinct_patients"),
            F.sum(group_size - 1).alias("duplicate_rows"),
            count_if(group_size > 1).alias("duplicate_groups"),
            count_if("is_mixed").alias("mixed_birth_groups"),
            F.max(group_size).alias("largest_group"),
        )
    )


def find_retired_ids(
    patients: DataFrame, keys: Sequence[str] = PERSON_KEYS
) -> DataFrame:
    """Return the ids removed by deduplicating to the lowest id per key, each with its lowest ``surviving_id``."""
    patient_keys = materialize(
        patients.select(*keys, "patient_id").dropna(subset="patient_id")
    )
    surviving_ids = patient_keys.groupBy(*keys).agg(
        F.min("patient_id").alias("survivor")
    )
    return (
        lookup_join(patient_keys, surviving_ids, keys, "inner", nulls_equal=True)
        .groupBy("patient_id")
        .agg(
            F.min("survivor").alias("surviving_id"),
            bool_or(col("survivor") == col("patient_id")).alias("kept"),
        )
        .where(~col("kept"))
        .drop("kept")
    )


def with_event_counts(
    patient_ids: DataFrame, event_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a per-patient row count column for each raw table in ``event_tables``. Expects distinct patient ids."""
    counts = (
        union_with_source(
            {name: df.select(patient_key()) for name, df in event_tables.items()},
            "kind",
        )
        .groupBy("patient_id")
        .agg(*[count_if(col("kind") == name).alias(name) for name in event_tables])
    )
    return patient_ids.join(counts, "patient_id", "left").fillna(0, list(event_tables))


def duplicate_key_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct patient counts across candidate deduplication keys."""
    return compare_candidate_keys(standardize_patients(spark, data_dir))


def retired_patient_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mapping from retired to surviving ids, with counts of the event rows that would be orphaned."""
    sources = read_sources(spark, data_dir)
    event_tables = {
        "condition_rows": sources.conditions,
        "medication_rows": sources.medications,
        "encounter_rows": sources.encounters,
        "symptom_rows": sources.symptoms,
    }
    retired_ids = find_retired_ids(
        standard_patients(sources.patients, sources.patient_gender)
    )
    return Warehouse(spark, output_dir).overwrite(
        "retired_patient_ids", with_event_counts(retired_ids, event_tables)
    )
