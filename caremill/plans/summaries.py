"""Summary tables that combine the sources without the join fan-out of the wide table.

Each source is aggregated to one row per key before it is joined. The arrays hold distinct codes, so
their size is bounded by code cardinality regardless of how many rows a patient has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, count_distinct, lit, lower

from caremill.functions.aggregates import sorted_set
from caremill.functions.names import patient_key
from caremill.operators.joins import lookup_join
from caremill.plans.symptoms import compute_patient_peak_scores
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import Sources, read_sources


def get_registered_patient_ids(patients: DataFrame) -> DataFrame:
    """Return the distinct lowercased patient ids in the registry."""
    return patients.select(patient_key("patient_id")).dropna().distinct()


def summarize_patients(sources: Sources) -> DataFrame:
    """Return one row per registered patient with their codes, encounter statistics and peak symptom scores."""
    encounter_stats = sources.encounters.groupBy(patient_key()).agg(
        count_distinct(lower("id")).alias("encounter_count"),
        F.min("start").alias("first_encounter"),
        F.max("start").alias("last_encounter"),
    )
    return (
        _with_code_lists(
            get_registered_patient_ids(sources.patients),
            sources,
            {"patient_id": "patient"},
        )
        .join(encounter_stats, "patient_id", "left")
        .join(compute_patient_peak_scores(sources.symptoms), "patient_id", "left")
        .fillna({"encounter_count": 0})
    )


def summarize_encounters(sources: Sources) -> DataFrame:
    """Return one row per encounter and patient, with the codes that match on both ids."""
    encounters = sources.encounters.dropna(subset="id").select(
        lower("id").alias("encounter_id"), patient_key(), "start"
    )
    registry = get_registered_patient_ids(sources.patients).withColumn(
        "registered", lit(True)
    )
    summary = (
        lookup_join(encounters, registry, ["patient_id"])
        .groupBy("encounter_id", "patient_id")
        .agg(
            F.min("start").alias("encounter_start_date"),
            (count("registered") > 0).alias("patient_known"),
        )
    )
    return _with_code_lists(
        summary, sources, {"encounter_id": "encounter", "patient_id": "patient"}
    )


def _with_code_lists(
    df: DataFrame, sources: Sources, join_keys: dict[str, str]
) -> DataFrame:
    """Add arrays of condition and medication codes. ``join_keys`` maps each join key to its source column."""
    key_columns = [
        lower(source_column).alias(key) for key, source_column in join_keys.items()
    ]
    for name, events in {
        "condition_codes": sources.conditions,
        "medication_codes": sources.medications,
    }.items():
        codes = events.groupBy(*key_columns).agg(sorted_set("code").alias(name))
        df = df.join(codes, list(join_keys), "left").withColumn(
            name, coalesce(name, array())
        )
    return df


def patient_summary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the patient-level summary table."""
    summary = summarize_patients(read_sources(spark, data_dir))
    return Warehouse(spark, output_dir).overwrite("patient_summary", summary)


def encounter_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the encounter-level summary table."""
    summary = summarize_encounters(read_sources(spark, data_dir))
    return Warehouse(spark, output_dir).overwrite("encounter_wide_table", summary)
