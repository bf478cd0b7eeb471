"""Data quality audits that list inconsistent or invalid records."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    lower,
    size,
    when,
)

from caremill.functions.aggregates import sorted_set, total
from caremill.functions.names import patient_key
from caremill.functions.numbers import finite_or_null
from caremill.functions.packed import pairs, pieces
from caremill.functions.times import parse_time
from caremill.operators.frames import inline_records, union_by_name
from caremill.operators.joins import lookup_join
from caremill.operators.ordered import quantile, compute_value_distribution
from caremill.plans.symptoms import SYMPTOM_COLUMNS
from caremill.plans.timeline import build_care_events
from caremill.sources.tables import Sources, read_sources, read_table, read_tables
from caremill.storage import materialize


def find_shared_ssns(patients: DataFrame) -> DataFrame:
    """Return the patient ids that share a social security number with another id."""
    ssn_column = "social_security_number"
    patient_ssns = patients.select(
        col("ssn").alias(ssn_column), patient_key("patient_id")
    ).dropna()
    patient_counts = patient_ssns.groupBy(ssn_column).agg(
        count_distinct("patient_id").alias("patient_count")
    )
    shared_ssns = materialize(patient_counts.where(col("patient_count") > 1))
    return lookup_join(patient_ssns, shared_ssns, [ssn_column], "inner").distinct()


def find_demographic_conflicts(
    patients: DataFrame, patient_gender: DataFrame, symptoms: DataFrame
) -> DataFrame:
    """Return each patient and attribute with multiple distinct values across the registry and symptom reports."""

    def unpivot_attributes(
        df: DataFrame, id_column: str, attributes: list[str], is_reported: bool
    ) -> DataFrame:
        values = inline_records(
            {"attribute": name, "value": col(name)} for name in attributes
        )
        return df.select(
            patient_key(id_column), lit(is_reported).alias("reported"), values
        )

    demographics = union_by_name(
        [
            unpivot_attributes(patient_gender, "id", ["gender"], is_reported=False),
            unpivot_attributes(
                patients, "patient_id", ["race", "ethnicity"], is_reported=False
            ),
            unpivot_attributes(
                symptoms, "patient", ["gender", "race", "ethnicity"], is_reported=True
            ),
        ]
    )
    value = col("value")
    is_reported = col("reported")
    return (
        demographics.dropna()
        .groupBy("patient_id", "attribute")
        .agg(
            sorted_set(when(~is_reported, value)).alias("registry_values"),
            sorted_set(when(is_reported, value)).alias("reported_values"),
        )
        .where(size(array_union("registry_values", "reported_values")) > 1)
    )


def find_date_violations(sources: Sources) -> DataFrame:
    """Return one row for each date rule that a condition, medication or encounter violates.

    A patient's lifespan runs from their earliest parseable birth date to their latest death date, and is
    compared by calendar day. A missing date or an unknown patient violates no rule except ``no_start``.
    """
    lifespans = sources.patients.groupBy(patient_key("patient_id")).agg(
        F.min(parse_time("birthdate").cast("date")).alias("birth"),
        F.max(parse_time("deathdate").cast("date")).alias("death"),
    )
    start = col("start_time")
    rules = {
        "no_start": start.isNull(),
        "stop_before_start": col("stop_time") < start,
        "before_birth": start.cast("date") < col("birth"),
        "after_death": start.cast("date") > col("death"),
    }
    violated_rule = explode(
        array(*[when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    return (
        lookup_join(build_care_events(sources), lifespans, ["patient_id"])
        .select(
            "source",
            violated_rule.alias("rule"),
            "patient_id",
            "encounter_id",
            "start_time",
            "stop_time",
        )
        .dropna(subset="rule")
    )


def audit_symptom_strings(symptoms: DataFrame) -> DataFrame:
    """Count the values discarded by symptom parsing and the ``num_symptoms`` mismatches per pathology."""
    names = col("names")
    pair_count = coalesce(array_size(names), lit(0))
    unknown_names = F.filter(names, lambda name: ~name.isin(*SYMPTOM_COLUMNS))
    reports = symptoms.withColumns(
        {"pieces": array_size(pieces("symptoms")), "names": pairs("symptoms")["name"]}
    )
    return reports.groupBy("pathology").agg(
        count("*").alias("row_count"),
        count_if(isnull("symptoms")).alias("null_rows"),
        total("pieces").alias("piece_count"),
        total(col("pieces") - pair_count).alias("ignored_pieces"),
        total(array_size(unknown_names)).alias("other_name_pairs"),
        count_if(array_size(array_distinct(names)) < pair_count).alias(
            "repeated_name_rows"
        ),
        count_if(~col("num_symptoms").eqNullSafe(pair_count.cast("string"))).alias(
            "count_mismatch_rows"
        ),
    )


def find_claim_outliers(encounters: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Return claims that are negative or exceed ``Q3 + iqr_multiplier * IQR`` for their encounter type."""
    amount = col("allowed_amount")
    claims = materialize(
        encounters.select(
            lower("id").alias("encounter_id"),
            lower("encounterclass").alias("encounter_type"),
            finite_or_null("total_claim_cost").alias("allowed_amount"),
        )
        .dropna(subset=["encounter_id", "allowed_amount"])
        .distinct()
    )
    q1 = quantile("allowed_amount", Fraction(1, 4))
    q3 = quantile("allowed_amount", Fraction(3, 4))
    thresholds = materialize(
        compute_value_distribution(claims, ["encounter_type"], "allowed_amount")
        .groupBy("encounter_type")
        .agg((q3 + iqr_multiplier * (q3 - q1)).alias("upper_limit"))
    )
    reason = when(amount < 0, "negative").when(amount > col("upper_limit"), "high")
    return (
        lookup_join(claims, thresholds, ["encounter_type"], "inner", nulls_equal=True)
        .select(
            "encounter_id",
            "encounter_type",
            amount,
            "upper_limit",
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def shared_ssn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patients who share a social security number."""
    return find_shared_ssns(read_table(spark, data_dir, "patients"))


def demographic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose gender, race or ethnicity differs across records."""
    return find_demographic_conflicts(
        *read_tables(spark, data_dir, "patients", "patient_gender", "symptoms")
    )


def event_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events whose dates are missing, reversed or outside the patient's lifespan."""
    return find_date_violations(read_sources(spark, data_dir))


def symptom_string_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost when parsing symptom strings."""
    return audit_symptom_strings(read_table(spark, data_dir, "symptoms"))


def encounter_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag claims that are negative or are high-cost outliers for their encounter type."""
    return find_claim_outliers(read_table(spark, data_dir, "encounters"))
