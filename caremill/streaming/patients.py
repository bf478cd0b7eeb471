"""Streaming jobs for patient updates and symptom reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from caremill.functions.names import patient_key
from caremill.operators.joins import lookup_join
from caremill.plans.incremental import VERSION_COLUMNS
from caremill.plans.standardize import standardize_registrations
from caremill.plans.symptoms import (
    SCORE_COLUMNS,
    SEVERE_SCORE,
    SYMPTOM_COLUMNS,
    all_scores_at_least,
    peak_score_aggs,
    symptom_score,
    explode_symptoms,
)
from caremill.sinks.warehouse import Warehouse
from caremill.streaming.runner import (
    BATCH_TIME_COLUMN,
    group_with_batch_time,
    is_new_group,
    start_batch_sink_query,
    upsert_batch,
)

CURRENT_PATIENTS_TABLE = "current_patients"
REJECTED_UPDATES_TABLE = "streamed_patient_updates"
SSN_CLAIMS_TABLE = "ssn_claims"
SSN_CONFLICTS_TABLE = "ssn_conflicts"
SYMPTOM_ALERTS_TABLE = "symptom_alerts"
ALERTED_PATIENTS_TABLE = "alerted_patients"

CURRENT_PATIENT_COLUMNS = (
    "first_name",
    "last_name",
    "marital_status",
    "address",
    "death_date",
)
_SSN_COLUMN = "social_security_number"
_SSN_CLAIM_KEYS = [_SSN_COLUMN, "patient_id"]


def upsert_patients(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each patient, ignoring stale updates that arrive out of order.

    Updates without a patient id are deduplicated and quarantined.
    """
    current_table = warehouse.table(CURRENT_PATIENTS_TABLE)
    quarantine_table = warehouse.quarantine(REJECTED_UPDATES_TABLE)
    is_missing_id = isnull("patient_id")
    # Give each update without a patient id its own grouping key so that the aggregation does not discard it.
    records = standardize_registrations(updates).withColumn(
        "stray", when(is_missing_id, col("update_id"))
    )
    latest_records = (
        group_with_batch_time(records, "patient_id", "stray")
        .agg(
            F.max(struct(*VERSION_COLUMNS, *CURRENT_PATIENT_COLUMNS)).alias("newest"),
            is_new_group().alias("is_new"),
        )
        .where(~is_missing_id | col("is_new"))
        .select("patient_id", "newest.*")
        .select("patient_id", "update_id", "extracted_at", *CURRENT_PATIENT_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        quarantine_table.append(batch_df.where(is_missing_id), label)
        upsert_batch(
            current_table, batch_df.where(~is_missing_id), ["patient_id"], label
        )

    return start_batch_sink_query(
        CURRENT_PATIENTS_TABLE, latest_records, write_batch, warehouse, every
    )


def watch_ssn_conflicts(
    updates: DataFrame,
    patients: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of streamed (SSN, patient id) pairs whose SSN is also used by another patient id.

    The conflicting record may be in the static ``patients`` table or arrive at any time. The static
    table is loaded only on the job's first run, and each batch recounts only the SSNs it contains.
    """
    claims_table = warehouse.table(SSN_CLAIMS_TABLE, sorted_by=_SSN_COLUMN)
    conflicts_table = warehouse.table(SSN_CONFLICTS_TABLE)

    def select_ssn_claims(df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.select(
            col("ssn").alias(_SSN_COLUMN), patient_key("patient_id"), *extra_columns
        ).dropna(subset=_SSN_CLAIM_KEYS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_ssns = claims_table.append(batch_df, label).select(_SSN_COLUMN).distinct()
        earliest_claims = (
            claims_table.read_keys(batch_ssns)
            .groupBy(*_SSN_CLAIM_KEYS)
            .agg(F.min("first_seen").alias("first_seen"))
        )
        duplicate_ssns = (
            earliest_claims.groupBy(_SSN_COLUMN)
            .agg((count("*") - 1).alias("other_count"))
            .where("other_count > 0")
        )
        conflicts = lookup_join(
            earliest_claims.dropna(subset="first_seen"),
            duplicate_ssns,
            [_SSN_COLUMN],
            "inner",
        )
        upsert_batch(
            conflicts_table,
            conflicts.select(*_SSN_CLAIM_KEYS, "other_count", "first_seen"),
            _SSN_CLAIM_KEYS,
            label,
        )

    claims_table.append(select_ssn_claims(patients).distinct(), "registry")
    streamed_claims = (
        select_ssn_claims(updates, "extracted_at")
        .groupBy(*_SSN_CLAIM_KEYS)
        .agg(F.min("extracted_at").alias("first_seen"))
    )
    return start_batch_sink_query(
        SSN_CONFLICTS_TABLE, streamed_claims, write_batch, warehouse, every
    )


def raise_symptom_alerts(
    symptoms: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    threshold: int = SEVERE_SCORE,
) -> StreamingQuery:
    """Emit one alert per patient, in the first batch where every symptom category has reached ``threshold``.

    The alert is a snapshot of the scores at that time. A second table tracks the running peak scores
    of alerted patients.
    """
    alerts_table = warehouse.table(SYMPTOM_ALERTS_TABLE)
    alerted_patients_table = warehouse.table(ALERTED_PATIENTS_TABLE)
    first_breach_times = [
        F.min(when(symptom_score(symptom) >= threshold, col(BATCH_TIME_COLUMN)))
        for symptom in SYMPTOM_COLUMNS
    ]
    peak_scores = (
        group_with_batch_time(
            explode_symptoms(symptoms).dropna(subset="patient_id"), "patient_id"
        )
        .agg(
            *peak_score_aggs(),
            greatest(*first_breach_times).alias("raised_at"),
            F.max(BATCH_TIME_COLUMN).alias("last_report_at"),
        )
        .where(all_scores_at_least(threshold))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        alerts_table.append(
            batch_df.where(col("raised_at") == col("last_report_at")).drop(
                "last_report_at"
            ),
            label,
        )
        upsert_batch(
            alerted_patients_table,
            batch_df.select("patient_id", *SCORE_COLUMNS),
            ["patient_id"],
            label,
        )

    return start_batch_sink_query(
        SYMPTOM_ALERTS_TABLE, peak_scores, write_batch, warehouse, every
    )
