"""The jobs that can be started by name from the command line."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caremill.analytics import (
    cohorts,
    conditions,
    duplicates,
    encounters,
    estimates,
    identity,
    indications,
    medications,
    patients,
    symptoms,
)
from caremill.models import cost, demand, linkage, matching, pathology, readmission
from caremill.plans import (
    daily,
    history,
    incremental,
    release,
    standardize,
    star,
    summaries,
    timeline,
    wide,
)
from caremill.plans import symptoms as symptom_tables
from caremill.quality import audits, drift, profiling, stored_suites
from caremill.quality import encounters as encounter_audits
from caremill.quality import patients as patient_checks
from caremill.sources import deliveries
from caremill.streaming import encounters as encounter_streams
from caremill.streaming import medications as medication_streams
from caremill.streaming import patients as patient_streams

# Each takes a session and a folder of raw tables; those that store something also take a warehouse.
BATCH_JOBS: dict[str, list[Callable[..., DataFrame]]] = {
    "Deliveries": [
        deliveries.read_condition_workbooks,
        deliveries.read_medication_files,
    ],
    "Tables": [
        standardize.standardize_patients,
        standardize.standardize_conditions,
        standardize.standardize_medications,
        standardize.standardize_encounters,
        symptom_tables.symptom_pairs,
        symptom_tables.symptom_profile,
        symptom_tables.symptom_profile_by_pathology,
        symptom_tables.pathology_column_names,
        wide.wide_table,
        wide.wide_table_fanout,
        summaries.patient_summary_table,
        summaries.encounter_wide_table,
        timeline.patient_timeline,
        daily.daily_etl_named_suites,
        daily.load_presentation_database,
        release.pseudonymized_release,
    ],
    "Later deliveries": [
        incremental.patients_upsert,
        incremental.encounters_upsert,
        incremental.medications_incremental_append,
        incremental.wide_table_refresh,
        history.patient_history,
        history.patient_field_changes,
        star.encounter_star_schema,
    ],
    "Checks": [
        patient_checks.patients_quality_checkpoint,
        patient_checks.patients_unexpected_rows,
        patient_checks.patients_quality_report,
        patient_checks.patients_gated_load,
        patient_checks.validation_history,
        stored_suites.run_stored_suites,
        stored_suites.suggested_checks,
    ],
    "Profiles and audits": [
        profiling.column_profile,
        profiling.source_duplicate_counts,
        profiling.referential_integrity,
        profiling.integer_cast_losses,
        profiling.code_dictionary,
        drift.value_formats,
        drift.delivery_drift,
        audits.shared_ssn_report,
        audits.demographic_conflicts,
        audits.event_date_violations,
        audits.symptom_string_audit,
        audits.encounter_cost_outliers,
        encounter_audits.rebilled_encounters,
        encounter_audits.encounter_restatements,
        encounter_audits.double_booked_stays,
        encounter_audits.misattributed_events,
    ],
    "Patients": [
        patients.distinct_patient_count,
        patients.duplicate_patient_groups,
        patients.deduplicate_patients,
        duplicates.duplicate_key_comparison,
        duplicates.retired_patient_ids,
        patients.race_sex_distribution,
        patients.stratified_patient_sample,
        identity.similar_patient_pairs,
        identity.patient_identity_clusters,
    ],
    "Symptoms and conditions": [
        symptoms.all_symptoms_threshold_share,
        symptoms.symptom_severity_by_pathology,
        conditions.condition_prevalence,
        conditions.comorbidity_pairs,
        conditions.frequent_condition_sets,
        cohorts.condition_incidence,
        cohorts.cohort_attrition,
        cohorts.time_to_treatment,
        cohorts.survival_after_onset,
    ],
    "Medications": [
        medications.deduplicate_medications,
        medications.medications_over_time,
        medications.medication_catalog,
        medications.medication_monthly_trend,
        medications.top_medications_by_reason,
        medications.medication_episodes,
        medications.concurrent_medications,
        medications.medication_spend_by_payer,
        indications.medication_reason_audit,
        indications.treatment_pathways,
    ],
    "Encounters": [
        encounters.readmission_rates,
        encounters.facility_daily_census,
        encounters.encounter_cost_rollup,
        encounters.patient_cost_deciles,
        encounters.provider_referral_rank,
    ],
    "Estimates": [
        estimates.approx_medication_patients,
        estimates.approx_cost_quantiles,
        estimates.approx_heavy_patients,
    ],
    "Models": [
        pathology.pathology_classifier,
        pathology.symptom_clusters,
        readmission.readmission_risk_model,
        cost.encounter_cost_model,
        demand.medication_demand_forecast,
        linkage.probabilistic_patient_linkage,
        matching.matched_treatment_comparison,
    ],
}


class StreamJob(NamedTuple):
    """A streaming job with the raw tables it takes: first those that arrive, then those that are fixed."""

    start: Callable[..., StreamingQuery]
    arriving: tuple[str, ...]
    fixed: tuple[str, ...] = ()


STREAM_JOBS = [
    StreamJob(medication_streams.load_medications, ("medications",)),
    StreamJob(medication_streams.match_medications, ("encounters", "medications")),
    StreamJob(patient_streams.upsert_patients, ("patient_updates",)),
    StreamJob(patient_streams.watch_ssn_conflicts, ("patient_updates",), ("patients",)),
    StreamJob(patient_streams.raise_symptom_alerts, ("symptoms",)),
    StreamJob(encounter_streams.track_daily_volume, ("encounters",)),
    StreamJob(encounter_streams.build_care_episodes, ("encounters",)),
    StreamJob(encounter_streams.route_encounter_updates, ("encounter_updates",)),
]
