"""Tests for incremental loads: upserts, quarantined records and idempotency."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from caremill.operators import joins
from caremill.operators.frames import create_literal_df, union_by_name
from caremill.plans import incremental, standardize
from caremill.plans.symptoms import (
    aggregate_across_pathologies,
    build_symptom_profile,
    build_profile_by_pathology,
)
from caremill.plans.wide import build_wide_table
from caremill.plans.wide_sql import WIDE_TABLE_FANOUT
from caremill.sources.deliveries import read_condition_workbooks
from caremill.sources.tables import read_sources, read_table
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.rows import to_csv_text, raw, make_raw_sources
from tests.shuffles import run_with_shuffle_metrics


def update(update_id, day, **fields):
    return {"update_id": update_id, "extracted_at": datetime(2025, 1, day), **fields}


def test_upsert_keeps_latest_patient_record_regardless_of_arrival_order(
    spark, warehouse
):
    genders_df = raw(
        spark,
        "patient_gender",
        [{"id": "a", "gender": "F"}, {"id": "A", "gender": "M"}],
    )
    initial_patients = [
        {"patient_id": "a", "city": "Old", "zip": "1"},
        {"patient_id": "b", "city": "Old"},
        {"city": "No id"},
    ]
    warehouse.append(
        "patients",
        standardize.standard_patients(
            raw(spark, "patients", initial_patients), genders_df
        ),
    )
    monday_updates = [
        update(2, 5, patient_id="A", city="New"),
        update(3, 5, patient_id="c"),
        update(4, 5),
        update(4, 5),
    ]
    late_updates = [update(9, 4, patient_id="a", city="Stale")]
    for label, updates in {
        "monday": monday_updates,
        "late": late_updates,
        "resent": monday_updates[:2],
    }.items():
        incremental.upsert_patient_updates(
            raw(spark, "patient_updates", updates), genders_df, warehouse, label
        )
    assert_same_rows(
        warehouse.read("patients").select(
            "patient_id", "sex", "city", "zip_code", "update_id", "action"
        ),
        [
            ("a", "F", "New", None, 2, "updated"),
            ("a", "M", "New", None, 2, "updated"),
            ("b", None, "Old", None, None, None),
            ("c", None, None, None, 3, "inserted"),
            (None, None, "No id", None, None, None),
        ],
    )
    assert_same_rows(
        warehouse.quarantine("patient_updates").read().select("update_id"), [(4,)]
    )


def test_upserts_encounters_into_empty_warehouse(spark, warehouse):
    for updates in (
        [update(1, 1, id="E", code=1), update(2, 1)],
        [update(3, 1, id="e", code=2)],
    ):
        incremental.upsert_encounter_updates(
            raw(spark, "encounter_updates", updates), warehouse
        )
    assert_same_rows(
        warehouse.read("encounters").select("encounter_id", "admit_source_code"),
        [("e", 2)],
    )
    assert warehouse.quarantine("encounter_updates").read().count() == 1


def test_append_new_medications_is_idempotent(spark, warehouse):
    content = to_csv_text(
        "medications",
        [{"patient": "A", "code": "1"}, {"patient": "a", "code": "1"}, {"code": "2"}],
    )
    files_df = raw(
        spark, "medication_files", [{"file_id": 1, "content": content + "cut off"}]
    )
    assert [
        incremental.append_new_medications(files_df, warehouse).count()
        for _ in range(2)
    ] == [2, 0]
    assert warehouse.read("medications").count() == 2


def test_new_pathologies_add_columns_to_symptoms_table(spark, warehouse):
    batches = [
        [("a", "Old", "Rash:1")],
        [("a", "OLD", "Rash:2"), ("a", "New one", "Fever:3"), ("b", "New one", "")],
    ]
    for batch in batches:
        reports = [
            dict(zip(["patient", "pathology", "symptoms"], report)) for report in batch
        ]
        incremental.append_symptoms(raw(spark, "symptoms", reports), warehouse)
    stored_df = warehouse.read("symptoms").select(
        "patient_id", "old_rash", "new_one_fever"
    )
    assert_same_rows(stored_df, [("a", 1, None), ("a", 2, 3), ("b", None, None)])
    usage_df = incremental.summarize_symptom_column_usage(warehouse)
    assert usage_df.count() == 8
    assert_same_rows(
        usage_df.where("filled_count > 0"),
        [("old_rash", 1, 3, 2, 3), ("new_one_fever", 2, 3, 1, 3)],
    )


def test_aggregating_across_pathologies_matches_symptom_profile(spark, awkward_data):
    symptoms_df = read_table(spark, awkward_data, "symptoms")
    assert_same_rows(
        aggregate_across_pathologies(build_profile_by_pathology(symptoms_df)),
        build_symptom_profile(symptoms_df),
    )


def test_incremental_wide_table_refresh_matches_full_rebuild(
    spark, awkward_data, warehouse, as_if_large
):
    report = incremental.wide_table_refresh(
        spark, awkward_data, warehouse.root
    ).collect()

    sources = read_sources(spark, awkward_data)
    new_conditions_df = read_condition_workbooks(spark, awkward_data).drop(
        "file_id", "row_no"
    )
    rebuilt_rows = build_wide_table(
        incremental.patients_upsert(spark, awkward_data),
        standardize.standard_conditions(
            union_by_name([sources.conditions, new_conditions_df])
        ),
        standardize.standard_medications(sources.medications),
        build_symptom_profile(sources.symptoms),
    ).collect()
    assert Counter(warehouse.read("wide_table").collect()) == Counter(rebuilt_rows)

    changed_rows = (
        fetch_sql_rows(awkward_data, "SELECT patient_id FROM patient_updates")
        + new_conditions_df.select("patient").collect()
    )
    affected_ids = {
        patient.lower() for (patient,) in changed_rows if patient is not None
    }
    previous_row_counts = dict(
        fetch_sql_rows(
            awkward_data, f"SELECT patient_id, wide_rows FROM ({WIDE_TABLE_FANOUT})"
        )
    )
    rows_by_patient = defaultdict(list)
    for row in rebuilt_rows:
        rows_by_patient[row.patient_id].append(row)

    def build_expected_row(patient, rows):
        codes = {row.conditions_source_code for row in rows} - {None}
        address = min({row.address for row in rows} - {None}, default=None)
        return (
            patient,
            patient in affected_ids,
            previous_row_counts.get(patient, 0),
            len(rows),
            len(codes),
            address,
        )

    assert_same_rows(
        report, [build_expected_row(*item) for item in rows_by_patient.items()]
    )


@pytest.mark.parametrize(
    "filter_words", [joins.FILTER_WORDS, 1], ids=["roomy filter", "crowded filter"]
)
def test_refresh_limits_shuffle_and_writes_only_affected_patients(
    spark, warehouse, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    # The records are synthetic.
    patient_ids = [f"p{n}" for n in range(300)]
    medications = [
        {"patient": patient, "code": str(code)}
        for patient in patient_ids
        for code in range(10)
    ]
    sources = make_raw_sources(
        spark,
        patients=[{"patient_id": patient} for patient in patient_ids],
        medications=medications,
    )
    standardized_dfs = (
        standardize.standard_patients(sources.patients, sources.patient_gender),
        standardize.standard_conditions(sources.conditions),
        standardize.standard_medications(sources.medications),
        standardize.standardize_symptom_reports(sources.symptoms),
    )
    table = warehouse.table("wide_table")
    affected_df = create_literal_df(spark, zip(patient_ids[:10]), "patient_id string")
    _, shuffle_row_counts = run_with_shuffle_metrics(
        spark,
        lambda: incremental.refresh_wide_table(table, affected_df, *standardized_dfs),
    )
    expected = [
        (row["patient"], row["code"])
        for row in medications
        if row["patient"] in patient_ids[:10]
    ]
    assert_same_rows(
        table.read().select("patient_id", "medication_source_code"), expected
    )
    assert sum(shuffle_row_counts) < len(medications) / 2


def test_refresh_handles_empty_wide_table(spark, empty_data):
    assert incremental.wide_table_refresh(spark, empty_data).isEmpty()
