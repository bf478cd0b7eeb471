"""Tests for timelines, rates and profiles on small synthetic datasets whose results can be verified by hand."""

from datetime import date, datetime
from decimal import Decimal

from caremill.analytics import cohorts, duplicates, indications
from caremill.operators.frames import create_literal_df
from caremill.plans.timeline import build_timeline, build_care_events
from caremill.quality import drift
from caremill.quality.encounters import compute_restatements
from caremill.quality.store import QualityStore
from caremill.quality.stored_suites import save_draft_suites
from caremill.quality.suites import NOT_NULL, UNIQUE, Check
from tests.comparing import assert_same_rows
from tests.rows import raw, make_raw_sources


def march_datetime(day):
    return datetime(2024, 3, day)


def test_timeline_orders_events_across_sources_and_removes_duplicates(spark):
    sources = make_raw_sources(
        spark,
        conditions=[{"patient": "P", "start": march_datetime(3), "code": 7}] * 2,
        medications=[
            {"patient": "p", "start": "2024-03-10", "code": "m"},
            {"patient": "p", "start": "soon"},
        ],
        encounters=[
            {"patient": "p", "start": march_datetime(1), "id": "E"},
            {"start": march_datetime(2)},
        ],
    )
    timeline_df = build_timeline(build_care_events(sources)).select(
        "event_no", "source", "code", "days_since_previous"
    )
    assert_same_rows(
        timeline_df,
        [
            (1, "encounters", None, None),
            (2, "conditions", "7", 2),
            (3, "medications", "m", 7),
        ],
    )


def test_time_at_risk_ends_with_onset_or_death(spark):
    patients = [
        {"patient_id": patient_id, "birthdate": "1980-01-01"}
        for patient_id in ("falls ill", "was ill", "stays well")
    ]
    patients += [
        {"patient_id": "infant", "birthdate": "2024-03-03", "deathdate": "2024-03-04"},
        {"patient_id": "no age"},
    ]
    onsets = {
        "falls ill": march_datetime(5),
        "was ill": datetime(2020, 1, 1),
        "no age": march_datetime(5),
    }
    diagnoses = [
        {"patient": patient_id, "code": 7, "start": start}
        for patient_id, start in onsets.items()
    ]
    study_period = date(2024, 3, 1), date(2024, 3, 10)
    rates_df = cohorts.compute_incidence(
        raw(spark, "conditions", diagnoses),
        raw(spark, "patients", patients),
        *study_period,
    )
    assert_same_rows(rates_df, [(7, 2024, 1, 5 + 0 + 10 + 2, 365_250 / 17)])


def test_medication_reason_is_validated_as_of_dispense_date(spark):
    condition_periods = [
        (march_datetime(5), march_datetime(10)),
        (march_datetime(20), None),
    ]
    diagnoses = [
        {"patient": "P", "code": 7, "start": start, "stop": stop}
        for start, stop in condition_periods
    ]
    medications = [
        {"patient": "p", "reasoncode": "7.0", "start": f"2024-03-{day:02}"}
        for day in (4, 5, 10, 11, 12, 30)
    ]
    medications.append({"patient": "other", "reasoncode": "7", "start": "2024-03-06"})
    result_df = indications.audit_medication_reasons(
        raw(spark, "conditions", diagnoses), raw(spark, "medications", medications)
    )
    assert_same_rows(result_df, [("7", 7, 3, 2, 1, 1)])


def test_pathway_starts_at_onset_and_deduplicates_medications(spark):
    diagnoses = [
        {"patient": patient_id, "code": 7, "start": march_datetime(5)}
        for patient_id in "pq"
    ]
    medication_starts = [
        ("p", "a", 1),
        ("p", "b", 5),
        ("p", "a", 6),
        ("p", "b", 7),
        ("q", "b", 9),
    ]
    medications = [
        {
            "patient": patient_id,
            "code": code,
            "reasoncode": "7",
            "start": f"2024-03-0{day}",
        }
        for patient_id, code, day in medication_starts
    ]
    result_df = indications.count_pathways(
        raw(spark, "conditions", diagnoses), raw(spark, "medications", medications)
    )
    assert_same_rows(result_df, [(7, ["b", "a"], 1, 50.0), (7, ["b"], 1, 50.0)])


def test_surviving_id_of_another_duplicate_group_is_not_retired(spark):
    records = [
        ("one", "a"),
        ("one", "b"),
        ("one", "d"),
        (None, "b"),
        (None, "c"),
        (None, "d"),
        (None, None),
    ]
    patients_df = create_literal_df(spark, records, "name string, patient_id string")
    assert_same_rows(
        duplicates.find_retired_ids(patients_df, ["name"]), [("c", "b"), ("d", "a")]
    )


def test_correction_moves_claim_between_months(spark):
    original = {
        "id": "E",
        "organization": "o",
        "start": march_datetime(31),
        "total_claim_cost": 10.1,
    }
    latest_update = {
        **original,
        "id": "e",
        "start": datetime(2024, 4, 1),
        "update_id": 1,
        "extracted_at": march_datetime(9),
    }
    stale_update = {**original, "update_id": 2, "extracted_at": march_datetime(8)}
    encounters_df = raw(
        spark, "encounters", [original, original, {**original, "id": "untouched"}]
    )
    result_df = compute_restatements(
        encounters_df, raw(spark, "encounter_updates", [latest_update, stale_update])
    )
    assert_same_rows(
        result_df.select("month", "rows_withdrawn", "rows_entered", "net_change"),
        [
            (date(2024, 3, 1), 2, 0, Decimal("-20.20")),
            (date(2024, 4, 1), 0, 1, Decimal("10.10")),
        ],
    )


def test_text_format_preserves_punctuation_and_spaces(spark):
    cases = [
        ("91061.0", "9.9"),
        ("Ada12 Lée ", "X A "),
        ("$1,204", "$9,9"),
        ("", ""),
        (None, None),
    ]
    text_df = create_literal_df(spark, cases, "text string, shape string")
    assert_same_rows(text_df.select("text", drift.text_format("text")), cases)


def test_drift_expects_new_ids_but_not_new_codes(spark):
    baseline_df = create_literal_df(
        spark, zip("1234", "aabb"), "id string, code string"
    )
    current_df = create_literal_df(
        spark, zip("5678", ["a", "c", "c", None]), "id string, code string"
    )
    expected = [
        ("id", 0.0, 0.0, 100.0, 100.0, 25.0),
        ("code", 0.0, 25.0, 50.0, 0.0, 50.0),
    ]
    assert_same_rows(drift.measure_drift(baseline_df, current_df), expected)


def test_draft_suite_includes_checks_with_low_failure_rates(spark, warehouse):
    records = [(min(i, 98), "same", i if i % 2 else None) for i in range(100)]
    store = QualityStore(warehouse)
    save_draft_suites(
        {
            "visits": create_literal_df(
                spark, records, "id int, kind string, ticket int"
            )
        },
        store,
    )
    expected = (
        Check(NOT_NULL, "id"),
        Check(UNIQUE, "id"),
        Check(NOT_NULL, "kind"),
        Check(UNIQUE, "ticket"),
    )
    assert store.load_suite("visits_draft").checks == expected
