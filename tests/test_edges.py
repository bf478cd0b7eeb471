"""Edge-case tests for reports and audits, using synthetic records and hand-computed expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from caremill.catalog import BATCH_JOBS
from tests.comparing import assert_same_rows
from tests.rows import write_tables

JOBS_BY_NAME = {job.__name__: job for jobs in BATCH_JOBS.values() for job in jobs}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS_BY_NAME[job_name](
        spark, write_tables(tmp_path, tables)
    )


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def march_datetime(day, hour=0):
    return datetime(2024, 3, day, hour)


def stays(*rows):
    return [
        {**row, "encounterclass": "Inpatient"}
        for row in make_records("patient organization start stop", *rows)
    ]


def test_threshold_share_requires_at_least_30_in_all_four_symptoms(run):
    reports = make_records(
        "patient symptoms",
        ("A", "Rash:30;Joint Pain:30"),
        ("a", "Fatigue:100;Fever:30;Fever:4"),
        ("b", "Rash:30;Joint Pain:30;Fatigue:30;Fever:29"),
        ("c", "Rash:90;Joint Pain:90;Fatigue:90;fever:90"),
        ("unregistered", "Rash:30;Joint Pain:30;Fatigue:30;Fever:30"),
    )
    patients = [
        {"patient_id": patient_id} for patient_id in ("a", "A", "b", "c", "d", None)
    ]
    assert_same_rows(
        run("all_symptoms_threshold_share", patients=patients, symptoms=reports),
        [(4, 1, 25.0)],
    )


def test_shared_ssn_requires_distinct_patient_ids(run):
    patients = make_records(
        "patient_id ssn",
        ("a", "1"),
        ("B", "1"),
        ("b", "1"),
        ("c", "2"),
        ("C", "2"),
        (None, "2"),
        ("d", None),
        ("e", None),
    )
    assert_same_rows(
        run("shared_ssn_report", patients=patients), [("1", "a", 2), ("1", "b", 2)]
    )


def test_distinct_patient_count_excludes_duplicates(run):
    def make_name(index):
        return str(index).translate(str.maketrans("0123456789", "abcdefghij"))

    patients = [
        {"patient_id": str(i), "first": f"{make_name(i % 9992)}{i}"}
        for i in range(10_000)
    ]
    assert_same_rows(
        run("distinct_patient_count", patients=patients), [(10_000, 9992, 8, 8)]
    )


def test_duplicate_matching_ignores_digits_and_distinguishes_null_from_empty(run):
    patients = make_records(
        "patient_id first marital",
        ("b", "Ada1", None),
        ("A", "Ada22", None),
        (None, "Ada", None),
        ("c", "Ada", ""),
        ("d", "ada", None),
    )
    assert_same_rows(
        run("duplicate_patient_groups", patients=patients),
        [("Ada", None, None, None, 3, 2, "a")],
    )


def test_looser_match_key_finds_more_duplicates_with_conflicting_birth_dates(run):
    patients = make_records(
        "patient_id first birthdate ssn",
        ("a", "Ada", "1990-01-01", "1"),
        ("b", "Ada", "1990-01-01", "2"),
        ("c", "Ada", "1950-01-01", "2"),
    )
    expected = [
        ("first_name, last_name, marital_status, sex", 1, 2, 1, 1, 3),
        ("first_name, last_name, sex, zip_code", 1, 2, 1, 1, 3),
        ("first_name, last_name, birth_date", 2, 1, 1, 0, 2),
        ("social_security_number", 2, 1, 1, 1, 2),
        ("patient_id", 3, 0, 0, 0, 1),
    ]
    assert_same_rows(run("duplicate_key_comparison", patients=patients), expected)


def test_duplicate_counts_exclude_first_occurrence_and_treat_nans_as_equal(run):
    genders = make_records("id gender", *[("a", "F")] * 3, ("A", "F"), ("a", "f"))
    result_df = run(
        "source_duplicate_counts",
        patient_gender=genders,
        encounters=[{"reasoncode": math.nan}] * 2,
    )
    empty_source_counts = [
        (name, 0, 0, 0)
        for name in ("patients", "symptoms", "medications", "conditions")
    ]
    assert_same_rows(
        result_df,
        [("patient_gender", 5, 2, 3), ("encounters", 2, 1, 1), *empty_source_counts],
    )


def test_foreign_keys_are_classified_as_null_exact_case_mismatch_or_orphan(run):
    medications = [
        {"patient": patient_id} for patient_id in ("a", "a", "A", "a ", "x", "X", None)
    ]
    result_df = run(
        "referential_integrity",
        patients=[{"patient_id": "a"}] * 2,
        medications=medications,
    ).where("row_count > 0")
    assert_same_rows(
        result_df,
        [
            ("medications.patient", 7, 1, 2, 1, 3, 2),
            ("medications.encounter", 7, 7, 0, 0, 0, 0),
        ],
    )


def test_reverting_to_previous_address_creates_new_version(run):
    address_updates = [
        (1, march_datetime(1), "p", "old"),
        (2, march_datetime(2), "p", "loses the tie"),
        (3, march_datetime(2), "P", "new"),
        (0, march_datetime(3), "p", "old"),
    ]
    result_df = run(
        "patient_history",
        patients=make_records("patient_id address", ("p", None), ("p", "old")),
        patient_updates=make_records(
            "update_id extracted_at patient_id address", *address_updates
        ),
    )
    expected = [
        (1, "old", None, march_datetime(2), False),
        (2, "new", march_datetime(2), march_datetime(3), False),
        (3, "old", march_datetime(3), None, True),
    ]
    assert_same_rows(
        result_df.drop("patient_id", "zip_code", "marital_status"), expected
    )


def test_field_change_is_reported_only_if_value_matches_no_existing_row(run):
    result_df = run(
        "patient_field_changes",
        patients=make_records(
            "patient_id city zip state", ("p", "A", "2", None), ("P", "B", "1", None)
        ),
        patient_updates=make_records(
            "update_id extracted_at patient_id city state",
            (9, march_datetime(1), "p", "older", None),
            (1, march_datetime(2), "p", "B", ""),
        ),
    )
    assert_same_rows(
        result_df, [("p", "zip", "1", None, 1), ("p", "state", None, "", 1)]
    )


def test_survival_counts_patients_censored_at_event_time_as_at_risk(run):
    onsets = {
        "day 0": 1,
        "day 10": 1,
        "before onset": 5,
        "ten days left": 21,
        "nine days left": 22,
        "after the end": 1,
    }
    death_dates = {
        "day 0": "2024-12-01",
        "day 10": "2024-12-11",
        "before onset": "2024-12-04",
        "after the end": "2025-01-01",
    }
    result_df = run(
        "survival_after_onset",
        patients=[
            {"patient_id": patient, "deathdate": death_dates.get(patient)}
            for patient in onsets
        ],
        conditions=[
            {"patient": patient, "code": 7, "start": datetime(2024, 12, day)}
            for patient, day in onsets.items()
        ],
    )
    assert_same_rows(result_df, [(7, 0, 5, 1, 4 / 5), (7, 10, 3, 1, 4 / 5 * 2 / 3)])


def test_time_to_treatment_starts_on_onset_date_and_requires_exact_reason_code(run):
    code = 9_000_000_000
    medications = make_records(
        "patient code reasoncode start",
        ("p", "too early", f"{code}", "2024-03-04T23:59:59Z"),
        ("p", "second", f"{code}", "2024-03-05"),
        ("P", "first", f"{code}.0", "2024-03-05T00:00:00Z"),
        ("q", "other reason", f"{code}.00", "2024-03-06"),
    )
    conditions = make_records(
        "patient code start",
        ("p", code, march_datetime(5, 12)),
        ("p", code, march_datetime(9)),
        ("q", code, march_datetime(1)),
    )
    expected = [
        ("p", code, date(2024, 3, 5), march_datetime(5), "first", 0),
        ("q", code, date(2024, 3, 1), None, None, None),
    ]
    assert_same_rows(
        run("time_to_treatment", conditions=conditions, medications=medications),
        expected,
    )


def test_tied_costs_can_span_decile_boundary(run):
    costs = [30.0, 10.0, 10.0, *[6.25] * 8]
    encounters = make_records(
        "patient total_claim_cost",
        *zip("abcdefghijk", costs),
        ("a", 30.0),
        ("x", -5.0),
        ("y", math.inf),
    )
    expected = [
        (1, 2, 40.0, 10.0, 30.0, 40.0),
        (2, 1, *[10.0] * 4),
        *[(decile, 1, *[6.25] * 4) for decile in range(3, 11)],
    ]
    assert_same_rows(run("patient_cost_deciles", encounters=encounters), expected)


def test_rollup_distinguishes_null_facility_from_subtotal(run):
    encounters = make_records(
        "patient start organization encounterclass total_claim_cost",
        *[("a", march_datetime(1), "f", "Home", 5.0)] * 2,
        ("A", march_datetime(2), "f", "home", -2.0),
        ("b", march_datetime(3), None, None, math.nan),
    )
    facility_totals = (2, 1, 3.0, None)
    null_facility_totals = (1, 1, None, None)
    grand_totals = (3, 2, 3.0, None)
    expected = [
        *[
            (3, 2024, "f", "home", *facility_totals),
            (3, 2024, None, None, *null_facility_totals),
        ],
        *[
            (2, 2024, "f", None, *facility_totals),
            (2, 2024, None, None, *null_facility_totals),
        ],
        *[(1, 2024, None, None, *grand_totals), (0, None, None, None, *grand_totals)],
    ]
    assert_same_rows(run("encounter_cost_rollup", encounters=encounters), expected)


def test_midnight_census_is_start_inclusive_and_end_exclusive(run):
    encounters = stays(
        ("a", "f", march_datetime(1), march_datetime(3)),
        ("A", "f", march_datetime(1, 9), march_datetime(2, 9)),
        ("b", "f", march_datetime(1, 1), march_datetime(2, 1)),
        ("day case", "f", march_datetime(5, 1), march_datetime(5, 23)),
        ("reversed", "f", march_datetime(9), march_datetime(7)),
    )
    expected = [("f", date(2024, 3, 1), 1), ("f", date(2024, 3, 2), 2)]
    assert_same_rows(run("facility_daily_census", encounters=encounters), expected)


def test_midnight_transfer_is_not_double_booked(run):
    encounters = stays(
        *[
            ("moved", "f", march_datetime(1), march_datetime(3)),
            ("moved", "g", march_datetime(3), march_datetime(5)),
        ],
        *[
            ("twice", "f", march_datetime(1), march_datetime(9)),
            ("twice", "g", march_datetime(2), march_datetime(4)),
            ("twice", "h", march_datetime(4), march_datetime(5)),
        ],
        *[("one place", "f", march_datetime(1), march_datetime(9))] * 2,
    )
    assert_same_rows(
        run("double_booked_stays", encounters=encounters),
        [("twice", date(2024, 3, 2), date(2024, 3, 4), 3)],
    )


def test_total_cost_check_has_one_cent_tolerance(run):
    total_costs = ("25.01", "25.01", "25.02", "-3", "$12.50", None)
    medications = [
        {
            "payer": "x",
            "start": "2024-03-01",
            "base_cost": "12.5",
            "dispenses": "2",
            "totalcost": total_cost,
        }
        for total_cost in total_costs
    ]
    result_df = run(
        "medication_spend_by_payer", medications=[*medications, {"start": "2024-02-30"}]
    )
    assert_same_rows(
        result_df,
        [
            ("x", 2024, 5, Decimal("47.03"), 2, 2),
            (None, None, 1, Decimal("0.00"), 1, 0),
        ],
    )


@pytest.fixture
def diagnoses():
    codes_by_patient = {
        "a": (9, 10, 10),
        "A": (9,),
        "b": (9, 10, 11),
        "c": (9, 10, 11),
        "d": (9, 12),
        "e": (12,),
        None: (9, 12),
    }
    return [
        {"patient": patient, "code": code}
        for patient, codes in codes_by_patient.items()
        for code in codes
    ]


def test_comorbidity_pairs_require_at_least_two_patients(run, diagnoses):
    expected = [
        (9, 10, 3, 4, 3, 5 / 4),
        (9, 11, 2, 4, 2, 5 / 4),
        (10, 11, 2, 3, 2, 5 / 3),
    ]
    assert_same_rows(run("comorbidity_pairs", conditions=diagnoses), expected)


def test_frequent_sets_require_three_patients_and_sort_codes_numerically(
    run, diagnoses
):
    expected = [("9", 1, 4, 0.8), ("10", 1, 3, 0.6), ("9,10", 2, 3, 0.6)]
    assert_same_rows(run("frequent_condition_sets", conditions=diagnoses), expected)


def test_duplicate_claim_is_not_counted_as_rebilled(run):
    claims = make_records(
        "id total_claim_cost",
        ("E", 10.0),
        ("e", 10.0),
        ("e", 4.0),
        ("e", 1.0),
        ("f", 5.0),
        ("F", 5.0),
        ("f", math.nan),
    )
    assert_same_rows(
        run("rebilled_encounters", encounters=claims), [("e", 3, 1.0, 10.0, 5.0)]
    )


def test_event_is_misattributed_only_if_known_encounter_belongs_to_another_patient(run):
    result_df = run(
        "misattributed_events",
        encounters=make_records("id patient", ("e", "b"), ("E", "a")),
        conditions=make_records(
            "encounter patient", ("e", "B"), ("e", "c"), ("unknown", "c"), ("e", None)
        ),
        medications=make_records("encounter patient", *[("E", "C")] * 2),
    )
    assert_same_rows(result_df, [("e", "c", 1, 2, "a")])
