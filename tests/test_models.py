"""Tests for the models: holdout accuracy, label leakage and edge-case handling."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from caremill.analytics.encounters_sql import FLAGGED_STAYS
from caremill.catalog import BATCH_JOBS
from caremill.models import cost, demand, linkage, matching, pathology, readmission
from caremill.operators.frames import create_literal_df
from caremill.plans.symptoms_sql import PATIENT_PEAK_SCORES
from caremill.sources.tables import read_table, read_tables
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.rows import raw, make_raw_sources, write_tables


@pytest.mark.parametrize("job", BATCH_JOBS["Models"], ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).isEmpty()


def test_pathology_classifier_beats_majority_class_baseline(spark, larger_data):
    reports = pathology.pathology_classifier(spark, larger_data).toPandas()
    train = reports[reports.split == "train"]
    test = reports[reports.split == "test"]
    assert len(test) >= 300
    baseline_accuracy = (test.pathology == train.pathology.mode()[0]).mean()
    assert (
        test.pathology == test.predicted_pathology
    ).mean() >= baseline_accuracy + 0.35


def test_every_report_gets_a_training_class_without_label_leakage(spark, awkward_data):
    reports = pathology.split_reports(read_table(spark, awkward_data, "symptoms"))
    predictions = pathology.predict_pathologies(reports).collect()
    distinct_rows = fetch_sql_rows(
        awkward_data,
        "SELECT DISTINCT lower(patient), s.symptoms, pathology FROM symptoms s",
    )
    assert_same_rows(
        [row[:3] for row in predictions],
        [row for row in distinct_rows if None not in row[:2]],
    )
    symptom_predictions = {
        (row.symptoms, row.predicted_pathology) for row in predictions
    }
    assert len(symptom_predictions) == len(dict(symptom_predictions))
    assert set(dict(symptom_predictions).values()) <= {
        row.pathology for row in predictions if row.split == "train"
    }
    relabeled_df = reports.withColumn(
        "pathology", when(col("split") == "test", "leak").otherwise(col("pathology"))
    )
    relabeled_predictions = pathology.predict_pathologies(relabeled_df).collect()
    assert {
        (row.symptoms, row.predicted_pathology) for row in relabeled_predictions
    } == symptom_predictions


@pytest.mark.parametrize("data", ["small_data", "larger_data"])
def test_clustering_converges_to_six_compact_clusters(spark, request, data):
    patients = pathology.symptom_clusters(
        spark, request.getfixturevalue(data)
    ).toPandas()
    points = patients.iloc[:, 1:5].to_numpy(float)
    clusters = patients.cluster.to_numpy()
    assert len(points) >= 300 and set(clusters) == set(range(6))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), clusters].sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_patients_with_complete_scores_are_clustered_by_scores_only(
    spark, awkward_data
):
    actual = pathology.symptom_clusters(spark, awkward_data).collect()
    complete_rows = [
        row
        for row in fetch_sql_rows(awkward_data, PATIENT_PEAK_SCORES)
        if None not in row
    ]
    assert_same_rows([row[:5] for row in actual], complete_rows)
    assert len({row[1:] for row in actual}) == len({row[1:5] for row in actual})


def test_readmission_model_meets_auc_threshold(spark, larger_data):
    stays = (
        readmission.readmission_risk_model(spark, larger_data)
        .where("split = 'test'")
        .toPandas()
    )
    positive_scores = stays.risk[stays.readmitted].to_numpy()
    negative_scores = stays.risk[~stays.readmitted].to_numpy()
    assert len(stays) >= 500
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65


def test_every_stay_is_scored_without_label_leakage(spark, awkward_data, as_if_large):
    features_df = readmission.build_stay_features(
        *read_tables(spark, awkward_data, "encounters", "patients", "conditions")
    )
    predictions = readmission.predict_readmission_risk(features_df).collect()
    stays = fetch_sql_rows(
        awkward_data,
        f"SELECT DISTINCT patient_id, start, stop, readmitted FROM ({FLAGGED_STAYS})",
    )
    assert_same_rows([(*row[:3], row.readmitted) for row in predictions], stays)
    assert all(
        0 <= row.risk <= 1 and (row.split == "train") == (row.stop.year < 2024)
        for row in predictions
    )
    flipped_df = features_df.withColumn(
        "readmitted", col("readmitted") != (F.year("stop") >= 2024)
    )
    risks = {
        row[:3]: row.risk
        for row in readmission.predict_readmission_risk(flipped_df).collect()
    }
    assert risks == pytest.approx({row[:3]: row.risk for row in predictions}, abs=1e-4)


def test_stay_features_exclude_future_events(spark):
    stay = {
        "patient": "p",
        "encounterclass": "inpatient",
        "start": datetime(2023, 5, 1),
        "stop": datetime(2023, 5, 3),
    }
    visits = [
        {"patient": "p", "start": datetime(2023, month, 3)} for month in (4, 5, 6)
    ]
    diagnoses = [{**visit, "code": code} for code, visit in enumerate(visits)]
    tables = (
        raw(spark, "encounters", [stay, *visits]),
        raw(spark, "patients"),
        raw(spark, "conditions", diagnoses),
    )
    features_df = readmission.build_stay_features(*tables)
    assert_same_rows(
        features_df.select("earlier_stays", "earlier_visits", "earlier_conditions"),
        [(1, 2, 1)],
    )


def test_cost_model_median_relative_error_is_within_threshold(spark, larger_data):
    claims = (
        cost.encounter_cost_model(spark, larger_data).where("split = 'test'").toPandas()
    )
    assert len(claims) >= 500
    assert (
        (claims.expected_amount - claims.allowed_amount).abs() / claims.allowed_amount
    ).median() <= 0.24


def test_every_claim_gets_a_positive_prediction_without_label_leakage(
    spark, awkward_data
):
    claims = cost.build_claim_features(read_table(spark, awkward_data, "encounters"))
    predictions_df = cost.predict_amounts(claims)
    valid_rows = fetch_sql_rows(
        awkward_data,
        "SELECT DISTINCT * FROM encounters WHERE id IS NOT NULL AND start IS NOT NULL",
    )
    amounts = [row.expected_amount for row in predictions_df.collect()]
    assert len(amounts) == len(valid_rows) and all(
        0 < amount < math.inf for amount in amounts
    )
    inflated_amount = col("allowed_amount") * when(
        col("split") == "test", 1000
    ).otherwise(1)
    rerun_df = cost.predict_amounts(
        claims.withColumn("allowed_amount", inflated_amount)
    )
    assert sorted(row.expected_amount for row in rerun_df.collect()) == pytest.approx(
        sorted(amounts)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, larger_data):
    monthly_df = demand.count_monthly_starts(
        read_table(spark, larger_data, "medications")
    )
    starts = {
        (code, divmod(month_no, 12)): count
        for code, month_no, count in monthly_df.collect()
    }
    rows = demand.medication_demand_forecast(spark, larger_data).collect()
    assert all(
        row.actual_count == starts.get((row.code, (2024, row.month.month - 1)), 0)
        for row in rows
    )
    assert sum(row.actual_count for row in rows) >= 5000
    baseline_error = sum(
        abs(row.actual_count - starts.get((row.code, (2023, row.month.month - 1)), 0))
        for row in rows
    )
    assert (
        sum(abs(row.actual_count - row.forecast) for row in rows)
        <= 0.95 * baseline_error
    )


def test_forecast_captures_seasonality_without_future_leakage(spark):
    def month_no(year, month):
        return year * 12 + month - 1

    seasonal = [
        ("flu", month_no(y, m), 9000 if m == 12 else 3000)
        for y in range(2019, 2025)
        for m in range(1, 13)
    ]
    past = [
        *(row for row in seasonal if row[1] < month_no(2024, 7)),
        ("once", month_no(1921, 1), 1),
    ]
    future = [
        *(row for row in seasonal if row[1] >= month_no(2024, 7)),
        ("new", month_no(2024, 8), 5),
    ]
    past_only_df, with_future_df = (
        demand.forecast_starts(
            create_literal_df(spark, rows, "code string, month_no int, starts bigint")
        )
        for rows in (past, past + future)
    )
    assert_same_rows(
        past_only_df.drop("actual_count"), with_future_df.drop("actual_count")
    )
    rows = with_future_df.collect()
    assert Counter(row.code for row in rows) == {"flu": 6, "once": 6}
    assert all(
        row.forecast == pytest.approx(row.actual_count, rel=0.02, abs=0.01)
        for row in rows
    )


@pytest.fixture(scope="module")
def registry():
    """Synthetic patients. The first 90 have a duplicate altered in one of three ways; ID prefixes identify the person."""
    rng = random.Random(11)

    def random_string(length):
        return "".join(rng.choices("abcdefghiklmnoprstuv", k=length))

    people = [
        {
            "patient_id": f"{i}-first",
            "first": random_string(6),
            "last": random_string(8),
            "birthdate": str(date(1950, 1, 1) + timedelta(days=rng.randrange(20_000))),
            "address": random_string(12),
            "ssn": "000-00-0000" if i % 4 == 0 else random_string(9),
            "drivers": random_string(9),
        }
        for i in range(600)
    ]
    mutations = [
        lambda person: {
            "first": person["first"][1:] + "7",
            "ssn": None,
            "drivers": None,
        },
        lambda person: {"address": random_string(12), "last": person["last"] + "e"},
        lambda person: {"last": random_string(8)},
    ]
    duplicates = [
        {**person, **mutations[i % 3](person), "patient_id": f"{i}-again"}
        for i, person in enumerate(people[:90])
    ]
    # Simulate unrelated patients who share an SSN by mistake.
    for source, target in zip(people[101:141:4], people[202:242:4]):
        target["ssn"] = source["ssn"]
    return people + duplicates


def test_links_duplicate_registrations_without_false_matches(
    spark, registry, tmp_path, warehouse
):
    update = {
        **registry[0],
        "update_id": 1,
        "extracted_at": datetime(2025, 1, 1),
        "address": "new",
        "drivers": None,
    }
    data_dir = write_tables(
        tmp_path / "data", {"patients": registry, "patient_updates": [update]}
    )
    rows = linkage.probabilistic_patient_linkage(
        spark, data_dir, warehouse.root
    ).collect()
    rows_by_id = {row.patient_id: row for row in rows}
    assert rows_by_id.keys() == {record["patient_id"] for record in registry}
    assert all(
        row.master_id.split("-")[0] == patient_id.split("-")[0]
        for patient_id, row in rows_by_id.items()
    )
    assert sum(rows_by_id[f"{i}-first"].id_count == 2 for i in range(90)) >= 88
    master = rows_by_id["0-first"]
    assert (master.address, master.drivers_name_plate, master.record_count) == (
        "new",
        registry[0]["drivers"],
        3,
    )
    assert warehouse.read("master_patients").count() == len(
        {row.master_id for row in rows_by_id.values()}
    )


@pytest.mark.parametrize("strangers", [1, 500], ids=["small block", "hot block"])
def test_blocking_finds_true_match_among_unrelated_records(spark, registry, strangers):
    # All records share one fake identifier, and the unrelated IDs sort first. The pair shares no other blocking key.
    people = [
        (f"a{i:03}", person["first"], person["last"], person["birthdate"])
        for i, person in enumerate(registry)
    ]
    pair = [("y", "ada", "lee", "1990-01-01"), ("z", "ada", "married", "1990-10-01")]
    rows = [
        (*record, None, None, "shared", None, None)
        for record in people[:strangers] + pair
    ]
    records_df = create_literal_df(
        spark,
        rows,
        ", ".join(
            f"{name} string" for name in ("record_id", *linkage.COMPARISON_FIELDS)
        ),
    )
    candidates = linkage.generate_candidate_pairs(records_df).collect()
    assert ("y", "z") in candidates and len(candidates) <= 2 * len(rows)


def test_every_patient_id_has_one_master_on_edge_cases(
    spark, awkward_data, as_if_large
):
    linked_df = linkage.probabilistic_patient_linkage(spark, awkward_data).dropna(
        subset="patient_id"
    )
    ids_sql = "SELECT lower(patient_id) FROM patients UNION SELECT lower(patient_id) FROM patient_updates"
    assert_same_rows(
        linked_df.select("patient_id"),
        [row for row in fetch_sql_rows(awkward_data, ids_sql) if row != (None,)],
    )


def test_propensity_matching_removes_age_confounding(spark):
    # Synthetic cases: age raises both treatment probability and risk, and treatment lowers the risk by 0.1.
    rng = random.Random(12)
    cases = []
    for _ in range(20_000):
        age = rng.randrange(20, 90)
        treated = rng.random() < 1 / (1 + math.exp((55 - age) / 12))
        cases.append(
            (1, "m", treated, age, 0, 0, 0, rng.random() < age / 130 - 0.1 * treated)
        )
    schema = (
        "code bigint, medication_code string, treated boolean, age int, earlier_visits int, "
        "earlier_acute_visits int, earlier_conditions int, outcome boolean"
    )
    (study,) = matching.compare_matched_outcomes(
        matching.with_propensity(create_literal_df(spark, cases, schema))
    ).collect()
    assert study.unmatched_difference > 0.05 and study.age_gap_before > 15
    assert abs(study.risk_difference + 0.1) < 3 * study.standard_error < 0.05
    assert abs(study.age_gap_after) < 1


def test_enrollment_uses_first_month_exposure_and_one_year_follow_up(spark):
    prescriptions = [
        ("usual", "a", 0),
        ("also usual", "a", 30),
        ("other drug", "b", 1),
        ("too late", "a", 31),
    ]
    death_dates = {"dies early": "2022-01-31", "dies later": "2022-02-01"}
    ids = [*(patient for patient, *_ in prescriptions), *death_dates]
    onset = datetime(2022, 1, 1)
    sources = make_raw_sources(
        spark,
        patients=[
            {
                "patient_id": patient,
                "birthdate": "1972-06-01",
                "deathdate": death_dates.get(patient),
            }
            for patient in ids
        ],
        conditions=[
            {"patient": patient, "code": 7, "start": onset}
            for patient in [*ids, "unregistered"]
        ],
        medications=[
            {
                "patient": patient,
                "code": code,
                "reasoncode": "7.0",
                "start": f"{onset + timedelta(days):%Y-%m-%d}",
            }
            for patient, code, days in prescriptions
        ],
        encounters=[
            {
                "patient": patient,
                "encounterclass": "Emergency",
                "start": onset + timedelta(days),
            }
            for patient, days in [
                ("usual", -1),
                ("usual", 30),
                ("usual", 396),
                ("also usual", 395),
            ]
        ],
    )
    assert_same_rows(
        matching.enrol_cases(sources).select(
            "patient_id",
            "medication_code",
            "treated",
            "age",
            "earlier_visits",
            "outcome",
        ),
        [
            ("usual", "a", True, 50, 1, False),
            ("also usual", "a", True, 50, 0, True),
            ("too late", "a", False, 50, 0, False),
            ("dies later", "a", False, 50, 0, True),
        ],
    )


def test_treatment_comparison_handles_edge_cases(spark, awkward_data, as_if_large):
    studies = matching.matched_treatment_comparison(spark, awkward_data).collect()
    assert studies and all(
        0 <= study.matched_treated <= study.treated_count for study in studies
    )
