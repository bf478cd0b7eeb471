"""Tests for physical plan properties that results on small datasets would not reveal."""

import re
from datetime import datetime

import pytest

from caremill.analytics import encounters, medications, patients
from caremill.plans import history, standardize, symptoms, wide
from caremill.quality import audits, profiling
from caremill.session import session_settings
from caremill.sources.delimited import read_csv
from caremill.sources.schemas import SYMPTOMS
from caremill.sources.tables import read_sources
from tests.comparing import assert_same_rows
from tests.rows import to_csv_text, write_tables


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's formatted plan, with automatic broadcast joins disabled."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    with session_settings(spark, settings):
        yield explain


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def get_scanned_columns(plan_text):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (standardize.standardize_conditions, 0),
        (standardize.standardize_medications, 0),
        (standardize.standardize_encounters, 0),
        (standardize.standardize_patients, 2),
        (symptoms.symptom_pairs, 0),
        (symptoms.symptom_profile, 1),
        (audits.symptom_string_audit, 1),
        (audits.demographic_conflicts, 1),
        (medications.deduplicate_medications, 1),
        (medications.medication_episodes, 2),
        (profiling.column_profile, 4),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_jobs_stay_within_shuffle_limit_and_avoid_python_udfs(
    spark, small_data, plan, job, shuffles
):
    plan_text = plan(job(spark, small_data))
    assert count_plan_nodes(plan_text, "Exchange") <= shuffles
    assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan_text)


def test_wide_table_shuffles_each_input_once_across_three_joins(
    spark, small_data, plan
):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)},
    ):
        plan_text = plan(
            wide.build_wide_table_from_sources(read_sources(spark, small_data))
        )
    assert (
        count_plan_nodes(plan_text, "SortMergeJoin"),
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "Generate"),
    ) == (3, 4, 0)


def test_symptoms_csv_is_parsed_once_and_pivoted_in_one_shuffle(spark, tmp_path, plan):
    csv_path = tmp_path / "symptoms.csv"
    csv_path.write_text(
        to_csv_text(
            "symptoms", [{"pathology": name, "symptoms": "Rash:1"} for name in "ab"]
        ),
        newline="",
    )
    reports = read_csv(spark, str(csv_path), SYMPTOMS)
    csv_path.write_text("")
    profile_df = symptoms.build_profile_by_pathology(reports)
    assert (
        count_plan_nodes(plan(profile_df), "Scan parquet"),
        count_plan_nodes(plan(profile_df), "Exchange"),
    ) == (1, 1)
    assert profile_df.select("a_rash", "b_rash", "b_fever").first() == (1, 1, None)


def test_counts_before_and_after_deduplication_share_one_shuffle(
    spark, small_data, plan
):
    plan_text = plan(
        medications.count_by_start_time(read_sources(spark, small_data).medications)
    )
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 2)


def test_reports_prune_unused_columns(spark, small_data, plan):
    count_plan = plan(patients.distinct_patient_count(spark, small_data))
    assert get_scanned_columns(count_plan) == {
        "patient_id",
        "first",
        "last",
        "marital",
        "id",
        "gender",
    }
    census_plan = plan(encounters.facility_daily_census(spark, small_data))
    assert get_scanned_columns(census_plan) == {
        "patient",
        "organization",
        "encounterclass",
        "start",
        "stop",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(patient\)", census_plan)


def test_field_changes_do_not_broadcast_patient_records(spark, tmp_path, plan):
    # The records are synthetic.
    update = {
        "update_id": 7,
        "extracted_at": datetime(2025, 1, 2),
        "patient_id": "P",
        "zip": "2",
    }
    tables = {
        "patients": [{"patient_id": "p", "zip": "1"}],
        "patient_updates": [update],
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        changes = history.patient_field_changes(
            spark, write_tables(tmp_path / "data", tables)
        )
        assert_same_rows(changes, [("p", "zip", "1", "2", 7)])
        assert count_plan_nodes(plan(changes), "BroadcastExchange") == 0
