"""Tests for reports with no SQL equivalent, plus worked examples for reports that have one."""

import logging
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from caremill.analytics import cohorts, medications, patients
from caremill.operators.frames import create_literal_df
from caremill.plans.standardize_sql import STANDARDIZE_PATIENTS
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.rows import write_tables

# Worked example with 10,000 records, including 8 duplicates: (race, sex, record count, percentage).
EXPECTED_DISTRIBUTION = [
    ("asian", "F", 268, 2.6821457165732587),
    ("asian", "M", 247, 2.4719775820656524),
    ("black", "F", 628, 6.285028022417935),
    ("black", "M", 623, 6.234987990392314),
    ("hawaiian", "F", 52, 0.5204163330664532),
    ("hawaiian", "M", 44, 0.4403522818254604),
    ("native", "F", 47, 0.47037630104083267),
    ("native", "M", 64, 0.6405124099279423),
    ("other", "F", 48, 0.4803843074459567),
    ("other", "M", 47, 0.47037630104083267),
    ("white", "F", 4047, 40.50240192153723),
    ("white", "M", 3885, 38.88110488390713),
]


def test_duplicates_are_excluded_from_denominator_only(spark):
    groups = [
        (race, sex)
        for race, sex, count, _ in EXPECTED_DISTRIBUTION
        for _ in range(count)
    ]
    first_names = [*range(8), *range(len(groups) - 8)]
    records = [
        (str(name), "Made-up", None, *group) for name, group in zip(first_names, groups)
    ]
    schema = "first_name string, last_name string, marital_status string, race string, sex string"
    df = create_literal_df(spark, records, schema)
    assert_same_rows(patients.count_persons(df), [(10_000, 9_992, 8, 8)])
    actual = sorted(map(tuple, patients.compute_race_sex_distribution(df).collect()))
    assert actual == [(*row, f"{row[0]} - {row[1]}") for row in EXPECTED_DISTRIBUTION]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_deduplication_keeps_full_record_with_min_id_per_person(spark, request, data):
    data_dir = request.getfixturevalue(data)
    deduplicated_df = patients.deduplicate_patients(spark, data_dir)
    key_indices = [deduplicated_df.columns.index(name) for name in patients.PERSON_KEYS]
    by_person = defaultdict(list)
    for row in fetch_sql_rows(data_dir, STANDARDIZE_PATIENTS):
        by_person[tuple(row[i] for i in key_indices)].append(row)
    for row in map(tuple, deduplicated_df.collect()):
        records = by_person.pop(tuple(row[i] for i in key_indices))
        assert row in records and row[0] == min(
            {record[0] for record in records} - {None}, default=None
        )
    assert not by_person


@pytest.mark.parametrize("data", ["larger_data", "awkward_data", "empty_data"])
def test_samples_five_percent_of_each_stratum_uniformly(spark, request, data):
    data_dir = request.getfixturevalue(data)
    strata = defaultdict(set)
    samples = defaultdict(list)
    for patient_id, *stratum in fetch_sql_rows(
        data_dir, f"SELECT patient_id, race, sex FROM ({STANDARDIZE_PATIENTS})"
    ):
        if patient_id is not None:
            strata[tuple(stratum)].add(patient_id)
    for row in patients.stratified_patient_sample(spark, data_dir).collect():
        samples[row.race, row.sex].append(row)
    assert samples.keys() == strata.keys()
    for stratum, members in strata.items():
        ids = {row.patient_id for row in samples[stratum]}
        quota = math.ceil(len(members) / 20)
        assert ids <= members and len(ids) == len(samples[stratum]) == quota
        assert {(row.stratum_size, row.weight) for row in samples[stratum]} == {
            (len(members), len(members) / quota)
        }
        first_half = set(sorted(members)[: len(members) // 2])
        assert quota < 100 or abs(len(ids & first_half) / quota - 0.5) <= 2 / math.sqrt(
            quota
        )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark):
    patients_df = spark.range(400).select(
        col("id").cast("string").alias("patient_id"), lit("r").alias("race")
    )
    patients_df = patients_df.withColumn("sex", lit(None).cast("string"))
    sample = Counter(patients.sample_strata(patients_df).collect())
    assert (
        Counter(
            patients.sample_strata(
                patients_df.union(patients_df).repartition(5)
            ).collect()
        )
        == sample
    )
    assert Counter(patients.sample_strata(patients_df, seed=1).collect()) != sample


def test_medications_over_time_reports_removed_duplicates(
    spark, tmp_path, warehouse, caplog
):
    records = [{"start": "2024-01-01", "description": "d"}] * 3 + [
        {"start": "never"}
    ] * 2
    data_dir = write_tables(tmp_path, {"medications": records})
    with caplog.at_level(logging.INFO, "caremill"):
        time_series_df = medications.medications_over_time(
            spark, data_dir, warehouse.root
        )
    assert_same_rows(warehouse.table("medication_repeats", "quality").read(), [(3, 0)])
    assert "3 before their removal, 0 after" in caplog.text
    assert [row.record_count for row in time_series_df.collect()] == [1]


def test_persisted_cohorts_contain_cases_meeting_all_criteria(
    spark, small_data, warehouse
):
    attrition_df = cohorts.cohort_attrition(spark, small_data, warehouse.root).where(
        "followed_up > 0"
    )
    assert not attrition_df.isEmpty()
    assert_same_rows(
        warehouse.read("cohort_members").groupBy("code").count(),
        attrition_df.select("code", "followed_up"),
    )
