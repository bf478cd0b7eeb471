"""Tests for data quality suites, the quality store and the HTML report. All identity numbers are synthetic."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from caremill.operators.frames import create_literal_df
from caremill.quality import patients
from caremill.quality.checks import run_checks, find_unexpected_rows
from caremill.quality.patients_sql import PATIENT_CHECK_RESULTS
from caremill.quality.store import QualityStore, make_run_name
from caremill.quality.stored_suites import run_stored_suites
from caremill.quality.suites import NOT_NULL, PATIENT_SUITE, UNIQUE, Check, Suite
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import raw, write_tables

CHECKS = [Check(NOT_NULL, "SSN"), Check(UNIQUE, "SSN"), Check(UNIQUE, "AMOUNT")]


@pytest.fixture
def rows(spark):
    records = [
        ("a", 0.0),
        ("a", -0.0),
        ("A", 1.0),
        ("", None),
        (None, None),
        (None, 2.0),
    ]
    return create_literal_df(spark, records, "number string, amount double")


def test_uniqueness_check_ignores_nulls_and_counts_all_duplicate_occurrences(rows):
    assert_same_rows(
        run_checks(rows, CHECKS, {"ssn": "number"}),
        [
            (1, NOT_NULL, "SSN", 6, 2, 2, 100 / 3, False),
            (2, UNIQUE, "SSN", 6, 2, 2, 50.0, False),
            (3, UNIQUE, "AMOUNT", 6, 2, 2, 50.0, False),
        ],
    )


def test_unexpected_rows_are_listed_per_failed_check(rows):
    unexpected_df = find_unexpected_rows(rows, CHECKS, {"ssn": "number"}).select(
        "check_no", "unexpected_value", "number"
    )
    assert_same_rows(
        unexpected_df, [(1, None, None), (2, "a", "a"), (3, "0.0", "a")] * 2
    )


def test_rejects_unknown_columns_and_check_kinds(rows):
    with pytest.raises(ValueError, match="no column SSN"):
        run_checks(rows, CHECKS)
    with pytest.raises(ValueError, match="Unknown kind"):
        Check("plausible", "SSN")


def test_save_suite_overwrites_existing_suite(warehouse):
    QualityStore(warehouse).save_suite(
        Suite(PATIENT_SUITE.name, (Check(UNIQUE, "ZIP"),))
    )
    QualityStore(warehouse).save_suite(PATIENT_SUITE)
    assert QualityStore(warehouse).load_suite(PATIENT_SUITE.name) == PATIENT_SUITE
    with pytest.raises(KeyError, match="No suite named other"):
        QualityStore(warehouse).load_suite("other")


def test_run_name_includes_start_timestamp():
    assert (
        make_run_name("suite", datetime(2025, 1, 2, 3, 4, 5)) == "20250102-030405-suite"
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_patient_suite_persists_results_matching_reference_sql(
    spark, warehouse, request, data
):
    data_dir = request.getfixturevalue(data)
    results = patients.patients_quality_checkpoint(spark, data_dir, warehouse.root)
    assert_matches_sql(results.drop("run_name"), data_dir, PATIENT_CHECK_RESULTS)
    assert_same_rows(QualityStore(warehouse).results.read(), results)
    ((run_name,),) = results.select("run_name").distinct().collect()
    assert re.fullmatch(r"\d{8}-\d{6}-patients_suite", run_name)


def test_html_report_shows_results_and_masks_identifiers(spark, warehouse, tmp_path):
    records = [
        {"patient_id": f"p{i}", "ssn": "900-12-3456", "passport": "<b>"}
        for i in range(3)
    ]
    patients.patients_quality_report(
        spark, write_tables(tmp_path / "data", {"patients": records}), warehouse.root
    )
    (path,) = Path(warehouse.root, "quality", "pages").glob("*.html")
    html = path.read_text()
    assert (
        "3 of 5 checks passed" in html
        and "...3456 (3)" in html
        and "&lt;b&gt; (3)" in html
    )
    assert "900-12" not in html


def test_gated_load_writes_valid_rows_with_all_columns(spark, awkward_data, warehouse):
    patients.patients_gated_load(spark, awkward_data, warehouse.root)
    loaded_df = warehouse.read("patients")
    assert len(loaded_df.columns) == 27 and not loaded_df.isEmpty()
    assert patients.passes_checks(loaded_df)


def test_revalidating_daily_batch_overwrites_its_run(spark, warehouse):
    def make_updates(*id_day_pairs):
        return raw(
            spark,
            "patient_updates",
            [
                {"update_id": n, "extracted_at": datetime(2025, 1, d)}
                for n, d in id_day_pairs
            ],
        )

    store = QualityStore(warehouse)
    patients.check_daily_batches(make_updates((1, 1), (2, 3)), store)
    patients.check_daily_batches(make_updates((2, 3), (3, 3), (3, 3)), store)
    assert_same_rows(
        patients.compare_runs(store).where("check_no = 1"),
        [
            ("20250101-000000-patients_suite", 1, 1, 1, False, None),
            ("20250103-000000-patients_suite", 1, 2, 2, False, 1),
        ],
    )


def test_stored_suite_results_are_persisted(spark, awkward_data, warehouse):
    results = run_stored_suites(spark, awkward_data, warehouse.root)
    assert_same_rows(
        QualityStore(warehouse).stored_suite_results.read().drop("run_name"), results
    )


def test_suite_persists_failed_rows_across_different_schemas(spark, warehouse):
    store = QualityStore(warehouse)
    store.save_suite(Suite("numbers", (Check(NOT_NULL, "SSN"),)))
    for record, schema in [
        ((None, 7), "ssn string, fips int"),
        ((None, "7.0"), "SSN string, FIPS string"),
    ]:
        assert not store.run(
            "numbers", create_literal_df(spark, [record], schema), keep_rows=True
        ).passed()
    assert_same_rows(
        store.offending_rows("numbers").read().select("fips"), [("7",), ("7.0",)]
    )
