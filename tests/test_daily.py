"""End-to-end tests for the daily job, from landing files to warehouse tables. All data is synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caremill.cli import main
from caremill.quality.store import QualityStore
from caremill.quality.suites import NOT_NULL, UNIQUE, Check, Suite
from caremill.sinks.warehouse import Warehouse
from caremill.sources.extract import SourcePaths, compute_control_totals, extract
from tests.comparing import assert_same_rows
from tests.rows import make_arrow_table, to_csv_text, build_sheet_xml, build_workbook

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)

DELIVERY = {
    "patients": [
        {
            "patient_id": "P1",
            "ssn": "1",
            "first": "Ada12",
            "gender": "M",
            "fips": "91061.0",
            "address": '1 "A",\nWay',
        },
        {"patient_id": "p2", "ssn": "1", "zip": "00120"},
        {"ssn": "2"},
    ],
    "patient_gender": [{"id": "p1", "gender": "F"}],
    "symptoms": [
        {"patient": "p1", "pathology": "Post-viral (2)", "symptoms": "Fever:9;Rash:1"},
        {"patient": "P1", "pathology": "Other", "symptoms": "Fever:10"},
        {"patient": "p2"},
    ],
    "medications": [{"patient": "p1", "code": "m", "reasoncode": "7.0"}] * 2
    + [{"patient": "stranger"}],
}
# Columns: table, row count, patient count, rows with a null patient ID, failed checks, rejected inputs.
EXPECTED_TOTALS = [
    ("patients", 3, 2, 1, 2, 0),
    ("conditions", 2, 1, 0, None, 0),
    ("medications", 3, 2, 0, None, 0),
    ("encounters", 1, 1, 0, None, 0),
    ("symptoms", 1, 1, 0, None, 0),
    ("wide_table", 6, 2, 1, None, 0),
]


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    for name, records in DELIVERY.items():
        (landing_dir / f"{name}.csv").write_text(to_csv_text(name, records), newline="")
    condition_rows = [["START", "PATIENT", "CODE"], [45292, "P1", 7], [45293, "P1", 8]]
    (landing_dir / "conditions.xlsx").write_bytes(
        build_workbook({"Sheet1": build_sheet_xml(condition_rows)})
    )
    encounters = make_arrow_table(
        "encounters", [{"id": "E1", "patient": "P2", "reasoncode": 7.9}]
    )
    header = [name.upper() for name in encounters.column_names]
    pq.write_table(
        encounters.rename_columns(header), landing_dir / "encounters.parquet"
    )
    return str(landing_dir)


class FailingTarget(Warehouse):
    """Test warehouse that records appended table names and raises ConnectionError on the ``fails_at`` table."""

    def __init__(self, warehouse, fails_at=None):
        super().__init__(warehouse.spark, warehouse.root)
        self.fails_at, self.written = fails_at, []

    def append(self, name, df, label=None):
        if name == self.fails_at:
            raise ConnectionError(name)
        if not self.holds(name, label):
            self.written.append(name)
        return super().append(name, df, label)


def test_cli_loads_suites_by_name_and_from_files(landing, tmp_path, warehouse, caplog):
    store = QualityStore(warehouse)
    store.save_suite(Suite("saved", (Check(UNIQUE, "zip"), Check(UNIQUE, "ZIP_CODE"))))
    (tmp_path / "own.json").write_text(
        json.dumps(Suite("own", (Check(NOT_NULL, "GENDER"),)).to_document())
    )
    args = [
        "daily",
        "--warehouse",
        warehouse.root,
        "--date",
        "2025-01-06",
        "--landing",
        landing,
        "--suite",
    ]
    assert main([*args, "unknown"]) == 1 and "not stored: unknown" in caplog.text
    assert main([*args, "saved", "--suite", str(tmp_path / "own.json")]) == 0
    results_df = store.stored_suite_results.read().select(
        "suite_name", "check_no", "unexpected_count", "status"
    )
    assert_same_rows(
        results_df,
        [
            ("saved", 1, 0, "passed"),
            ("saved", 2, None, "error"),
            ("own", 1, 2, "failed"),
        ],
    )
    assert warehouse.read("wide_table").count() == 6 and not store.results.exists()


def test_extract_error_lists_all_missing_sources(spark, landing, warehouse):
    paths = SourcePaths.in_folder(landing)._replace(
        symptoms=f"{landing}/none.csv", conditions=f"{landing}/*.xlsm"
    )
    with pytest.raises(
        FileNotFoundError, match=r"symptoms \(.*none.csv\), conditions \("
    ):
        extract(spark, paths, warehouse)


def test_control_totals_cover_every_column(spark, landing, warehouse):
    totals = compute_control_totals(
        extract(spark, SourcePaths.in_folder(landing), warehouse)
    ).collect()
    totals_by_column = {
        (source, column): tuple(metrics) for source, column, *metrics in totals
    }
    assert len(totals_by_column) == 72
    assert totals_by_column["patients", "address"] == (3, 2, 10)
    assert totals_by_column["patients", "city"] == (3, 3, 0)
    assert totals_by_column["conditions", "code"] == (2, 0, None)


def test_cli_runs_daily_job_and_returns_nonzero_on_failure(
    spark, landing, warehouse, capsys
):
    args = ["daily", "--warehouse", warehouse.root, "--date", "2025-01-06", "--landing"]
    assert main([*args, "/nowhere"]) == 1
    assert main([*args, landing]) == 0
    assert "wide_table" in capsys.readouterr().out
    assert warehouse.read("wide_table").count() == 6
