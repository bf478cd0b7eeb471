"""Tests for running individual jobs by name from the CLI."""

import json
from pathlib import Path

import pytest

from caremill.catalog import BATCH_JOBS, STREAM_JOBS
from caremill.cli import main
from caremill.quality.store import QualityStore
from caremill.quality.suites import PATIENT_SUITE
from tests.comparing import assert_same_rows

JOB_NAMES = [job.__name__ for jobs in BATCH_JOBS.values() for job in jobs] + [
    job.start.__name__ for job in STREAM_JOBS
]


def test_lists_each_job_once_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(dict.fromkeys(JOB_NAMES))


def test_readme_mentions_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [name for name in JOB_NAMES if f"`{name}`" not in readme] == []


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "anywhere"])


def test_run_prints_result_or_writes_it_to_output_path(
    spark, awkward_data, warehouse, tmp_path, capsys
):
    assert main(["run", "distinct_patient_count", "--data", awkward_data]) == 0
    assert "duplicate_groups" in capsys.readouterr().out
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "patient_history",
            "--data",
            awkward_data,
            "--warehouse",
            warehouse.root,
            "--output",
            output,
        ]
    )
    assert (
        spark.read.parquet(output).count()
        == warehouse.read("patient_history").count()
        > 0
    )


@pytest.mark.parametrize(
    "job",
    [
        "patients_gated_load",
        "symptom_profile_by_pathology",
        "wide_table",
        "encounters_upsert",
    ],
)
def test_rerun_with_same_label_is_idempotent(awkward_data, warehouse, job):
    def run_and_list_files():
        assert (
            main(
                [
                    "run",
                    job,
                    "--data",
                    awkward_data,
                    "--warehouse",
                    warehouse.root,
                    "--label",
                    "monday",
                ]
            )
            == 0
        )
        return set(Path(warehouse.root).rglob("*"))

    assert run_and_list_files() == run_and_list_files()


def test_stream_processes_available_data_and_terminates(awkward_data, warehouse):
    assert (
        main(
            [
                "stream",
                "watch_ssn_conflicts",
                "--data",
                awkward_data,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert warehouse.read("ssn_conflicts").count() > 0


def test_check_runs_suite_file_on_any_table_and_sets_exit_code(tmp_path, warehouse):
    (tmp_path / "suite.json").write_text(json.dumps(PATIENT_SUITE.to_document()))
    # The document numbers are synthetic.
    (tmp_path / "clean.csv").write_text("PATIENT_ID,SSN,PASSPORT\na,1,\nb,2,\n")
    (tmp_path / "dirty.csv").write_text("PATIENT_ID,SSN,PASSPORT\na,1,\nb,1,\n")
    args = [
        "check",
        "--suite",
        str(tmp_path / "suite.json"),
        "--warehouse",
        warehouse.root,
        "--table",
    ]
    assert main([*args, str(tmp_path / "clean.csv")]) == 0
    assert main([*args, str(tmp_path / "dirty.csv")]) == 1
    violations_df = QualityStore(warehouse).offending_rows(PATIENT_SUITE.name).read()
    assert_same_rows(
        violations_df.select("check_no", "patient_id"), [(4, "a"), (4, "b")]
    )


def test_check_reports_missing_column(tmp_path, warehouse, caplog):
    suite_path = tmp_path / "suite.json"
    table_path = tmp_path / "ids.csv"
    suite_path.write_text(json.dumps(PATIENT_SUITE.to_document()))
    table_path.write_text("PATIENT_ID\na\n")
    assert (
        main(
            [
                "check",
                "--suite",
                str(suite_path),
                "--table",
                str(table_path),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 1
    )
    assert "no column SSN" in caplog.text


def test_compact_rewrites_all_rows_into_one_directory(spark, warehouse):
    for _ in range(3):
        warehouse.append("numbers", spark.range(2))
    assert main(["compact", "numbers", "--warehouse", warehouse.root]) == 0
    assert_same_rows(warehouse.read("numbers"), [(0,), (1,)] * 3)
    assert (
        len({Path(file).parent for file in warehouse.read("numbers").inputFiles()}) == 1
    )
    assert main(["compact", "unwritten", "--warehouse", warehouse.root]) == 1
