"""Compare each job that has a reference SQL query, row by row, with that query's result in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from caremill.catalog import BATCH_JOBS
from tests.comparing import assert_matches_sql

JOBS = [job for jobs in BATCH_JOBS.values() for job in jobs]


def statement(job):
    """Return the job's reference SQL, if any, looked up by uppercased job name in the sibling ``_sql`` module."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


parametrize_jobs = pytest.mark.parametrize(
    "job", list(filter(statement, JOBS)), ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_typical_data(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), small_data, statement(job))


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, awkward_data, as_if_large, job
):
    assert_matches_sql(job(spark, awkward_data), awkward_data, statement(job))


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_data, job):
    assert_matches_sql(job(spark, empty_data), empty_data, statement(job))


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    estimates_and_models = {*BATCH_JOBS["Estimates"], *BATCH_JOBS["Models"]}
    assert {
        job.__name__
        for job in JOBS
        if not statement(job) and job not in estimates_and_models
    } == {
        "read_condition_workbooks",
        "wide_table_refresh",
        "encounter_star_schema",
        "patients_quality_checkpoint",
        "deduplicate_patients",
        "stratified_patient_sample",
        "provider_referral_rank",
    }
