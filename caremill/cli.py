"""Command-line interface for the daily job, check suites, individual batch jobs and streaming jobs.

The master, shared directory and target database come from the Spark configuration, so the same
commands work locally and through ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from caremill.catalog import BATCH_JOBS, STREAM_JOBS
from caremill.plans.daily import ChecksFailed, run_daily_job
from caremill.plans.erasure import (
    CopiesRemain,
    erase_patients,
    find_patients_past_retention,
)
from caremill.quality.report import get_top_unexpected_values, publish_report
from caremill.quality.store import QualityStore
from caremill.quality.suites import Suite
from caremill.session import build_session
from caremill.sinks.database import Database
from caremill.sinks.warehouse import Warehouse
from caremill.sources.delimited import read_csv
from caremill.sources.extract import SourcePaths
from caremill.sources.tables import read_tables
from caremill.storage import read_json_document
from caremill.streaming.runner import read_file_stream

log = logging.getLogger(__name__)

SECRET_VARIABLE = "CAREMILL_RELEASE_SECRET"

_BATCH_JOBS = {job.__name__: job for jobs in BATCH_JOBS.values() for job in jobs}
_STREAM_JOBS = {job.start.__name__: job for job in STREAM_JOBS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caremill").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ChecksFailed, CopiesRemain, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="caremill", description="Load, check and analyse patient records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    daily = subparsers.add_parser(
        "daily", help="load one day's delivery; after a failure, run it again"
    )
    daily.add_argument(
        "--landing", required=True, help="folder with the six source files"
    )
    daily.add_argument(
        "--warehouse",
        required=True,
        help="folder for tables, check results and quarantine",
    )
    daily.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the run date, as YYYY-MM-DD",
    )
    daily.add_argument(
        "--stop-on-failed-checks",
        action="store_true",
        help="load nothing if a check fails",
    )
    daily.add_argument(
        "--replace",
        action="store_true",
        help="the delivery is a full extract: drop earlier days",
    )
    daily.add_argument(
        "--suite",
        action="append",
        help="a stored suite's name or a JSON file; may be repeated",
    )
    daily.add_argument(
        "--suite-table",
        help="Parquet table of stored suites; by default those in the warehouse",
    )
    daily.set_defaults(command=_daily)

    check = subparsers.add_parser(
        "check", help="run a suite of checks on one table; fails if a check does"
    )
    check.add_argument("--suite", required=True, help="JSON file with the suite")
    check.add_argument(
        "--table",
        required=True,
        help="file or folder to check: CSV if it ends in .csv, else Parquet",
    )
    check.add_argument(
        "--warehouse",
        required=True,
        help="folder for the results, the offending rows and the page",
    )
    check.set_defaults(command=_check)

    run = subparsers.add_parser(
        "run", help="run one batch job on a folder of raw tables"
    )
    run.add_argument(
        "job",
        choices=_BATCH_JOBS,
        metavar="JOB",
        help="a batch job; see the list command",
    )
    run.add_argument(
        "--data", required=True, help="folder with a <table>.parquet for each raw table"
    )
    run.add_argument(
        "--warehouse", help="folder for what the job stores; by default nothing is kept"
    )
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    run.add_argument(
        "--label",
        help="a name for this run, such as its date; repeating it adds no rows again",
    )
    run.set_defaults(command=_run)

    stream = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream.add_argument(
        "job",
        choices=_STREAM_JOBS,
        metavar="JOB",
        help="a streaming job; see the list command",
    )
    stream.add_argument(
        "--data",
        required=True,
        help="folder in whose <table>.parquet folders files arrive",
    )
    stream.add_argument(
        "--warehouse", required=True, help="folder for the job's tables and progress"
    )
    stream.add_argument(
        "--every", help="an interval such as '1 minute'; by default, catch up and end"
    )
    stream.set_defaults(command=_stream)

    compact = subparsers.add_parser(
        "compact", help="rewrite a table as one folder and list the unused ones"
    )
    compact.add_argument("table", help="a table of the presentation layer")
    compact.add_argument(
        "--warehouse", required=True, help="folder that holds the table"
    )
    compact.set_defaults(command=_compact)

    erase = subparsers.add_parser(
        "erase",
        help="erase the patients whose retention has ended; stop all writers first",
    )
    erase.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    erase.add_argument(
        "--died-before",
        required=True,
        type=date.fromisoformat,
        help="the cut-off, as YYYY-MM-DD",
    )
    erase.set_defaults(command=_erase)

    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        command=_list
    )
    return parser


def _daily(options: argparse.Namespace) -> None:
    spark = build_session(f"caremill daily {options.date}")
    paths = SourcePaths.in_folder(options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    database = Database.from_settings(spark)
    totals = run_daily_job(
        paths,
        warehouse,
        options.date,
        database,
        options.stop_on_failed_checks,
        options.replace,
        suite_names=options.suite
        and [
            _resolve_suite_name(suite, QualityStore(warehouse))
            for suite in options.suite
        ],
        suite_table=(
            spark.read.parquet(options.suite_table) if options.suite_table else None
        ),
    )
    totals.show(truncate=False)


def _resolve_suite_name(name_or_path: str, store: QualityStore) -> str:
    """Return a suite's stored name. If given a JSON path, save the suite to the store first."""
    if not name_or_path.endswith(".json"):
        return name_or_path
    suite = Suite.from_document(read_json_document(store.spark, name_or_path))
    store.save_suite(suite)
    return suite.name


def _check(options: argparse.Namespace) -> None:
    spark = build_session("caremill check")
    suite = Suite.from_document(read_json_document(spark, options.suite))
    is_csv = options.table.rstrip("/").endswith(".csv")
    df = read_csv(spark, options.table) if is_csv else spark.read.parquet(options.table)
    store = QualityStore(Warehouse(spark, options.warehouse))
    store.save_suite(suite)
    run = store.run(suite.name, df, keep_rows=True)
    report_path = publish_report(
        store, run.name, run.results, get_top_unexpected_values(run.offending)
    )
    run.results.orderBy("check_no").show(len(suite.checks), truncate=False)
    if not run.passed():
        raise ChecksFailed(f"{options.table} failed checks; see {report_path}")


def _compact(options: argparse.Namespace) -> None:
    table = Warehouse(build_session("caremill compact"), options.warehouse).table(
        options.table
    )
    table.compact()
    print("\n".join(table.unused_folders()))


def _erase(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session("caremill erase"), options.warehouse)
    erase_patients(
        warehouse,
        find_patients_past_retention(warehouse.read("patients"), options.died_before),
    ).show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = _BATCH_JOBS[options.job]
    optional_kwargs = {
        "output_dir": options.warehouse,
        "label": options.label and f"{options.job}/{options.label}",
        "secret": os.environ.get(SECRET_VARIABLE),
    }
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result = job(build_session(f"caremill {options.job}"), options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _stream(options: argparse.Namespace) -> None:
    job = _STREAM_JOBS[options.job]
    spark = build_session(f"caremill {options.job}")
    streaming_dfs = [
        read_file_stream(spark, table, f"{options.data}/{table}.parquet")
        for table in job.arriving
    ]
    static_dfs = read_tables(spark, options.data, *job.fixed)
    job.start(
        *streaming_dfs, *static_dfs, Warehouse(spark, options.warehouse), options.every
    ).awaitTermination()


def _list(_: argparse.Namespace) -> None:
    sections: dict[str, Sequence[Callable]] = {
        **BATCH_JOBS,
        "Streaming": [job.start for job in STREAM_JOBS],
    }
    lines = []
    for title, jobs in sections.items():
        lines += [
            title,
            *(
                f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    print("\n".join(lines))
