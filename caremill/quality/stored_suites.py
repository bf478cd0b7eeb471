"""Run stored JSON suites against the raw sources, or generate draft suites from the data."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    lit,
    lower,
    md5,
    posexplode_outer,
    when,
)

from caremill.operators.frames import create_literal_df, union_with_source
from caremill.quality.checks import run_checks
from caremill.quality.store import QualityStore
from caremill.quality.suites import EXPECTATION_TYPES, Check, Suite
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import read_sources, read_table
from caremill.storage import materialize

# If at most this percentage of rows fail a check, assume the check is valid and those rows are bad data.
DRAFT_TOLERANCE_PERCENT = 5.0

_CHECK_KEY = ["source_table", "expectation", "column"]
_CHECK_KEY_SCHEMA = "source_table string, expectation string, column string"


def parse_suite_checks(suites: DataFrame) -> DataFrame:
    """Explode each ``suite_json`` into one row per check. A malformed document yields one row with ``check_no`` 0."""
    return (
        suites.withColumn("entries", _parse_json_entries("suite_json"))
        .where(~array_size("entries").eqNullSafe(0))
        .select(
            "suite_name",
            "source_table",
            posexplode_outer("entries").alias("index", "entry"),
        )
        .select(
            "suite_name",
            "source_table",
            coalesce(col("index") + 1, lit(0)).alias("check_no"),
            get_json_object("entry", "$.expectation_type").alias("expectation_type"),
            get_json_object("entry", "$.kwargs.column").alias("column_name"),
        )
    )


def _parse_json_entries(json_column: str) -> Column:
    """Parse ``expectations`` into an array of JSON strings, or null unless the whole document is strict JSON.

    Spark stops parsing after the first complete value. To detect trailing content, the document is
    wrapped in an object whose last field, its checksum, is only reached if the document ends cleanly.
    """
    checksum = md5(json_column)
    parsed = from_json(
        concat(lit('{"suite": '), json_column, lit(', "seal": "'), checksum, lit('"}')),
        "suite struct<expectations: array<string>>, seal string",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return when(parsed["seal"] == checksum, parsed["suite"]["expectations"])


def run_suites(suites: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the suites and return one result per suite and check, with ``status`` passed, failed or error.

    An unknown table, column or expectation type is an error for that check only. Each table is
    scanned once, regardless of how many suites reference it.
    """
    type_cases = [
        when(col("expectation_type") == json_type, expectation)
        for expectation, json_type in EXPECTATION_TYPES.items()
    ]
    checks_df = parse_suite_checks(suites).withColumns(
        {"expectation": coalesce(*type_cases), "column": lower("column_name")}
    )
    unexpected_count = col("unexpected_count")
    status = (
        when(unexpected_count == 0, "passed")
        .when(unexpected_count > 0, "failed")
        .otherwise("error")
    )
    return checks_df.join(
        _compute_check_metrics(checks_df, tables), _CHECK_KEY, "left"
    ).select(
        "suite_name",
        "check_no",
        "expectation_type",
        "column_name",
        "element_count",
        unexpected_count,
        status.alias("status"),
    )


def _compute_check_metrics(
    checks_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute counts for each distinct valid check. There are at most two such checks per table column."""
    spark = checks_df.sparkSession
    supported_checks = [
        (table, expectation, column.lower())
        for table, df in tables.items()
        for expectation in EXPECTATION_TYPES
        for column in df.columns
    ]
    valid_checks = checks_df.join(
        create_literal_df(spark, supported_checks, _CHECK_KEY_SCHEMA),
        _CHECK_KEY,
        "left_semi",
    )
    checks_by_table = defaultdict(list)
    for table, expectation, column in sorted(
        valid_checks.select(*_CHECK_KEY).distinct().collect()
    ):
        checks_by_table[table].append(Check(expectation, column))
    if not checks_by_table:
        return create_literal_df(
            spark,
            [],
            f"{_CHECK_KEY_SCHEMA}, element_count bigint, unexpected_count bigint",
        )
    results = union_with_source(
        {
            name: run_checks(tables[name], checks)
            for name, checks in checks_by_table.items()
        },
        "source_table",
    )
    return results.withColumnRenamed("column_name", "column").select(
        *_CHECK_KEY, "element_count", "unexpected_count"
    )


def load_suites_by_name(
    names: Sequence[str],
    source: str,
    store: QualityStore,
    suites: DataFrame | None = None,
) -> DataFrame:
    """Select suites by name from ``suites`` or, if omitted, load them from the store as rows for ``source``.

    Raises ``ValueError`` if a name is unknown.
    """
    if suites is None:
        suite_rows = [
            (name, source, json.dumps(document))
            for name in set(names)
            if (document := store.document(name))
        ]
        suites = create_literal_df(
            store.spark,
            suite_rows,
            "suite_name string, source_table string, suite_json string",
        )
    selected_suites = suites.where(col("suite_name").isin(list(names)))
    if missing_names := set(names) - {
        name for (name,) in selected_suites.select("suite_name").distinct().collect()
    }:
        raise ValueError(
            f"These suites are not stored: {', '.join(sorted(missing_names))}"
        )
    return selected_suites


def suggest_checks(
    df: DataFrame, tolerance: float = DRAFT_TOLERANCE_PERCENT
) -> DataFrame:
    """Run both check types on every column and return those with a failure rate of at most ``tolerance`` percent."""
    results = run_checks(
        df,
        [
            Check(expectation, name)
            for name in df.columns
            for expectation in EXPECTATION_TYPES
        ],
    )
    suggestions = results.where(col("unexpected_percent") <= tolerance)
    return suggestions.select(
        "column_name", "expectation", "unexpected_count", "unexpected_percent"
    )


def save_draft_suites(
    tables: Mapping[str, DataFrame], store: QualityStore
) -> DataFrame:
    """Save each table's ``suggest_checks`` output as the suite ``<table>_draft``, and return the suggestions."""
    suggestions = materialize(
        union_with_source(
            {name: suggest_checks(df) for name, df in tables.items()}, "source"
        )
    )
    checks_by_source = defaultdict(list)
    for row in sorted(suggestions.collect()):
        checks_by_source[row.source].append(Check(row.expectation, row.column_name))
    for source, checks in checks_by_source.items():
        store.save_suite(Suite(f"{source}_draft", tuple(checks)))
    return suggestions


def run_stored_suites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Run every stored suite and append the results to the quality store."""
    results = run_suites(
        read_table(spark, data_dir, "expectation_suites"),
        read_sources(spark, data_dir).by_name(),
    )
    return QualityStore(Warehouse(spark, output_dir)).keep_suite_results(results, label)


def suggested_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a draft suite for each source from the checks within the failure tolerance."""
    return save_draft_suites(
        read_sources(spark, data_dir).by_name(),
        QualityStore(Warehouse(spark, output_dir)),
    )
