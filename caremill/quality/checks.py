"""Data quality checks as Spark aggregations. All checks in a suite run in a single table scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from caremill.functions.aggregates import total
from caremill.functions.names import named
from caremill.functions.numbers import percent
from caremill.operators.frames import create_literal_df
from caremill.operators.joins import lookup_join
from caremill.quality.suites import NOT_NULL, UNIQUE, Check
from caremill.storage import materialize

Renames = Mapping[str, str] | None


def to_comparable_string(df: DataFrame, name: str) -> Column:
    """Cast a column to string, preserving equality, so columns of different types can share a shuffle."""
    is_floating = df.schema[name].dataType.typeName() in ("double", "float")
    # Adding zero normalizes -0.0 to 0.0.
    return (named(name) + 0.0 if is_floating else named(name)).cast("string")


def value_counts(
    df: DataFrame, exprs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences (``copies``) of each ``value`` per expression, indexed by zero-based ``column_no``."""
    unpivoted = df.select(*by, posexplode(array(*exprs)).alias("column_no", "value"))
    return unpivoted.groupBy(*by, "column_no", "value").agg(count("*").alias("copies"))


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    renames: Renames = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one result row per check. With ``by``, evaluate and report each batch separately.

    ``renames`` maps source column names to those in ``df``, so one suite works for both the raw
    and standardized tables. The percentage for a ``unique`` check is relative to the non-null rows.
    """
    check_columns = [_resolve_column(df, check, renames) for check in checks]
    columns = list(dict.fromkeys(check_columns))
    unique_columns = _get_unique_check_columns(checks, check_columns)
    exprs = [
        (
            to_comparable_string(df, name)
            if name in unique_columns
            else when(named(name).isNotNull(), "")
        )
        for name in columns
    ]
    is_missing = isnull("value")
    metrics = (
        value_counts(df, exprs, by)
        .groupBy(*by, "column_no")
        .agg(
            total("copies").alias("element_count"),
            total("copies", is_missing).alias("missing_count"),
            total("copies", ~is_missing & (col("copies") > 1)).alias("repeated_count"),
        )
    )
    checks_df = create_literal_df(
        df.sparkSession,
        [
            (check_no, check.expectation, check.column, columns.index(name))
            for check_no, (check, name) in enumerate(
                zip(checks, check_columns), start=1
            )
        ],
        "check_no int, expectation string, column_name string, column_no int",
    )
    element_count = col("element_count")
    missing_count = col("missing_count")
    is_not_null_check = col("expectation") == NOT_NULL
    unexpected_count = when(is_not_null_check, missing_count).otherwise(
        col("repeated_count")
    )
    evaluated_count = when(is_not_null_check, element_count).otherwise(
        element_count - missing_count
    )
    return (
        checks_df.join(metrics, "column_no", "inner" if by else "left")
        .fillna(0, ["element_count", "missing_count", "repeated_count"])
        .select(
            *by,
            "check_no",
            "expectation",
            "column_name",
            element_count,
            missing_count,
            unexpected_count.alias("unexpected_count"),
            percent(unexpected_count, evaluated_count).alias("unexpected_percent"),
            (unexpected_count == 0).alias("success"),
        )
    )


def with_failures(
    df: DataFrame, checks: Sequence[Check], renames: Renames = None
) -> DataFrame:
    """Add a ``failures`` array with the ``check_no`` and ``unexpected_value`` of each check that a row fails.

    Duplicate values are materialized first so that Spark knows their size. The input is then
    shuffled only if there are too many duplicates to broadcast.
    """
    check_columns = [_resolve_column(df, check, renames) for check in checks]
    unique_columns = _get_unique_check_columns(checks, check_columns)
    flagged = df
    if unique_columns:
        counts = value_counts(
            df, [to_comparable_string(df, name) for name in unique_columns]
        )
        duplicates = materialize(counts.where(isnotnull("value") & (col("copies") > 1)))
        for column_no, name in enumerate(unique_columns):
            lookup = duplicates.where(col("column_no") == column_no).select(
                col("value").alias("_value"), lit(True).alias(f"_repeats_{column_no}")
            )
            flagged = lookup_join(
                flagged.withColumn("_value", to_comparable_string(df, name)),
                lookup,
                ["_value"],
            )
    failures = [
        when(
            (
                named(name).isNull()
                if check.expectation == NOT_NULL
                else col(f"_repeats_{unique_columns.index(name)}")
            ),
            struct(
                lit(check_no).alias("check_no"),
                to_comparable_string(df, name).alias("unexpected_value"),
            ),
        )
        for check_no, (check, name) in enumerate(zip(checks, check_columns), start=1)
    ]
    return flagged.select(
        *map(named, df.columns), array_compact(array(*failures)).alias("failures")
    )


def find_unexpected_rows(
    df: DataFrame, checks: Sequence[Check], renames: Renames = None
) -> DataFrame:
    """Return each row once per failed check, with ``check_no`` and ``unexpected_value`` as leading columns."""
    return with_failures(df, checks, renames).select(
        inline("failures"), *map(named, df.columns)
    )


def _get_unique_check_columns(
    checks: Sequence[Check], check_columns: Sequence[str]
) -> list[str]:
    return list(
        dict.fromkeys(
            name
            for check, name in zip(checks, check_columns)
            if check.expectation == UNIQUE
        )
    )


def _resolve_column(df: DataFrame, check: Check, renames: Renames) -> str:
    columns = {name.lower(): name for name in df.columns}
    lookup_key = check.column.lower()
    name = columns.get(lookup_key) or columns.get((renames or {}).get(lookup_key, ""))
    if name is None:
        raise ValueError(f"The table has no column {check.column}.")
    return name
