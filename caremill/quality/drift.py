"""How the sources write their values, and whether later deliveries still look like the first extract.

A supplier who changes an export rarely breaks a not-null or a uniqueness check. The change shows as
a new way of writing dates, a column that runs empty, or codes that were never seen before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
)

from caremill.functions.aggregates import total
from caremill.functions.names import named
from caremill.functions.numbers import percent
from caremill.operators.frames import row_count, union_with_source
from caremill.quality.checks import to_comparable_string, value_counts
from caremill.sinks.warehouse import Warehouse
from caremill.sources.deliveries import ingest_medications
from caremill.sources.tables import read_sources, read_table


def text_format(text: Column | str) -> Column:
    """Return a string's format mask: ``A`` for a run of letters, ``9`` for digits and ``X`` for a mixed run.

    All other characters are preserved, so ``'91061.0'`` gives ``9.9`` and ``'Ada12 Lee'`` gives ``X A``.
    """
    mask = regexp_replace(regexp_replace(text, r"[\p{L}\p{M}]+", "A"), "[0-9]+", "9")
    return regexp_replace(mask, "[A9]{2,}", "X")


def count_formats(df: DataFrame) -> DataFrame:
    """Return the row count and percentage per string column and ``text_format``. Nulls have a null format.

    Regex matching is more expensive than counting, so each distinct value is matched only once.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return (
        value_counts(df, [named(name) for name in string_columns])
        .groupBy(
            get(lit(string_columns), "column_no").alias("column_name"),
            text_format("value").alias("value_format"),
        )
        .agg(F.sum("copies").alias("row_count"))
        .withColumn("percentage", percent("row_count", row_count(df)))
    )


def measure_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Measure drift in ``current`` for each column of ``baseline``. All metrics are percentages of rows.

    ``unseen_percent`` is the share of current rows whose value is absent from the baseline. That is normal
    for ids but suspicious for codes, so ``expected_unseen_percent`` is included for comparison: the share
    of baseline rows whose value occurs exactly once (Good, 1953). ``largest_shift`` is the largest
    absolute change in any value's share, including null.
    """
    columns = baseline.columns
    values = posexplode(
        array(*[to_comparable_string(baseline, name) for name in columns])
    ).alias("column_no", "value")
    counts = (
        union_with_source(
            {"first": baseline.select(values), "later": current.select(values)}, "side"
        )
        .groupBy("column_no", "value")
        .agg(
            *[
                count_if(col("side") == side).alias(f"{side}_rows")
                for side in ("first", "later")
            ]
        )
    )
    baseline_count = col("first_rows")
    current_count = col("later_rows")
    is_null = isnull("value")
    shift = F.abs(
        percent(current_count, row_count(current))
        - percent(baseline_count, row_count(baseline))
    )
    return (
        counts.withColumn("shift", shift)
        .groupBy(get(lit(columns), "column_no").alias("column_name"))
        .agg(
            percent(total(baseline_count, is_null), total(baseline_count)).alias(
                "first_null_percent"
            ),
            percent(total(current_count, is_null), total(current_count)).alias(
                "later_null_percent"
            ),
            percent(
                total(current_count, ~is_null & (baseline_count == 0)),
                total(current_count),
            ).alias("unseen_percent"),
            percent(
                total(baseline_count, ~is_null & (baseline_count == 1)),
                total(baseline_count),
            ).alias("expected_unseen_percent"),
            F.max("shift").alias("largest_shift"),
        )
    )


def value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value formats in each string column to show what standardization must clean."""
    tables = read_sources(spark, data_dir).by_name()
    return union_with_source(
        {source: count_formats(df) for source, df in tables.items()}, "source"
    )


def delivery_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Compare the later patients, encounters and medication files with the first extract, column by column."""
    medications = ingest_medications(
        read_table(spark, data_dir, "medication_files"),
        Warehouse(spark, output_dir),
        label,
    )
    deliveries = {
        "patients": read_table(spark, data_dir, "patient_updates"),
        "encounters": read_table(spark, data_dir, "encounter_updates"),
        "medications": medications.where(~col("malformed")),
    }
    drift_by_source = {
        source: measure_drift(read_table(spark, data_dir, source), df)
        for source, df in deliveries.items()
    }
    return union_with_source(drift_by_source, "source")
