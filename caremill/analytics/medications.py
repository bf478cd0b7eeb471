"""Medication reports on usage over time, patients, prescribing reasons and cost.

The functions take the raw medications table. Duplicates are rows that match on every raw column.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    greatest,
    max_by,
    row_number,
    shiftleft,
    year,
)

from caremill.functions.aggregates import total
from caremill.functions.names import named, patient_key
from caremill.functions.numbers import parse_amount, percent
from caremill.functions.times import epoch_day, first_of_month, parse_time
from caremill.operators.duplicates import count_rows_by_key
from caremill.operators.intervals import merge_day_intervals, compute_overlap_depth
from caremill.sinks.warehouse import QUALITY_SCHEMA, Warehouse
from caremill.sources.tables import read_table
from caremill.storage import materialize

log = logging.getLogger(__name__)

# Maximum number of uncovered days between refills in the same episode.
MAX_REFILL_GAP_DAYS = 30
# Minimum number of concurrent medications that counts as polypharmacy.
POLYPHARMACY_THRESHOLD = 5


def clean_medications(medications: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count, and parse ``start`` and ``stop`` (null if invalid)."""
    return count_rows_by_key(medications).withColumns(
        {"start": parse_time("start"), "stop": parse_time("stop")}
    )


def count_by_start_time(medications: DataFrame) -> DataFrame:
    """Count distinct rows per description and start time, either of which may be null.

    ``repeats_before`` counts the duplicates removed from each group, and ``repeats_after`` counts any
    that remain, as a sanity check. The recount uses the same grouping keys, so it needs no extra shuffle.
    """
    recounted = (
        count_rows_by_key(medications)
        .groupBy(*map(named, medications.columns))
        .agg(F.sum("copies").alias("delivered"), count("*").alias("kept"))
    )
    return recounted.groupBy(
        "description", parse_time("start").alias("start_time")
    ).agg(
        F.sum("kept").alias("record_count"),
        F.sum(col("delivered") - 1).alias("repeats_before"),
        F.sum(col("kept") - 1).alias("repeats_after"),
    )


def build_medication_catalog(medications: DataFrame) -> DataFrame:
    """Return distinct code and patient counts and the first and last valid start per description."""
    return (
        medications.withColumn("start", parse_time("start"))
        .groupBy("description", "code", patient_key())
        .agg(F.min("start").alias("first_start"), F.max("start").alias("last_start"))
        .groupBy("description")
        .agg(
            count_distinct("code").alias("code_count"),
            count_distinct("patient_id").alias("patient_count"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
        )
    )


def compute_monthly_trend(medications: DataFrame) -> DataFrame:
    """Return monthly counts of distinct rows and of started, first-seen and cumulative medications."""
    # Both windows have at most one row per calendar month in each partition.
    first_month = F.min("month").over(Window.partitionBy("description"))
    cumulative_window = Window.orderBy("month")
    return (
        clean_medications(medications)
        .groupBy("description", first_of_month("start").alias("month"))
        .count()
        .dropna()
        .withColumn("is_new", col("month") == first_month)
        .groupBy("month")
        .agg(
            F.sum("count").alias("record_count"),
            count("*").alias("medication_count"),
            count_if("is_new").alias("new_count"),
        )
        .withColumn("cumulative_count", F.sum("new_count").over(cumulative_window))
    )


def get_top_medications_by_reason(medications: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` codes per reason by patient count, with their share of that reason's patients."""
    patient_medications = (
        medications.select(
            col("reasondescription").alias("reason"), "code", patient_key()
        )
        .dropna()
        .distinct()
    )
    rank_window = Window.partitionBy("reason").orderBy(desc("patient_count"), "code")
    top_codes = (
        patient_medications.groupBy("reason", "code")
        .agg(count("*").alias("patient_count"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
    )
    patients_per_reason = patient_medications.groupBy("reason").agg(
        count_distinct("patient_id").alias("reach")
    )
    return top_codes.join(patients_per_reason, "reason").select(
        "reason",
        "place",
        "code",
        "patient_count",
        percent("patient_count", "reach").alias("percentage"),
    )


def get_coverage_intervals(medications: DataFrame) -> DataFrame:
    """Return each valid row's interval in epoch days. Without a valid stop, it covers only the start day."""
    intervals = medications.select(
        patient_key(),
        "code",
        epoch_day(parse_time("start")).alias("first_day"),
        epoch_day(parse_time("stop")).alias("last_day"),
    )
    valid_intervals = intervals.dropna(subset=["patient_id", "code", "first_day"])
    return valid_intervals.withColumn("last_day", greatest("first_day", "last_day"))


def build_treatment_episodes(
    medications: DataFrame, max_gap_days: int = MAX_REFILL_GAP_DAYS
) -> DataFrame:
    """Merge refills into episodes per patient and code, with the proportion of days covered."""
    first_day = col("first_day")
    last_day = col("last_day")
    return merge_day_intervals(
        get_coverage_intervals(medications), ["patient_id", "code"], max_gap_days
    ).select(
        "patient_id",
        "code",
        date_from_unix_date(first_day).alias("first_day"),
        date_from_unix_date(last_day).alias("last_day"),
        "covered_days",
        (col("covered_days") / (last_day - first_day + 1)).alias("coverage"),
    )


def compute_concurrent_medications(medications: DataFrame) -> DataFrame:
    """Return each patient's peak concurrent code count, first peak date, covered days and polypharmacy days."""
    segments = compute_overlap_depth(
        merge_day_intervals(
            get_coverage_intervals(medications), ["patient_id", "code"]
        ),
        ["patient_id"],
    )
    depth = col("depth")
    first_day = col("first_day")
    duration_days = col("last_day") - first_day + 1
    peak_sort_key = shiftleft(depth, 32) - first_day
    return segments.groupBy("patient_id").agg(
        F.max(depth).cast("int").alias("peak_count"),
        date_from_unix_date(max_by(first_day, peak_sort_key)).alias("peak_day"),
        total(duration_days).cast("int").alias("covered_days"),
        total(duration_days, depth >= POLYPHARMACY_THRESHOLD)
        .cast("int")
        .alias("days_five_or_more"),
    )


def compute_spend_by_payer(medications: DataFrame) -> DataFrame:
    """Sum exact costs per payer and year, counting totals that are unparseable or off by over a cent."""
    cost = col("cost")
    difference = cost - parse_amount("base_cost") * parse_amount("dispenses")
    return (
        clean_medications(medications)
        .withColumn("cost", parse_amount("totalcost"))
        .groupBy("payer", year("start").alias("start_year"))
        .agg(
            count("*").alias("record_count"),
            total(cost.cast("decimal(18,2)")).cast("decimal(28,2)").alias("total_cost"),
            count_if(cost.isNull()).alias("unreadable_count"),
            count_if(F.abs(difference) * 100 > 1).alias("mismatch_count"),
        )
    )


def deduplicate_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated medications table for analysis."""
    return clean_medications(read_table(spark, data_dir, "medications"))


def medications_over_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return chart data for distinct medications over time and store the number of duplicates removed."""
    counts = materialize(
        count_by_start_time(read_table(spark, data_dir, "medications"))
    )
    duplicate_counts = counts.agg(
        *[total(name).alias(name) for name in ("repeats_before", "repeats_after")]
    )
    stored = (
        Warehouse(spark, output_dir)
        .table("medication_repeats", QUALITY_SCHEMA)
        .overwrite(duplicate_counts)
    )
    log.info(
        "Repeated medication rows: %d before their removal, %d after", *stored.first()
    )
    return counts.select("description", "start_time", "record_count").dropna()


def medication_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct medications with their start date ranges and patient counts."""
    return build_medication_catalog(read_table(spark, data_dir, "medications"))


def medication_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly growth in the number of distinct medications."""
    return compute_monthly_trend(read_table(spark, data_dir, "medications"))


def top_medications_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top three medications by patient count for each reason."""
    return get_top_medications_by_reason(read_table(spark, data_dir, "medications"))


def medication_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each patient's medication adherence per treatment episode."""
    return build_treatment_episodes(read_table(spark, data_dir, "medications"))


def concurrent_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct medications each patient takes concurrently."""
    return compute_concurrent_medications(read_table(spark, data_dir, "medications"))


def medication_spend_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum medication costs per payer and year."""
    return compute_spend_by_payer(read_table(spark, data_dir, "medications"))
