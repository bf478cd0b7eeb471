"""Encounter analytics: readmissions, occupancy, cost and provider transitions.

The functions take the raw encounters table. Duplicates are rows that match on all raw columns.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    year,
)

from caremill.functions.aggregates import total
from caremill.functions.names import patient_key
from caremill.functions.numbers import ceil_div, finite_or_null, floor_div, percent
from caremill.functions.times import MICROS_PER_HOUR, epoch_day, epoch_micros
from caremill.operators.frames import inline_records, create_literal_df, union_by_name
from caremill.operators.graph import page_rank
from caremill.operators.intervals import (
    flag_event_within,
    merge_day_intervals,
    compute_overlap_depth,
)
from caremill.operators.ordered import (
    BucketedWindow,
    apply_skew_aware_window,
    compute_value_distribution,
)
from caremill.sources.tables import read_table
from caremill.storage import materialize

READMISSION_WINDOW_HOURS = 720
CENSUS_START = date(2020, 1, 1)
CENSUS_END = date(2024, 12, 31)


def get_inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Return the inpatient encounters with a patient and a ``stop`` after ``start``, including duplicates."""
    is_valid_stay = (lower("encounterclass") == "inpatient") & (
        col("stop") > col("start")
    )
    stays = encounters.where(is_valid_stay & isnotnull("patient"))
    return stays.select(
        patient_key(), col("organization").alias("facility_id"), "start", "stop"
    )


def flag_readmissions(stays: DataFrame) -> DataFrame:
    """Add a ``readmitted`` flag that is true if the patient is admitted again within 30 days of discharge."""
    admissions = stays.select("patient_id", epoch_micros("start").alias("at"))
    window_micros = READMISSION_WINDOW_HOURS * MICROS_PER_HOUR
    return flag_event_within(
        stays,
        admissions,
        ["patient_id"],
        epoch_micros("stop"),
        window_micros,
        "readmitted",
    )


def compute_readmission_rates(encounters: DataFrame) -> DataFrame:
    """Compute the distinct stay count and readmission rate per facility and discharge year."""
    return (
        flag_readmissions(get_inpatient_stays(encounters).distinct())
        .groupBy("facility_id", year("stop").alias("discharge_year"))
        .agg(
            count("*").alias("stay_count"),
            count_if("readmitted").alias("readmitted_count"),
        )
        .withColumn("percentage", percent("readmitted_count", "stay_count"))
    )


def get_census_date_ranges(encounters: DataFrame) -> DataFrame:
    """Return stays at a known facility, with the ``first_day`` and ``last_day`` whose 00:00 falls within the stay."""
    epsilon = timedelta(microseconds=1)
    bounds = {
        "first_day": epoch_day(col("start") - epsilon) + 1,
        "last_day": epoch_day(col("stop") - epsilon),
    }
    stays = (
        get_inpatient_stays(encounters).dropna(subset="facility_id").withColumns(bounds)
    )
    return stays.where(col("first_day") <= col("last_day"))


def compute_midnight_census(
    encounters: DataFrame, start: date = CENSUS_START, end: date = CENSUS_END
) -> DataFrame:
    """Count distinct inpatients per facility at the start of each day, omitting days with none.

    Counts are derived from interval endpoints, so a long stay costs no more to process than a short one.
    """
    clipped_bounds = {
        "first_day": greatest("first_day", epoch_day(lit(start))),
        "last_day": least("last_day", epoch_day(lit(end))),
    }
    stays = (
        get_census_date_ranges(encounters)
        .withColumns(clipped_bounds)
        .where(col("first_day") <= col("last_day"))
    )
    occupancy = compute_overlap_depth(
        merge_day_intervals(stays, ["facility_id", "patient_id"]), ["facility_id"]
    )
    return occupancy.withColumn(
        "day", explode(sequence("first_day", "last_day"))
    ).select(
        "facility_id",
        date_from_unix_date("day").alias("census_date"),
        col("depth").alias("patient_count"),
    )


def compute_cost_rollup(encounters: DataFrame) -> DataFrame:
    """Roll up distinct encounters, patients and costs by year, facility and type; ``level`` counts the grouping keys."""
    dimensions = {
        "start_year": year("start"),
        "facility_id": col("organization"),
        "encounter_type": lower("encounterclass"),
    }
    claims = encounters.distinct().select(
        *[expr.alias(name) for name, expr in dimensions.items()],
        patient_key(),
        finite_or_null("total_claim_cost").alias("allowed"),
        finite_or_null("payer_coverage").alias("paid"),
        lit(1).alias("weight"),
    )
    # Add a zero-weight sentinel row so that empty input still produces a grand total.
    claims_with_sentinel = union_by_name(
        [claims, create_literal_df(encounters.sparkSession, [(0,)], "weight int")]
    )
    return (
        claims_with_sentinel.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            F.sum("weight").alias("encounter_count"),
            count_distinct("patient_id").alias("patient_count"),
            F.sum("allowed").alias("allowed_amount"),
            F.sum("paid").alias("paid_amount"),
        )
        .where((col("encounter_count") > 0) | (col("level") == 0))
        .select(
            "level",
            *dimensions,
            "encounter_count",
            "patient_count",
            "allowed_amount",
            "paid_amount",
        )
    )


def compute_cost_deciles(encounters: DataFrame) -> DataFrame:
    """Aggregate costs by patient decile, where decile 1 holds the highest-cost patients.

    Patients tied on cost share one range of ranks, which is then split across the deciles it
    overlaps. This avoids sorting all patients in a single task.
    """
    claims = encounters.where(
        isnotnull("patient") & (finite_or_null("total_claim_cost") > 0)
    ).distinct()
    costs = materialize(
        claims.groupBy(patient_key())
        .agg(F.sum("total_claim_cost").alias("cost"))
        .select("cost")
    )
    num_patients = col("group_size")
    decile_index = col("tenth")
    rank_start = num_patients - col("place")
    rank_end = rank_start + col("copies")
    decile_range = sequence(
        floor_div(10 * rank_start, num_patients),
        floor_div(10 * (rank_end - 1), num_patients),
    )
    overlap_start = greatest(rank_start, ceil_div(decile_index * num_patients, 10))
    overlap_end = least(rank_end, ceil_div((decile_index + 1) * num_patients, 10))
    return (
        compute_value_distribution(costs, [], "cost")
        .withColumn("tenth", explode(decile_range))
        .groupBy((decile_index + 1).cast("int").alias("decile"))
        .agg(
            F.sum(overlap_end - overlap_start).alias("patient_count"),
            F.sum((overlap_end - overlap_start) * col("cost")).alias("total_cost"),
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
        )
        .withColumn(
            "percentage", percent("total_cost", costs.agg(F.sum("cost")).scalar())
        )
    )


def count_provider_transitions(encounters: DataFrame) -> DataFrame:
    """Count patient transitions between consecutive providers as ``(source, target, weight)`` edges.

    A first visit or a repeat visit to the same provider yields a zero-weight self-loop, so every provider appears.
    """
    visits = encounters.select(
        patient_key(), "start", col("provider").alias("target")
    ).dropna()
    window = BucketedWindow(
        ["patient_id"],
        ["start", "target"],
        floor_div(epoch_micros("start"), MICROS_PER_HOUR),
    )
    transitions = apply_skew_aware_window(visits, window, _with_previous_provider)
    return transitions.groupBy(
        coalesce("earlier", "target").alias("source"), "target"
    ).agg(count_if(col("earlier") != col("target")).alias("weight"))


def _with_previous_provider(contacts: DataFrame, in_time: BucketedWindow) -> DataFrame:
    # For non-skewed patients, repartition by key so that deduplication and the window share one shuffle.
    partitioned = (
        contacts.repartition(*in_time.keys) if in_time.bucket is None else contacts
    )
    return in_time.with_previous(partitioned.distinct(), "target", "earlier")


def rank_providers(encounters: DataFrame) -> DataFrame:
    """Compute each provider's inbound and outbound transition counts and PageRank in the transition graph."""
    edges = materialize(count_provider_transitions(encounters))
    inbound = {"node": col("target"), "in": col("weight"), "out": 0}
    outbound = {"node": col("source"), "in": 0, "out": col("weight")}
    endpoints = edges.select(inline_records([inbound, outbound]))
    weighted_degrees = endpoints.groupBy("node").agg(
        total("in").alias("moves_in"), total("out").alias("moves_out")
    )
    return weighted_degrees.join(page_rank(edges), "node").withColumnRenamed(
        "node", "provider_id"
    )


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 30-day readmission rate per facility and year."""
    return compute_readmission_rates(read_table(spark, data_dir, "encounters"))


def facility_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inpatients in each facility at every midnight from 2020 to 2024."""
    return compute_midnight_census(read_table(spark, data_dir, "encounters"))


def encounter_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report encounter volume and cost with subtotals and a grand total."""
    return compute_cost_rollup(read_table(spark, data_dir, "encounters"))


def patient_cost_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report encounter cost concentration by patient decile."""
    return compute_cost_deciles(read_table(spark, data_dir, "encounters"))


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by PageRank over patient transitions between providers."""
    return rank_providers(read_table(spark, data_dir, "encounters"))
