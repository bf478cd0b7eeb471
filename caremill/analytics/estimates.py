"""Approximate aggregations that use bounded-size sketches to avoid shuffling every id."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
    year,
)

from caremill.functions.names import patient_key
from caremill.functions.numbers import finite_or_null
from caremill.functions.times import parse_time
from caremill.operators.frames import inline_records, union_with_source
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import read_sources, read_table

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG2_REGISTERS = 14
# A quantile's rank error is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 5_000
PERCENTILES = (25, 50, 75, 90, 99)
# A frequent-items sketch of this size overcounts by less than 0.05% of the rows.
MAX_TRACKED_IDS = 6_000
# Per-task sketches are merged into this many intermediate buckets before the final merge.
MERGE_BUCKETS = 256


def build_patient_sketches(medications: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of patient ids per ``description`` and start ``year``."""
    dispensings = medications.select(
        "description", year(parse_time("start")).alias("year"), patient_key()
    ).dropna()
    sketch = hll_sketch_agg(xxhash64("patient_id"), HLL_LOG2_REGISTERS)
    return dispensings.groupBy("description", "year").agg(sketch.alias("sketch"))


def estimate_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per description and ``period`` (a year or ``all``) using only the sketches.

    Sketches from multiple loads are merged, so a patient who appears in several is counted once.
    """
    period = explode(array(format_string("%04d", "year"), lit("all")))
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("patient_estimate")
    return (
        sketches.withColumn("period", period)
        .groupBy("description", "period")
        .agg(estimate)
    )


def estimate_cost_percentiles(
    encounters: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate claim amount percentiles per encounter type and year. Each estimate is an observed amount."""
    claims = encounters.select(
        lower("encounterclass").alias("encounter_type"),
        year("start").alias("start_year"),
        finite_or_null("total_claim_cost").alias("amount"),
    )
    group_stats = (
        claims.dropna(subset=["start_year", "amount"])
        .groupBy("encounter_type", "start_year")
        .agg(
            count("*").alias("rows"),
            percentile_approx(
                "amount", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
            ).alias("amounts"),
        )
    )
    percentile_rows = inline_records(
        {
            "percentile": pct,
            "row_count": col("rows"),
            "allowed_amount": col("amounts")[index],
        }
        for index, pct in enumerate(percentiles)
    )
    return group_stats.select("encounter_type", "start_year", percentile_rows)


def find_heavy_hitter_patients(
    tables: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find the patient ids that account for at least ``min_share`` of a table's rows with a non-null id.

    The sketch never undercounts, so there are no false negatives; ids just below the threshold may also appear.
    """
    ids = union_with_source(
        {source: df.select(patient_key()).dropna() for source, df in tables.items()},
        "source",
    )
    max_tracked = lit(MAX_TRACKED_IDS)
    top_k = lit(min(math.ceil(2 / min_share), MAX_TRACKED_IDS))
    sketches = (
        ids.withColumn("lane", pmod(spark_partition_id(), lit(MERGE_BUCKETS)))
        .groupBy("source", "lane")
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("patient_id"), max_tracked
            ).alias("sketch"),
        )
        .groupBy("source")
        .agg(
            F.sum("rows").alias("rows"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    top_patients = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    return (
        sketches.select(
            "source", "rows", top_patients.alias("patient_id", "row_estimate")
        )
        .where(col("row_estimate") / col("rows") >= min_share)
        .drop("rows")
    )


def approx_medication_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store patient sketches for each medication, and estimate distinct patient counts from them."""
    table = Warehouse(spark, output_dir).table("medication_patient_sketches")
    table.append(build_patient_sketches(read_table(spark, data_dir, "medications")))
    return estimate_patients(table.read())


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost percentiles per encounter type and year."""
    return estimate_cost_percentiles(read_table(spark, data_dir, "encounters"))


def approx_heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy-hitter ids in each source, such as shared accounts, before they inflate the wide table."""
    return find_heavy_hitter_patients(
        read_sources(spark, data_dir).by_name(
            "medications", "encounters", "conditions", "symptoms"
        )
    )
