"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, lower, when

from caremill.analytics import estimates
from caremill.functions.parsing_sql import time_sql
from caremill.sources.tables import read_table
from tests.comparing import assert_same_rows, fetch_sql_rows

parametrize_datasets = pytest.mark.parametrize(
    "data", ["larger_data", "awkward_data", "empty_data"]
)


@parametrize_datasets
def test_approx_distinct_patients_are_within_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_counts = fetch_sql_rows(
        data_dir,
        f"""
        SELECT description, coalesce(year::VARCHAR, 'all'), count(DISTINCT lower(patient))
        FROM (SELECT *, year({time_sql("start")}) AS year FROM medications)
        WHERE year IS NOT NULL AND description IS NOT NULL AND patient IS NOT NULL
        GROUP BY description, ROLLUP (year)
        """,
    )
    actual = estimates.approx_medication_patients(spark, data_dir).collect()
    approx_counts = {
        (description, period): estimate for description, period, estimate in actual
    }
    assert len(actual) == len(exact_counts)
    assert all(
        abs(approx_counts[name, period] - count) <= max(0.05 * count, 2)
        for name, period, count in exact_counts
    )


def test_merging_sketches_does_not_double_count_patients(spark, small_data):
    sketches_df = estimates.build_patient_sketches(
        read_table(spark, small_data, "medications")
    )
    assert_same_rows(
        estimates.estimate_patients(sketches_df.union(sketches_df)),
        estimates.estimate_patients(sketches_df),
    )


@parametrize_datasets
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    groups = fetch_sql_rows(
        data_dir,
        """
        SELECT lower(encounterclass), year(start), list(total_claim_cost ORDER BY total_claim_cost)
        FROM encounters WHERE start IS NOT NULL AND isfinite(total_claim_cost) GROUP BY ALL
        """,
    )
    costs_by_group = {
        (encounter_class, year): sorted_costs
        for encounter_class, year, sorted_costs in groups
    }
    actual = estimates.approx_cost_quantiles(spark, data_dir).collect()
    assert len(actual) == len(estimates.PERCENTILES) * len(costs_by_group)
    for encounter_class, year, percentile, row_count, cost in actual:
        sorted_costs = costs_by_group[encounter_class, year]
        min_rank = bisect_left(sorted_costs, cost) + 1
        max_rank = bisect_right(sorted_costs, cost)
        tolerance = 0.001 * len(sorted_costs) + 1
        assert row_count == len(sorted_costs) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sorted_costs) * percentile / 100
            <= max_rank + tolerance
        )


def assert_heavy_hitters_found(approx_counts, exact_counts):
    total_rows = sum(exact_counts.values())
    assert {
        patient
        for patient, count in exact_counts.items()
        if count >= 0.005 * total_rows
    } <= approx_counts.keys()
    for patient, estimate in approx_counts.items():
        assert (
            exact_counts[patient] >= 0.004 * total_rows
            and abs(estimate - exact_counts[patient]) <= 0.001 * total_rows
        )


@parametrize_datasets
def test_finds_all_heavy_hitters_and_excludes_infrequent_ids(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = estimates.approx_heavy_patients(spark, data_dir).collect()
    for source in ("medications", "encounters", "conditions", "symptoms"):
        exact_counts = fetch_sql_rows(
            data_dir,
            f"SELECT lower(patient), count(*) FROM {source} WHERE patient IS NOT NULL GROUP BY 1",
        )
        assert_heavy_hitters_found(
            {row[1]: row[2] for row in actual if row.source == source},
            dict(exact_counts),
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    patient = (
        when(row_id % 3 == 0, "third")
        .when(row_id % 200 == 1, "just heavy")
        .when(row_id % 260 == 2, "light")
    )
    df = spark.range(300_000, numPartitions=12).select(
        patient.otherwise(row_id.cast("string")).alias("patient")
    )
    df = df.union(spark.range(520).select(lit("JUST HEAVY")))
    approx_counts = {
        row.patient_id: row.row_estimate
        for row in estimates.find_heavy_hitter_patients({"source": df}).collect()
    }
    assert approx_counts.keys() == {"third", "just heavy"}
    assert_heavy_hitters_found(
        approx_counts, dict(df.groupBy(lower("patient")).count().collect())
    )
