"""Tests that skew-aware joins match plain joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from caremill.analytics import identity
from caremill.operators import joins
from caremill.operators.frames import create_literal_df
from caremill.plans.standardize import standard_patients
from caremill.session import session_settings
from caremill.storage import materialize
from tests.comparing import assert_same_rows
from tests.rows import raw

pytestmark = pytest.mark.usefixtures("as_if_large")


def side(spark, value_col, key_counts):
    """Build a DataFrame with the given row count per key. Values repeat, so it contains duplicate rows."""
    rows = [(key, i % 7) for key, count in key_counts.items() for i in range(count)]
    random.Random(0).shuffle(rows)
    return create_literal_df(spark, rows, f"key string, {value_col} int")


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("nulls_equal", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how, nulls_equal):
    df = side(
        spark,
        "value",
        {"hot": 90, "hot and unknown": 50, None: 60, "rare": 2, "unknown": 1},
    )
    lookup_df = side(spark, "found", {"hot": 2, None: 1, "rare": 1, "unused": 1})
    expected = joins.join_on(df, lookup_df, ["key"], how, nulls_equal)
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["key"], how, nulls_equal), expected
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_handles_hot_keys_on_either_or_both_sides(spark, how):
    left = side(
        spark,
        "a",
        {"left": 80, "right": 1, "both": 30, "only left": 45, None: 40, "rare": 1},
    )
    right = side(
        spark,
        "b",
        {"left": 1, "right": 80, "both": 30, "only right": 45, None: 40, "rare": 2},
    )
    assert_same_rows(
        joins.skew_join(left, right, ["key"], how), left.join(right, "key", how)
    )


def test_empty_salt_buckets_add_no_null_padded_rows(spark):
    left = side(spark, "a", {"hot": 1})
    duplicates_df = create_literal_df(
        spark, [("hot", 1)] * 500, "key string, b int"
    ).coalesce(1)
    assert_same_rows(
        joins.skew_join(left, duplicates_df, ["key"]), [("hot", 0, 1)] * 500
    )


def test_fan_out_join_matches_chained_left_joins(spark):
    left = side(spark, "a", {"all": 3, "middle": 1, "none": 30, None: 25, "rare": 1})
    right_dfs = [
        side(spark, "b", {"all": 9, "rare": 2, "stray": 40, None: 30}),
        side(spark, "c", {"all": 11, "middle": 70}),
        side(spark, "d", {"all": 4, "middle": 1, "rare": 2}),
    ]
    expected = (
        left.join(right_dfs[0], "key", "left")
        .join(right_dfs[1], "key", "left")
        .join(right_dfs[2], "key", "left")
    )
    assert_same_rows(joins.fan_out_join(left, right_dfs, ["key"]), expected)


def test_hot_key_missing_from_left_is_excluded_from_salting_and_size_estimate(spark):
    left = side(spark, "a", {"known": 1})
    right_dfs = [side(spark, name, {"dangling": 3000, "known": 1}) for name in "bc"]
    hot_keys, output_rows = joins._compute_join_stats([left, *right_dfs], ["key"])
    salted_dfs = joins._add_salt(
        [left, *right_dfs], joins._build_salt_grids(spark, hot_keys, sides=3), ["key"]
    )
    assert [df.count() for df in salted_dfs] == [1, 1, 1] and output_rows < 10_000
    assert_same_rows(joins.fan_out_join(left, right_dfs, ["key"]), [("known", 0, 0, 0)])


def test_hot_keys_beyond_limit_are_joined_unsalted(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    left = side(spark, "a", {"x": 9, "y": 8, "z": 7})
    right = side(spark, "b", {"x": 9, "y": 8, "z": 7})
    assert_same_rows(
        joins.skew_join(left, right, ["key"]), left.join(right, "key", "left")
    )


def make_single_key_df(spark, value_col, num_rows, files):
    """Build a single-key DataFrame, materialized so the optimizer cannot treat the key as a constant."""
    df = spark.range(num_rows, numPartitions=files)
    return materialize(df.select(lit("hot").alias("key"), col("id").alias(value_col)))


def test_hot_key_is_distributed_across_partitions(spark):
    df = make_single_key_df(spark, "a", 40_000, files=32)
    lookup_df = side(spark, "found", {"hot": 1, "other": 1})
    settings = {
        joins.ROWS_PER_SLICE_SETTING: "1000",
        "spark.sql.files.minPartitionNum": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert get_max_partition_fraction(df.join(lookup_df, "key")) == 1
        assert (
            get_max_partition_fraction(joins.lookup_join(df, lookup_df, ["key"])) < 0.4
        )
        assert get_max_partition_fraction(joins.skew_join(lookup_df, df, ["key"])) < 0.4


def test_high_fan_out_key_is_distributed_from_single_small_file(spark):
    dfs = [make_single_key_df(spark, name, 60, files=1) for name in "abc"]
    assert (
        get_max_partition_fraction(joins.fan_out_join(dfs[0], dfs[1:], ["key"])) < 0.4
    )
    assert get_max_partition_fraction(joins.skew_join(dfs[0], dfs[1], ["key"])) < 0.4


def test_duplicate_names_and_ids_are_distributed_even_below_broadcast_threshold(
    spark, monkeypatch
):
    defaults = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        joins.ROWS_PER_SLICE_SETTING: "100000",
    }
    max_fractions = []

    def skew_join_spy(*args):
        joined_df = joins.skew_join(*args)
        max_fractions.append(get_max_partition_fraction(joined_df))
        return joined_df

    monkeypatch.setattr(identity, "skew_join", skew_join_spy)
    with session_settings(spark, defaults):
        patients = materialize(
            raw(
                spark,
                "patients",
                [{"patient_id": "p", "zip": str(n)} for n in range(3000)],
            ).coalesce(1)
        )
        genders = materialize(
            raw(spark, "patient_gender", [{"id": "P", "gender": "F"}] * 3000).coalesce(
                1
            )
        )
        assert get_max_partition_fraction(standard_patients(patients, genders)) < 0.4
        same_name_rows = [
            {"patient_id": str(n), "first": "Ada", "last": "Lee", "birthdate": "1990"}
            for n in range(3000)
        ]
        identity.find_similar_patients(raw(spark, "patients", same_name_rows))
        assert max_fractions[-1] < 0.4


def test_split_hot_keys_preserves_all_rows(spark):
    regular_df, hot_df = joins.split_hot_keys(
        side(spark, "value", {"hot": 30, None: 25, "rare": 3}), ["key"]
    )
    assert_same_rows(regular_df.groupBy("key").count(), [("rare", 3)])
    assert_same_rows(hot_df.groupBy("key").count(), [("hot", 30), (None, 25)])
    assert joins.split_hot_keys(regular_df, ["key"])[1] is None


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
@pytest.mark.parametrize(
    ("how", "nulls_equal"), [("left_semi", True), ("inner", False)]
)
def test_selective_lookup_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words, how, nulls_equal
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = side(spark, "left", {None: 30, "hot": 50, **{f"k{n}": 2 for n in range(200)}})
    lookup_df = side(
        spark, "right", {None: 1, "hot": 1, **{f"k{n}": 1 for n in range(0, 300, 9)}}
    )
    expected = joins.join_on(df, lookup_df, ["key"], how, nulls_equal)
    assert_same_rows(
        joins.selective_lookup_join(df, lookup_df, ["key"], how, nulls_equal), expected
    )


def test_selective_lookup_matches_keys_of_different_types(spark):
    df = create_literal_df(spark, [(1,), (2,)], "key int")
    lookup_df = create_literal_df(spark, [(2,)], "key bigint")
    assert_same_rows(joins.selective_lookup_join(df, lookup_df, ["key"]), [(2,)])
