"""Tests for DataFrame reshaping, duplicate counting and deduplication."""

import math

import pytest
from pyspark.sql.functions import col, lit, nullif

from caremill.operators.duplicates import (
    summarize_duplicates,
    deduplicate_by_max,
    deduplicate_by_min,
    find_new_rows,
)
from caremill.operators.frames import (
    create_literal_df,
    move_column,
    rename_columns,
    union_by_name,
    vocabulary,
)
from caremill.session import session_settings
from tests.comparing import assert_same_rows


def test_rename_columns_ignores_case_and_missing_columns(spark):
    df = create_literal_df(spark, [], "SSN string, other string")
    assert rename_columns(df, {"ssn": "number", "absent": "x"}).columns == [
        "number",
        "other",
    ]


def test_rename_columns_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="same name: b"):
        rename_columns(create_literal_df(spark, [], "a int, B int"), {"a": "b"})


@pytest.mark.parametrize(("position", "order"), [(0, "cab"), (1, "acb"), (14, "abc")])
def test_move_column_inserts_at_position_or_last_if_out_of_range(
    spark, position, order
):
    assert move_column(
        create_literal_df(spark, [], "a int, b int, c int"), "c", position
    ).columns == list(order)


def test_union_aligns_columns_by_name(spark):
    dfs = [
        create_literal_df(spark, [(1, 2)], "a int, b int"),
        create_literal_df(spark, [(3, 4)], "c int, a int"),
    ]
    assert_same_rows(union_by_name(dfs), [(1, 2, None), (4, None, 3)])


def test_vocabulary_raises_when_exceeding_pivot_max_values(spark):
    with session_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        assert vocabulary(spark.range(9), nullif(col("id") % 4, lit(0))) == [1, 2, 3]
        with pytest.raises(ValueError, match="more than 3"):
            vocabulary(spark.range(4), col("id"))


def test_repeated_nulls_and_nans_count_as_duplicates(spark):
    rows = [("a", 1.0)] * 3 + [(None, math.nan)] * 2 + [("", math.nan), ("A", 1.0)]
    assert_same_rows(
        summarize_duplicates(
            create_literal_df(spark, rows, "text string, number double")
        ),
        [(7, 4, 3, 2)],
    )


def test_deduplicate_keeps_all_values_from_selected_row(spark):
    records = [
        ("k", 1, None, "z"),
        ("k", 2, "a", None),
        (None, 5, "b", "y"),
        (None, 4, "c", "x"),
    ]
    df = create_literal_df(
        spark, records, "key string, rank int, `odd.name` string, other string"
    )
    assert_same_rows(
        deduplicate_by_min(df, ["key"], col("rank")), [records[0], records[3]]
    )
    assert_same_rows(
        deduplicate_by_max(df, ["key"], col("rank")), [records[1], records[2]]
    )


def test_find_new_rows_handles_hash_collisions(spark, as_if_large):
    # Hashing skips nulls, so ("x", None) and (None, "x") collide.
    existing_df = create_literal_df(
        spark, [("x", None)] * 50 + [(None, None)], "a string, b string"
    )
    incoming_df = create_literal_df(
        spark,
        [("x", None), (None, "x"), (None, "x"), (None, None)],
        "a string, b string",
    )
    assert_same_rows(find_new_rows(incoming_df, existing_df), [(None, "x")])
