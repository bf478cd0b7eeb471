"""An exact similarity self-join of strings within an edit distance of two.

Blocking avoids an all-pairs comparison. Two edits leave one of a string's three segments intact, so
only strings that share a segment at a compatible position are candidates (Pass-Join: Li, Deng, Wang
and Feng, 2011). A frequent segment, such as a common first name, would still pair all strings that
share it. Those strings are instead matched on their variants with up to two characters deleted,
which needs more keys per string but only pairs near-duplicates. Strings too long for that have the
shared segment removed, which preserves their edits, and the remainder is segmented again. None of
these strategies produces false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    xxhash64,
)

from caremill.operators.frames import union_by_name
from caremill.operators.joins import lookup_join, estimate_partition_count, skew_join
from caremill.storage import materialize

MAX_EDITS = 2
SEGMENTS = MAX_EDITS + 1
# The number of deletion keys grows quadratically with string length.
LONGEST_TEXT_FOR_DELETIONS = 120


def find_similar_pairs(
    rows: DataFrame, block_cols: Sequence[str], text: str, hot_key_threshold: int = 64
) -> DataFrame:
    """Find all pairs of distinct strings in the same block with an edit distance of at most two.

    Returns the ``block_cols``, ``text_a`` < ``text_b`` and their Levenshtein ``distance``.
    Deletion keys are used when more than ``hot_key_threshold`` strings share a segment; the
    threshold affects only performance, never the result.
    """
    distinct_texts = (
        rows.select(*block_cols, col(text).alias("text")).dropna().distinct()
    )
    texts = materialize(distinct_texts.withColumn("core", col("text")))
    keys = [*block_cols, "key"]
    pair_dfs = []
    while not pair_dfs or not texts.isEmpty():
        indexed, probes = _explode_blocking_keys(
            texts, _segment_keys()
        ), _explode_blocking_keys(texts, _probe_keys())
        hot_keys = (
            indexed.groupBy(*keys)
            .count()
            .where(col("count") > hot_key_threshold)
            .select(*keys)
        )
        if hot_keys.isEmpty():
            pair_dfs.append(_verify_candidate_pairs(probes, indexed, block_cols))
            break
        hot_keys = materialize(hot_keys)
        pair_dfs.append(
            _verify_candidate_pairs(
                *(
                    lookup_join(side, hot_keys, keys, "left_anti")
                    for side in (probes, indexed)
                ),
                block_cols,
            )
        )
        hot_probes = materialize(lookup_join(probes, hot_keys, keys, "left_semi"))
        is_short = col("matched_length") <= LONGEST_TEXT_FOR_DELETIONS
        if not hot_probes.where(is_short).isEmpty():
            variants = _explode_deletion_keys(
                materialize(
                    hot_probes.where(is_short).select(*texts.columns).distinct()
                )
            )
            pair_dfs.append(_verify_candidate_pairs(variants, variants, block_cols))
        shortened = hot_probes.where(~is_short).withColumn(
            "core", overlay("core", lit(""), "begin", "size")
        )
        texts = materialize(shortened.select(*texts.columns).distinct())
    return union_by_name(pair_dfs).distinct()


def _explode_blocking_keys(texts: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return texts.withColumn("length", F.length("core")).select(
        *texts.columns, inline(array(*keys))
    )


def _segment_key(length_diff: int, segment: int, shift: int) -> Column:
    """Return the hash and span of a segment, positioned for a string ``length_diff`` shorter and offset by ``shift``."""
    length = col("length") - length_diff
    start_offset, end_offset = (
        (length * boundary / SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    start_pos = start_offset + shift + 1
    size = end_offset - start_offset
    key = xxhash64(length, lit(segment), col("core").substr(start_pos, size))
    return struct(
        key.alias("key"),
        length.alias("matched_length"),
        start_pos.alias("begin"),
        size.alias("size"),
    )


def _segment_keys() -> list[Column]:
    return [_segment_key(0, segment, 0) for segment in range(SEGMENTS)]


def _probe_keys() -> list[Column]:
    """Return the keys under which a match of equal or shorter length is indexed, including the string's own.

    Shifts are bounded because some intact segment has no more edits than segments on each side of it.
    """
    return [
        _segment_key(length_diff, segment, shift)
        for length_diff in range(MAX_EDITS + 1)
        for segment in range(SEGMENTS)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
    ]


def _explode_deletion_keys(texts: DataFrame) -> DataFrame:
    """Key each string by its ``core`` and by every variant of it with one or two characters deleted."""

    def delete_char(text: Column, position: Column) -> Column:
        return overlay(text, lit(""), position, 1)

    first_pos = col("first")
    length = F.length("core")
    key_count = texts.agg(F.sum(length * length / 2)).first()[0]
    # Deleting at a position past the end is a no-op.
    return materialize(
        texts.repartition(
            estimate_partition_count(texts.sparkSession, key_count), *texts.columns
        )
        .withColumn("first", explode(sequence(lit(1), length + 1)))
        .withColumn("shortened", delete_char(col("core"), first_pos))
        .withColumn("second", explode(sequence(first_pos, greatest(first_pos, length))))
        .select(
            *texts.columns,
            xxhash64(delete_char(col("shortened"), col("second"))).alias("key"),
        )
    )


def _verify_candidate_pairs(
    probes: DataFrame, indexed: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    # Force a sort-merge join: Spark estimates an exploded table at its source's size and could wrongly broadcast it.
    right = indexed.select("key", *block_cols, col("text").alias("other")).hint("merge")
    candidates = skew_join(
        probes.select("key", *block_cols, "text").hint("merge"),
        right,
        ["key", *block_cols],
        "inner",
    )
    return (
        candidates.where(col("text") != col("other"))
        .select(
            *block_cols,
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
            levenshtein("text", "other", MAX_EDITS).alias("distance"),
        )
        .where(col("distance") > 0)
    )
