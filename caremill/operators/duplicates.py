"""Duplicate counting and deduplication.

These operators use aggregations, so each task combines its duplicates before the shuffle and
heavily duplicated rows do not cause skew. Nulls compare as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, xxhash64

from caremill.functions.aggregates import total
from caremill.functions.names import named
from caremill.operators.joins import join_on, lookup_join
from caremill.storage import materialize


def count_rows_by_key(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return each distinct value of ``keys`` (all columns by default) with its row count as ``copies``."""
    return df.groupBy(*map(named, keys or df.columns)).agg(count("*").alias("copies"))


def summarize_duplicates(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return one row counting total rows, distinct rows, duplicates beyond the first, and duplicate groups."""
    copies = col("copies")
    return count_rows_by_key(df, keys).agg(
        total(copies).alias("total_rows"),
        count("*").alias("distinct_rows"),
        total(copies - 1).alias("duplicate_rows"),
        count_if(copies > 1).alias("duplicate_groups"),
    )


def deduplicate_by_min(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Keep the row with the lowest ``rank`` per key. Ties are broken deterministically by row content."""
    return _deduplicate_by(df, keys, F.min(_ranked_row_struct(df, keys, rank)))


def deduplicate_by_max(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Keep the row with the highest ``rank`` per key. Also supports streaming DataFrames."""
    return _deduplicate_by(df, keys, F.max(_ranked_row_struct(df, keys, rank)))


def _ranked_row_struct(df: DataFrame, keys: Sequence[str], rank: Column) -> Column:
    return struct(
        rank.alias("_rank"), *[named(name) for name in df.columns if name not in keys]
    )


def _deduplicate_by(df: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    deduplicated = df.groupBy(*keys).agg(agg_expr.alias("_kept"))
    return deduplicated.select(*keys, "_kept.*").select(*map(named, df.columns))


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in the much larger ``existing`` table.

    A semi join on row hashes prefilters the existing table, so it is scanned but only candidate
    matches are shuffled. The final anti join compares every column.
    """
    names = incoming.columns
    columns = [named(name) for name in names]
    distinct_incoming = materialize(incoming.distinct())
    incoming_hashes = distinct_incoming.select(xxhash64(*columns).alias("_hash"))
    hashed_existing = existing.select(*columns, xxhash64(*columns).alias("_hash"))
    candidates = (
        lookup_join(hashed_existing, incoming_hashes, ["_hash"], "left_semi")
        .drop("_hash")
        .distinct()
    )
    return join_on(distinct_incoming, candidates, names, "left_anti", nulls_equal=True)
