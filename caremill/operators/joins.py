"""Equi-joins that salt hot keys to spread them across many tasks.

Adaptive query execution (AQE) can only split the preserved side of an outer join, and only when both
sides come directly from a shuffle. It cannot handle skew such as a shared walk-in account on the
right of a left join, or a placeholder number joined to its own count. These joins therefore count
rows per key first and give each hot key a salt grid, with one axis per side. A row is assigned one
slice of its own axis and replicated along the others, so each combination of rows is joined in
exactly one cell (the "shares" scheme of Afrati and Ullman, 2010). All other keys have a single
cell, and the result always equals that of the plain join.

The count is an eager Spark job that runs when the join is declared. It is skipped if a side is small
enough to broadcast and has few rows per key. Lookup joins estimate it from a sample, which affects
only the partitioning, never the result.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from caremill.functions.names import named
from caremill.functions.numbers import floor_div
from caremill.operators.frames import union_by_name

ROWS_PER_SLICE_SETTING = "spark.caremill.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
# Caps the broadcast list of hot keys. Any key past the cap is smaller than all listed keys, so it
# accounts for under a ten-thousandth of the work and is joined without salting.
MAX_HOT_KEYS = 10_000
MAX_CELLS_PER_KEY = 65_536
MAX_PARTITIONS = 200_000
SLICES_PER_TASK = 20
# A broadcast side with at most this many rows per key cannot overload the task that holds a hot key.
FEW_ROWS_PER_KEY = 16
# Target number of sampled rows per slice when estimating key counts.
SIGHTINGS_PER_SLICE = 200
# Maximum Bloom filter size in 64-bit words, regardless of key count. Each key sets bits in a single word.
FILTER_WORDS = 1 << 18
FILTER_BITS_PER_KEY = 3


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_equal: bool = False,
) -> DataFrame:
    """Join on same-named keys, keeping one copy of each key column. ``nulls_equal`` makes the join null-safe."""
    if not nulls_equal:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with at most a few rows per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if _fits_broadcast(table):
        return join_on(rows, table, keys, how, nulls_equal)
    return prepare_lookup(rows, keys, how, nulls_equal)(table)


def prepare_lookup(
    rows: DataFrame, keys: Sequence[str], how: str = "left", nulls_equal: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Detect hot keys in ``rows`` and return a lookup join function that ignores the table's size estimate."""
    salt_grids = _build_lookup_salt_grids(rows, keys)
    return lambda table: _salted_join(rows, table, salt_grids, keys, how, nulls_equal)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], how: str = "left"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins materialized ``rows`` to successive lookup tables, shuffling only the tables.

    Until the context exits, ``rows`` stay cached, partitioned and sorted by key, spilling to disk if needed.
    """
    salt_grids = _build_lookup_salt_grids(rows, keys)
    num_partitions = estimate_partition_count(rows.sparkSession, rows.count())
    partition_cols = [*keys] if salt_grids is None else [*keys, "_cell"]

    def salt_and_repartition(side: DataFrame, index: int) -> DataFrame:
        salted = (
            side
            if salt_grids is None
            else _add_salt([side, side], salt_grids, keys)[index]
        )
        return salted.repartition(num_partitions, *partition_cols)

    def join_table(table: DataFrame) -> DataFrame:
        sides = [cached, salt_and_repartition(table, 1).hint("merge")]
        return (
            join_on(*sides, keys, how)
            if salt_grids is None
            else _join_sides(sides, keys, how)
        )

    cached = (
        salt_and_repartition(rows, 0).sortWithinPartitions(*partition_cols).persist()
    )
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached.count()
        yield join_table
    finally:
        cached.unpersist()


def lookup_join_many(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "left",
    keep: bool = True,
) -> DataFrame:
    """Join ``rows`` to several lookup ``tables``, keyed by join column. Drop each join column unless ``keep`` is set.

    Hot keys are detected on the original ``rows``, so detection does not recompute any of the joins.
    """
    joined = rows
    for key, table in tables.items():
        salt_grids = (
            None if _fits_broadcast(table) else _build_lookup_salt_grids(rows, [key])
        )
        joined = _salted_join(joined, table, salt_grids, [key], how)
        joined = joined if keep else joined.drop(key)
    return joined


def selective_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
    nulls_equal: bool = False,
) -> DataFrame:
    """Run a ``left_semi`` or ``inner`` lookup where few ``rows`` match, dropping most others before the shuffle."""
    candidates, _ = split_by_bloom_filter(rows, table, keys)
    return lookup_join(candidates, table, keys, how, nulls_equal)


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``table``. False positives are possible, so follow with an exact join."""
    if _should_use_bloom_filter(rows, table, keys):
        return split_by_bloom_filter(rows, table, keys)[0]
    return lookup_join(rows, table, keys, "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``table`` and those whose key definitely is not.

    Uses a broadcast Bloom filter, so ``rows`` are not shuffled. More keys only raise the false positive
    rate. If ``table`` itself can be broadcast, the filter has no benefit and all rows are candidates.
    """
    if not _should_use_bloom_filter(rows, table, keys):
        return rows, rows.limit(0)
    hashes = [
        xxhash64(*map(named, keys), lit(seed))
        for seed in range(FILTER_BITS_PER_KEY + 1)
    ]
    word_index = pmod(hashes[0], lit(FILTER_WORDS))
    bit_positions = [pmod(key_hash, lit(64)).cast("int") for key_hash in hashes[1:]]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = broadcast(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``inner`` join that handles hot keys on either or both sides."""
    sides = [left, right.dropna(subset=list(keys))]
    if (
        _fits_broadcast(right)
        and sides[1]
        .groupBy(*keys)
        .count()
        .where(col("count") > FEW_ROWS_PER_KEY)
        .isEmpty()
    ):
        return join_on(left, right, keys, how)
    hot, output_rows = _compute_join_stats(sides, keys)
    if not hot.num_rows:
        return join_on(left, right, keys, how)
    if any(min(sizes) > 1 for sizes in hot["_sizes"].to_pylist()):
        return _repartition_and_join(sides, keys, how, hot, output_rows)
    return _join_sides(
        _add_salt(sides, _build_salt_grids(left.sparkSession, hot, sides=2), keys),
        keys,
        how,
    )


def fan_out_join(
    left: DataFrame, right_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join several tables on one key, when the result is far larger than the inputs.

    Pass the table with the most rows per key last to keep intermediate results small. Each side
    is packed into one struct, which a join copies as a unit instead of column by column.
    """
    sides = [left, *(right.dropna(subset=list(keys)) for right in right_dfs)]
    packed = [
        side.select(
            *keys, struct(*map(named, side.drop(*keys).columns)).alias(f"_row_{index}")
        )
        for index, side in enumerate(sides)
    ]
    joined = _repartition_and_join(
        packed, keys, "left", *_compute_join_stats(sides, keys)
    )
    return joined.select(*keys, *[f"_row_{index}.*" for index in range(len(sides))])


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed rows and hot-key rows. The latter is ``None`` if no key is hot."""
    hot = _estimate_hot_keys(rows, keys)
    if not hot.num_rows:
        return rows, None
    hot_keys_df = broadcast(rows.sparkSession.createDataFrame(hot.select(list(keys))))
    return (
        join_on(rows, hot_keys_df, keys, "left_anti", nulls_equal=True),
        join_on(rows, hot_keys_df, keys, "left_semi", nulls_equal=True),
    )


def estimate_partition_count(spark: SparkSession, output_rows: float) -> int:
    """Estimate the partition count of a fan-out stage from its output, since Spark would size it by its input."""
    num_partitions = math.ceil(output_rows / (rows_per_slice(spark) * SLICES_PER_TASK))
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism), MAX_PARTITIONS
    )


def rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key or group assigned to a single task."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, so a join needs no shuffle."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _should_use_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether a join would shuffle and equal keys hash equally, which needs matching types and no collation."""
    left_types, right_types = (
        [dtype for _, dtype in side.select(*map(named, keys)).dtypes]
        for side in (rows, table)
    )
    return (
        left_types == right_types
        and not any("collate" in dtype for dtype in left_types)
        and not _fits_broadcast(table)
    )


def _compute_key_sizes(
    sides: Sequence[DataFrame], keys: Sequence[str], weight: int = 1
) -> DataFrame:
    """Compute each key's row count per side (``_sizes``) and its join output row count (``_work``).

    A key missing from the first side produces no output, so its work is just the rows shuffled.
    """
    tagged = union_by_name(
        side.select(*keys, lit(index).alias("_side"))
        for index, side in enumerate(sides)
    )
    sizes = [count_if(col("_side") == index) * weight for index in range(len(sides))]
    join_cardinality = reduce(
        operator.mul, [greatest(size, lit(1)).cast("double") for size in sizes]
    )
    work = when(sizes[0] > 0, join_cardinality).otherwise(sum(sizes))
    return tagged.groupBy(*keys).agg(array(*sizes).alias("_sizes"), work.alias("_work"))


def _top_hot_keys(key_sizes: DataFrame) -> DataFrame:
    hot = key_sizes.where(col("_work") > rows_per_slice(key_sizes.sparkSession))
    return hot.orderBy(desc("_work")).limit(MAX_HOT_KEYS)


def _estimate_hot_keys(rows: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Estimate the hot keys of one table from a sample, which keeps the shuffle small."""
    sample_weight = max(rows_per_slice(rows.sparkSession) // SIGHTINGS_PER_SLICE, 1)
    sampled = rows.select(*keys).sample(1 / sample_weight, seed=0)
    return _top_hot_keys(
        _compute_key_sizes([sampled], keys, weight=sample_weight)
    ).toArrow()


def _compute_join_stats(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> tuple[pa.Table, float]:
    """Return the hot keys and the total output size, using a single shuffle of the key columns."""
    key_sizes = _compute_key_sizes(sides, keys)
    stats = union_by_name(
        [_top_hot_keys(key_sizes), key_sizes.agg(F.sum("_work").alias("_output"))]
    ).toArrow()
    hot = stats.filter(stats["_work"].is_valid()).drop_columns("_output")
    return hot, pc.sum(stats["_output"], min_count=0).as_py()


def _compute_salt_counts(sizes: Sequence[int], max_rows: int) -> list[int]:
    """Return a key's salt count per side, halving the largest slice until a cell yields at most ``max_rows``."""
    if not sizes[0]:
        return [0] * len(sizes)
    salt_counts = [1] * len(sizes)
    slice_sizes = [max(size, 1) for size in sizes]
    while (
        math.prod(slice_sizes) > max_rows and math.prod(salt_counts) < MAX_CELLS_PER_KEY
    ):
        largest_side = slice_sizes.index(max(slice_sizes))
        salt_counts[largest_side] *= 2
        slice_sizes[largest_side] = math.ceil(slice_sizes[largest_side] / 2)
    return salt_counts


def _build_salt_grids(
    spark: SparkSession, hot: pa.Table, sides: int
) -> DataFrame | None:
    """Return the hot keys with their salt count per side (``_slices``). Sides without row counts are not split."""
    if not hot.num_rows:
        return None
    max_rows = rows_per_slice(spark)
    salt_counts = [
        _compute_salt_counts(sizes + [1] * (sides - len(sizes)), max_rows)
        for sizes in hot["_sizes"].to_pylist()
    ]
    keys = hot.drop_columns(["_sizes", "_work"])
    return spark.createDataFrame(
        keys.append_column("_slices", pa.array(salt_counts, pa.list_(pa.int64())))
    )


def _build_lookup_salt_grids(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    return (
        None
        if _fits_broadcast(rows)
        else _build_salt_grids(
            rows.sparkSession, _estimate_hot_keys(rows, keys), sides=2
        )
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    salt_grids: DataFrame | None,
    keys: Sequence[str],
    how: str,
    nulls_equal: bool = False,
) -> DataFrame:
    if salt_grids is None:
        return join_on(rows, table, keys, how, nulls_equal)
    return _join_sides(
        _add_salt([rows, table], salt_grids, keys), keys, how, nulls_equal
    )


def _add_salt(
    sides: Sequence[DataFrame],
    salt_grids: DataFrame,
    keys: Sequence[str],
    by_content: bool = False,
) -> list[DataFrame]:
    """Salt each side, replicating every row once per grid ``_cell`` in which it is joined.

    The salt is derived from the row's input partition and, with ``by_content``, its values.
    This spreads even identical rows and, unlike a random salt, is stable across task retries.
    A hot key missing from the first side cannot match anything, so its rows are dropped.
    """
    salt_counts = [
        coalesce(col("_slices")[index], lit(1)) for index in range(len(sides))
    ]
    salted = []
    for index, side in enumerate(sides):
        salt = spark_partition_id()
        if by_content:
            salt = xxhash64(salt, *map(named, side.columns))
        salt_count = salt_counts[index]
        stride = reduce(operator.mul, salt_counts[:index], lit(1))
        num_replicas = reduce(operator.mul, salt_counts[index + 1 :], stride)
        replica_index = col("_copy")
        cell = replica_index % stride + stride * (
            col("_slice") + salt_count * floor_div(replica_index, stride)
        )
        salted.append(
            join_on(side, broadcast(salt_grids), keys, "left", nulls_equal=True)
            .where(salt_count > 0)
            .withColumn(
                "_slice", when(salt_count > 1, pmod(salt, salt_count)).otherwise(0)
            )
            .withColumn("_copy", explode(sequence(lit(0), num_replicas - 1)))
            .withColumn("_cell", cell)
            .drop("_slice", "_copy")
        )
    return salted


def _repartition_and_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    how: str,
    hot: pa.Table,
    output_rows: float,
) -> DataFrame:
    """Shuffle each side once into partitions sized by output rows, then join them.

    The partition count is explicit because AQE only sees input bytes and would coalesce the partitions.
    """
    spark = sides[0].sparkSession
    salt_grids = _build_salt_grids(spark, hot, len(sides))
    num_partitions = estimate_partition_count(spark, output_rows)
    if salt_grids is None:
        shuffled = [
            side.repartition(num_partitions, *keys).hint("merge") for side in sides
        ]
        return reduce(lambda joined, side: join_on(joined, side, keys, how), shuffled)
    salted = _add_salt(sides, salt_grids, keys, by_content=True)
    return _join_sides(
        [
            side.repartition(num_partitions, *keys, "_cell").hint("merge")
            for side in salted
        ],
        keys,
        how,
    )


def _join_sides(
    sides: Sequence[DataFrame], keys: Sequence[str], how: str, nulls_equal: bool = False
) -> DataFrame:
    joined = sides[0]
    for index, side in enumerate(sides[1:], start=1):
        flagged = side.drop("_slices").withColumn("_matched", lit(True))
        joined = join_on(joined, flagged, [*keys, "_cell"], how, nulls_equal)
        if how == "left":
            # A side is only split for keys it contains, so an empty slice must not add null-padded rows.
            is_unsplit = coalesce(col("_slices")[index], lit(1)) == 1
            joined = joined.where(col("_matched").isNotNull() | is_unsplit)
        joined = joined.drop("_matched")
    return joined.drop("_slices", "_cell")
