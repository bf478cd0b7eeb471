"""Lag, lead, running totals and exact quantiles within groups of any size.

A plain window sorts each group in a single task. Here each group is range-bucketed by its sort order.
Windows run within each bucket, and only one or two rows per bucket reach the group-level window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from caremill.functions.aggregates import total
from caremill.functions.numbers import ceil_div
from caremill.operators.joins import join_on, split_hot_keys

# Log-scale buckets per factor of e, which makes each about 0.4% wide.
_MAGNITUDE_BUCKETS = 256


@dataclass(frozen=True)
class BucketedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, which must be unique within a group.

    ``bucket`` is a coarse value that is non-decreasing in the sort order, such as a timestamp's date.
    Without it the methods use plain windows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    bucket: Column | None = None

    def with_previous(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``value_col`` as ``output_col``; null for the first row of a group."""
        return self._with_neighbour(df, value_col, output_col, lag)

    def with_next(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the next row's ``value_col`` as ``output_col``; null for the last row of a group."""
        return self._with_neighbour(df, value_col, output_col, lead)

    def with_places(self, df: DataFrame, weight: Column | None = None) -> DataFrame:
        """Add the inclusive running total of ``weight`` as ``place`` and the group total as ``group_size``.

        Without a ``weight`` every row counts once, so ``place`` is the row number.
        """
        weight = lit(1) if weight is None else weight
        group_window = Window.partitionBy(*self.keys)
        if self.bucket is None:
            running_window = group_window.orderBy(*self.order).rowsBetween(
                Window.unboundedPreceding, 0
            )
            return df.withColumns(
                {
                    "place": F.sum(weight).over(running_window),
                    "group_size": F.sum(weight).over(group_window),
                }
            )
        bucket_keys = [*self.keys, "_bucket"]
        bucketed = df.withColumn("_bucket", self.bucket)
        offsets = (
            bucketed.groupBy(*bucket_keys)
            .agg(total(weight).alias("_weight"))
            .select(
                *bucket_keys,
                (
                    F.sum("_weight").over(group_window.orderBy("_bucket"))
                    - col("_weight")
                ).alias("_offset"),
                F.sum("_weight").over(group_window).alias("group_size"),
            )
        )
        running_window = (
            Window.partitionBy(*bucket_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_totals = bucketed.withColumn(
            "place", F.sum(weight).over(running_window)
        )
        return (
            join_on(running_totals, offsets, bucket_keys, "inner", nulls_equal=True)
            .withColumn("place", col("place") + col("_offset"))
            .drop("_bucket", "_offset")
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        offset_fn: Callable[[Column | str], Column],
    ) -> DataFrame:
        if self.bucket is None:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumn(output_col, offset_fn(value_col).over(group_window))
        bucket_window = Window.partitionBy(*self.keys, "_bucket").orderBy(*self.order)
        is_interior = lag(lit(True)).over(bucket_window) & lead(lit(True)).over(
            bucket_window
        )
        # The first and last rows of all buckets share the null _lane partition; other rows stay in their bucket's.
        boundary_window = Window.partitionBy(*self.keys, "_lane").orderBy(*self.order)
        return (
            df.withColumn("_bucket", self.bucket)
            .withColumns(
                {
                    "_near": offset_fn(value_col).over(bucket_window),
                    "_has_near": offset_fn(lit(True)).over(bucket_window),
                    "_lane": when(is_interior, struct("_bucket")),
                }
            )
            .withColumn(
                output_col,
                when(col("_has_near"), col("_near")).otherwise(
                    offset_fn(value_col).over(boundary_window)
                ),
            )
            .drop("_bucket", "_near", "_has_near", "_lane")
        )


def apply_skew_aware_window(
    df: DataFrame,
    window: BucketedWindow,
    transform: Callable[[DataFrame, BucketedWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with bucketed windows for hot keys and plain windows for all other keys.

    Intended for tables with many small groups, where bucketing every group would multiply the shuffles.
    """
    non_skewed_df, skewed_df = split_hot_keys(df, window.keys)
    result = transform(non_skewed_df, replace(window, bucket=None))
    return (
        result
        if skewed_df is None
        else result.unionByName(transform(skewed_df, window))
    )


def compute_value_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact distribution of a column of finite numbers within each group.

    Returns one row per group and distinct value, with its count (``copies``), its cumulative count
    in ascending order (``place``) and the ``group_size``. Buckets are log-scale, so fewer than
    400,000 cover the whole range of a double.
    """
    log_bucket = floor(
        signum(value_col)
        * log1p(F.abs(col(value_col).cast("double")))
        * _MAGNITUDE_BUCKETS
    )
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return BucketedWindow(keys, [value_col], log_bucket).with_places(
        counts, col("copies")
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate ``compute_value_distribution`` output to the value at rank ``ceil(probability * group_size)``."""
    target_rank = ceil_div(
        col("group_size") * probability.numerator, probability.denominator
    )
    return F.min(when(col("place") >= target_rank, col(value_col)))
