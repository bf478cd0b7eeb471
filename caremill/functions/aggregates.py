"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from caremill.functions.names import as_column


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero instead of null if none match."""
    value = as_column(value)
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def sorted_set(value: Column | str) -> Column:
    """Collect the distinct non-null values in ascending order. Intended for low-cardinality columns."""
    return sort_array(collect_set(value))


def nulls_last(*col_names: str) -> Column:
    """Build a sort key over the given columns that orders nulls last."""
    return struct(
        *[
            field
            for name in col_names
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        ]
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null mode from pre-aggregated value counts, breaking ties by smallest value."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), sort_key))["value"]
