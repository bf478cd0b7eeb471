"""DataFrame helpers for renaming and reordering columns, unions and small literal tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremill.functions.names import named


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, ignoring case. Unmapped columns keep their names.

    Raises ``ValueError`` if the result would have duplicate column names, which no sink could store.
    """
    by_lower_name = {old.lower(): new for old, new in new_names.items()}
    names = [by_lower_name.get(name.lower(), name) for name in df.columns]
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"Renaming gives several columns the same name: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def move_column(df: DataFrame, name: str, position: int) -> DataFrame:
    """Move a column to the zero-based ``position``, or to the end if that is past the last column."""
    order = [column for column in df.columns if column != name]
    order.insert(position, name)
    return df.select(*map(named, order))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Like ``union_by_name``, but prepend ``source_column`` with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(source_column), "*") for name, df in dfs.items()
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in another DataFrame's plan."""
    return df.agg(F.count("*")).scalar()


def inline_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator that explodes each input row into one row per record of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or names, embedded in the query plan so its size is known."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def vocabulary(df: DataFrame, column: Column) -> list[Any]:
    """Collect the distinct non-null values in ascending order, for use as pivot columns or class labels.

    Raises ``ValueError`` if there are more than ``spark.sql.pivotMaxValues``, without collecting them all.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.select(column.alias("value")).distinct().dropna().take(max_values + 1)
    if len(rows) > max_values:
        raise ValueError(
            f"Found more than {max_values} distinct values; see spark.sql.pivotMaxValues."
        )
    return sorted(row.value for row in rows)
