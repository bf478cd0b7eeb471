"""Corpus table readers and helpers for applying vectorised text functions in Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caremill.llm.texts import TextBatch, iter_text_batches
from caremill.operators.joins import lookup_join
from caremill.storage import ScratchSpace, distribute_package

Columns = Mapping[str, Any]

# Bytes of text processed per chunk. Intermediate arrays can use up to 100 times as much memory.
CHUNK_BYTES = 1 << 20
KEY_TYPE = "struct<id: bigint, checksum: bigint>"
# Maximum number of 8-byte document checksums to broadcast as a pre-shuffle filter.
MAX_BROADCAST_KEYS = 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_as_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def document_key() -> Column:
    """Build the join key for results. Its checksum distinguishes different texts with duplicate or null ids."""
    return struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("checksum")
    ).alias("key")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``folds``, equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``rows``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def arrow_schema(fields: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(fields))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named arrays, cast to the exact schema that Spark expects."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def apply_text_udf(
    spark: SparkSession,
    compute: Callable[[TextBatch], Columns],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``compute`` as an Arrow UDF returning a struct of ``fields`` per text. Only the text leaves the JVM."""
    distribute_package(spark)
    schema = arrow_schema(fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            to_record_batch(compute(chunk), schema).to_struct_array()
            for _, chunk in iter_text_batches(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, pa.struct(schema)).combine_chunks()

    # Mark the UDF nondeterministic so the optimiser does not inline it into downstream filters and evaluate it twice.
    return arrow_udf(process_batch, StructType.fromDDL(fields)).asNondeterministic()(
        text_as_bytes()
    )


def with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any columns of the same name."""
    name = unique_column_name(rows, "record")
    struct_df = rows.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch, TextBatch], Columns],
    fields: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``rows`` and its texts. A chunk may produce any number of rows."""
    distribute_package(rows.sparkSession)
    schema = arrow_schema(fields)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"], chunk_bytes):
                yield to_record_batch(compute(batch[row_slice], texts), schema)

    return rows.withColumn("text", text_as_bytes()).mapInArrow(
        process_partition, fields
    )


def map_groups(
    rows: DataFrame, key: str, compute: Callable[[pa.Table], Columns], fields: str
) -> DataFrame:
    """Group ``rows`` by ``key`` and apply ``compute`` to each group. The caller must keep groups small."""
    distribute_package(rows.sparkSession)
    schema = arrow_schema(fields)

    def process_group(group: pa.Table) -> pa.Table:
        columns = compute(group)
        return pa.table({name: columns[name] for name in schema.names}).cast(schema)

    return rows.groupBy(key).applyInArrow(process_group, fields)


def join_texts(keys_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join a materialised table covering a subset of keys to the ``key`` and ``text`` of all documents.

    If it has at most ``MAX_BROADCAST_KEYS`` rows, a broadcast semi-join filters the documents before the shuffle.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        checksums = broadcast(keys_df.select(col("key.checksum").alias("wanted")))
        texts = texts.join(checksums, col("key.checksum") == col("wanted"), "left_semi")
    return texts.join(keys_df, "key")


def attach_results(documents: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left-join the array column ``name`` from ``results`` by document key. Unmatched documents get an empty array."""
    key_col = unique_column_name(documents, "key")
    value_col = unique_column_name(documents, "value")
    lookup_df = results.select(col("key").alias(key_col), col(name).alias(value_col))
    joined_df = documents.withColumn(key_col, document_key()).join(
        lookup_df, key_col, "left"
    )
    return joined_df.withColumn(name, coalesce(value_col, array())).drop(
        key_col, value_col
    )


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> DataFrame:
    """Return a deterministic sample of labelled documents: ``doc_id``, ``text`` and ``label``.

    The sample is deduplicated by text and capped at ``max_rows`` rows and ``max_bytes`` of text.
    ``labels`` holds ``doc_id`` and ``label``; nulls are ignored, and the maximum label per id or text
    is used. A ``balanced`` sample draws equally from each label until its rows are exhausted.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    checksum = xxhash64(text_as_bytes()).alias("checksum")
    size = length(text_as_bytes()).alias("size")
    labelled_df = (
        documents.select("doc_id", checksum, size)
        .join(doc_labels, "doc_id")
        .groupBy("checksum", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        .where(col("size") <= max_bytes)
        .withColumn("stratum", col("label") if balanced else lit(0))
    )
    # Sampling keys are uniform between 0 and the stratum size, so most rows can be filtered out before sorting.
    sampling_key = F.abs(xxhash64("checksum") / 2.0**63) * col("count")
    sort_cols = ["draw", "checksum"]
    with ScratchSpace(documents.sparkSession) as scratch:
        candidates = scratch.save(labelled_df)
        sampled_keys = scratch.keep(
            lookup_join(
                candidates,
                scratch.save(candidates.groupBy("stratum").count()),
                ["stratum"],
                "inner",
            )
            .withColumn("draw", sampling_key)
            .where(col("draw") <= 2 * max_rows + 100)
            .orderBy(*sort_cols)
            .limit(max_rows)
            .withColumn("size", F.sum("size").over(Window.orderBy(*sort_cols)))
            .where(col("size") <= max_bytes)
            .select("doc_id", "checksum", "label")
        )
    sampled_df = documents.select("doc_id", checksum, text_as_bytes()).join(
        broadcast(sampled_keys), ["doc_id", "checksum"]
    )
    return sampled_df.select("doc_id", "text", "label").distinct()
