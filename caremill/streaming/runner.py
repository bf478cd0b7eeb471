"""Shared streaming utilities: file sources, deduplication and idempotent micro-batch writes.

No job sets a watermark, because duplicates and corrections can arrive arbitrarily late. Seen keys
are tracked in the RocksDB state store, so duplicates are detected without scanning historical data.
Checkpoints and state are stored in the warehouse, alongside the tables they belong to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from caremill.session import session_settings
from caremill.sinks.table import Table
from caremill.sinks.warehouse import Warehouse
from caremill.sources.schemas import TABLE_SCHEMAS
from caremill.storage import materialized

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # In this format, a stream-stream join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
BATCH_TIME_COLUMN = "_batch_time"
NUM_COPY_BUCKETS = 64
# Number of writes for which a superseded directory is retained, in case readers are still using it.
READER_GRACE = 16

BatchWriter = Callable[[DataFrame, str], None]


def read_file_stream(
    spark: SparkSession, table_name: str, path: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using the explicit schema for ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=max_files_per_trigger, recursiveFileLookup=True
    ).parquet(path)


def group_with_batch_time(stream: DataFrame, *keys: str) -> GroupedData:
    """Add ``BATCH_TIME_COLUMN`` and group by ``keys``. Spark reuses the same timestamp when it replays a batch."""
    return stream.withColumn(BATCH_TIME_COLUMN, current_timestamp()).groupBy(*keys)


def is_new_group() -> Column:
    """Return an aggregate for ``group_with_batch_time`` that is true if the group first appears in this batch."""
    return F.min(BATCH_TIME_COLUMN) == F.max(BATCH_TIME_COLUMN)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, this uses partial aggregation to combine duplicates before the shuffle,
    so a heavily duplicated row does not overload a single task.
    """
    flagged_rows = group_with_batch_time(stream, *stream.columns).agg(
        is_new_group().alias("_is_new")
    )
    return flagged_rows.where("_is_new").drop("_is_new")


def drop_copies(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream for use in a stream-stream join.

    Spark does not allow aggregation before such a join. To limit skew, rows are salted and first
    deduplicated within each salt bucket. This spreads a heavily duplicated row across many tasks, and
    at most ``NUM_COPY_BUCKETS`` copies of it reach the final deduplication.
    """
    partially_deduplicated = stream.withColumn(
        "_lane", spark_partition_id() % NUM_COPY_BUCKETS
    ).dropDuplicates()
    return partially_deduplicated.drop("_lane").dropDuplicates()


def upsert_batch(
    table: Table, batch_df: DataFrame, keys: Sequence[str], label: str
) -> None:
    """Upsert a batch, then delete superseded directories that are past the ``READER_GRACE`` retention window."""
    table.upsert(batch_df, keys, label)
    table.clean_up(READER_GRACE)


def start_batch_sink_query(
    name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, label)`` per micro-batch, resuming from its checkpoint.

    Each batch is materialized first, so ``write_batch`` can read it repeatedly without re-running
    stateful operators. The label is an idempotency key: tables skip labels they have already
    committed, so a batch replayed after a failure is written only once.
    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
    available data and stops.
    """

    def materialize_and_write(batch_df: DataFrame, label: str) -> None:
        with materialized(warehouse.spark, batch_df) as materialized_df:
            write_batch(materialized_df, label)

    return _start_query(name, stream, materialize_and_write, warehouse, every, "update")


def start_append_query(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Like ``start_batch_sink_query``, but append each micro-batch directly to the table ``name``."""
    table = warehouse.table(name)

    def append_batch(batch_df: DataFrame, label: str) -> None:
        if table.holds(label):
            # State only advances if the batch is fully evaluated, even when its output is already committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, label)

    return _start_query(name, stream, append_batch, warehouse, every, output_mode)


def _start_query(
    name: str,
    stream: DataFrame,
    write_batch: BatchWriter,
    warehouse: Warehouse,
    every: str | None,
    output_mode: str,
) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"{name}/{batch_id}")
        )
    )
    with session_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
