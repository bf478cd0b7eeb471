"""JDBC sink with atomic, idempotent loads.

Spark's JDBC writer commits each task independently, so a failed job leaves a partial load and a
retried task writes duplicates. Rows are therefore written to a staging table first. Once the row count
is validated, one transaction copies them to the target and records the load label in a ledger table.

Each table has an extra indexed, uniformly distributed bucket column, which is used to partition
parallel reads regardless of skew in the table's ids.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from caremill.functions.names import named
from caremill.functions.numbers import finite_or_null
from caremill.sinks.warehouse import PRESENTATION_SCHEMA
from caremill.storage import materialize, create_scratch_dir

SETTINGS_PREFIX = "spark.caremill.jdbc."
LEDGER_TABLE = "load_ledger"
MAX_STAGING_ATTEMPTS = 3
JDBC_BATCH_SIZE = 5_000
BUCKET_COLUMN = "load_lane"
NUM_BUCKETS = 1024
# Consecutive rows share a bucket so that each database page is read by only a few tasks.
_BUCKET_RUN_BITS = 6

# The embedded database is discarded when the application exits, so it can skip disk syncs.
_DERBY_SETTINGS = {
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.checkpointInterval": str(128 << 20),
}


class Database:
    """Reads and writes tables in ``schema`` at the JDBC ``url``, creating missing tables and columns.

    ``properties`` holds ``user``, ``password``, ``driver`` and any other JDBC options, and applies to
    every connection. At most ``connections`` tasks read or write a table concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str = PRESENTATION_SCHEMA,
        connections: int = 16,
    ) -> None:
        self.spark = spark
        self.url = url
        self.schema = schema
        self.connections = connections
        self._properties = dict(properties or {})

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Create an instance from the ``spark.caremill.jdbc.*`` settings, or return None if no URL is set."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", 16))
        return cls(spark, url, settings, connections=connections)

    def append(self, name: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` atomically and return a materialized copy of it. Idempotent per label."""
        return self._load(name, df, label, replace=False)

    def overwrite(
        self, name: str, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Like ``append``, but first delete the existing rows in the same transaction."""
        return self._load(name, df, label, replace=True)

    def holds(self, name: str, label: str | None) -> bool:
        """Return whether a load with this label has been committed to the table."""
        ledger_table = self._qualified(LEDGER_TABLE)
        if label is None or not self._column_types(ledger_table):
            return False
        return (
            self._count(
                f"{ledger_table} WHERE table_name = ? AND label = ?", name, label
            )
            > 0
        )

    def read(self, name: str) -> DataFrame:
        """Read a table in parallel, partitioned by bucket range.

        Rows inserted by other writers have a null bucket and are read by the last partition.
        """
        table = self._qualified(name)
        bucket_col = _quote_identifier(BUCKET_COLUMN)
        bounds = [
            NUM_BUCKETS * i // self.connections for i in range(self.connections + 1)
        ]
        range_predicates = [
            f"{bucket_col} >= {lower} AND {bucket_col} < {upper}"
            for lower, upper in pairwise(bounds)
        ]
        range_predicates[-1] += f" OR {bucket_col} IS NULL"
        predicates = (
            range_predicates if BUCKET_COLUMN in self._column_types(table) else None
        )
        options = {
            "fetchsize": str(JDBC_BATCH_SIZE),
            "preferTimestampNTZ": "true",
            **self._properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        ).drop(BUCKET_COLUMN)

    def _load(
        self, name: str, df: DataFrame, label: str | None, replace: bool
    ) -> DataFrame:
        df = materialize(df)
        if not self.holds(name, label):
            with self._staged(name, df) as staging_table:
                self._move(staging_table, name, label, replace)
        return df

    def _qualified(self, name: str) -> str:
        qualified_name = f"{self.schema}.{name}"
        if not re.fullmatch(r"[A-Za-z]\w*\.[A-Za-z]\w*", qualified_name):
            raise ValueError(f"{qualified_name!r} is not a plain table name.")
        return qualified_name

    @contextmanager
    def _staged(self, name: str, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, validate its row count, yield its name and drop it on exit."""
        expected_count = df.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = self._qualified(f"{name}_staging_{uuid.uuid4().hex[:12]}")
            try:
                self._send(df, staging_table)
                if self._count(staging_table) == expected_count:
                    yield staging_table
                    return
            finally:
                if self._column_types(staging_table):
                    self._execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Rerun tasks doubled rows in all {MAX_STAGING_ATTEMPTS} attempts to stage {name}."
        )

    def _send(self, df: DataFrame, table: str) -> None:
        chunk_id = shiftright(monotonically_increasing_id(), _BUCKET_RUN_BITS)
        bucketed_df = df.withColumn(
            BUCKET_COLUMN, pmod(xxhash64(chunk_id), lit(NUM_BUCKETS)).try_cast("int")
        )
        writer = bucketed_df.write.options(
            numPartitions=self.connections, batchsize=JDBC_BATCH_SIZE
        )
        writer.jdbc(self.url, table, properties=self._properties)

    def _move(
        self, staging_table: str, name: str, label: str | None, replace: bool
    ) -> None:
        target_table = self._qualified(name)
        ledger_table = self._qualified(LEDGER_TABLE)
        staging_types = self._column_types(staging_table)
        target_types = self._column_types(target_table)
        statements = (
            []
            if target_types
            else [
                (
                    f"CREATE TABLE {target_table} AS SELECT * FROM {staging_table} WITH NO DATA",
                )
            ]
        )
        statements += [
            (
                f"ALTER TABLE {target_table} ADD COLUMN {_quote_identifier(column)} {sql_type}",
            )
            for column, sql_type in staging_types.items()
            if target_types and column not in target_types
        ]
        if BUCKET_COLUMN not in target_types:
            statements.append(
                (
                    f"CREATE INDEX {name}_by_lane ON {target_table} ({_quote_identifier(BUCKET_COLUMN)})",
                )
            )
        if replace:
            statements.append((f"DELETE FROM {target_table}",))
        columns = ", ".join(map(_quote_identifier, staging_types))
        statements.append(
            (
                f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        )
        if label is not None:
            if not self._column_types(ledger_table):
                ledger_ddl = "table_name VARCHAR(128), label VARCHAR(128), PRIMARY KEY (table_name, label)"
                self._execute(f"CREATE TABLE {ledger_table} ({ledger_ddl})")
            statements.append(
                (f"INSERT INTO {ledger_table} VALUES (?, ?)", name, label)
            )
        with self._transaction() as connection:
            for statement in statements:
                _prepare_statement(connection, *statement).executeUpdate()

    def _connect(self) -> JavaObject:
        """Open a JDBC connection with the configured properties, loading ``driver`` through Spark if set."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        if "driver" not in self._properties:
            return jvm.java.sql.DriverManager.getConnection(self.url, properties)
        registry = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
        )
        registry.register(self._properties["driver"])
        connection = registry.get(self._properties["driver"]).connect(
            self.url, properties
        )
        if connection is None:
            raise ValueError(
                f"{self._properties['driver']} does not accept the database's address."
            )
        return connection

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _execute(self, sql: str) -> None:
        with self._transaction() as connection:
            _prepare_statement(connection, sql).executeUpdate()

    def _count(self, from_clause: str, *params: str) -> int:
        with self._transaction() as connection:
            result_set = _prepare_statement(
                connection, f"SELECT COUNT(*) FROM {from_clause}", *params
            ).executeQuery()
            result_set.next()
            return result_set.getLong(1)

    def _column_types(self, table: str) -> dict[str, str]:
        """Return the SQL type of each column, or an empty dict if the table does not exist."""
        with closing(self._connect()) as connection:
            try:
                metadata = (
                    _prepare_statement(connection, f"SELECT * FROM {table} WHERE 1 = 0")
                    .executeQuery()
                    .getMetaData()
                )
            except Py4JJavaError as error:
                # SQLSTATE class 42 covers missing tables and schemas, but not connection failures.
                if str(error.java_exception.getSQLState()).startswith("42"):
                    return {}
                raise
            column_indices = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(i): metadata.getColumnTypeName(i)
                for i in column_indices
            }


def _quote_identifier(column: str) -> str:
    return '"' + column.replace('"', '""') + '"'


def _prepare_statement(connection: JavaObject, sql: str, *params: str) -> JavaObject:
    statement = connection.prepareStatement(sql)
    for i, value in enumerate(params, start=1):
        statement.setString(i, value)
    return statement


class _DerbyDialect(Database):
    """Stores NaN, infinity and negative zero in a companion string column, as Derby does not support them."""

    _AS_TEXT = "__as_text"

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        text_cols = {
            text_col.removesuffix(self._AS_TEXT): text_col
            for text_col in df.columns
            if text_col.endswith(self._AS_TEXT)
        }
        decoded_cols = {
            column: coalesce(named(text_col).cast("double"), named(column))
            for column, text_col in text_cols.items()
        }
        return df.withColumns(decoded_cols).drop(*text_cols.values())

    def _send(self, df: DataFrame, table: str) -> None:
        encoded_cols = {}
        for column in (column for column, dtype in df.dtypes if dtype == "double"):
            text_value = named(column).cast("string")
            encoded_cols[column] = finite_or_null(column)
            encoded_cols[column + self._AS_TEXT] = when(
                finite_or_null(column).isNull() | (text_value == "-0.0"), text_value
            )
        super()._send(df.withColumns(encoded_cols), table)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty Derby database embedded in the Spark process, for local runs without a server."""
    scratch_uri = urlparse(create_scratch_dir(spark))
    if not re.fullmatch(
        r"local(\[.*])?", spark.sparkContext.master
    ) or scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"An embedded database only serves a local session; set {SETTINGS_PREFIX}url."
        )
    url = f"jdbc:derby:{scratch_uri.path}/database"
    system = spark._jvm.java.lang.System
    driver_manager = spark._jvm.java.sql.DriverManager
    for key, value in {
        **_DERBY_SETTINGS,
        "derby.stream.error.file": f"{scratch_uri.path}/derby.log",
    }.items():
        if system.getProperty(key) is None:
            system.setProperty(key, value)
    database = _DerbyDialect(spark, f"{url};create=true", connections=4)
    database._execute(f"CREATE SCHEMA {database.schema}")
    try:
        yield database
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            driver_manager.getConnection(f"{url};shutdown=true")
