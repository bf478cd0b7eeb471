"""Tests for the JDBC sink, using an embedded database."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from caremill.operators.frames import create_literal_df
from caremill.session import session_settings
from caremill.sinks.database import SETTINGS_PREFIX, Database, embedded_database
from tests import awkward
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def database(spark):
    with embedded_database(spark) as db:
        yield db


@pytest.fixture
def ids(spark):
    return lambda *values: create_literal_df(
        spark, [(value,) for value in values], "patient_id string"
    )


def test_round_trip_preserves_values_for_any_patient_id(spark, database):
    patient_ids = [
        *awkward.TEXTS,
        None,
        "x" * 100_000,
        "0",
        "4000",
        "3fff",
        "8000-a",
        "c000 ",
        "ffff",
        "F",
    ]
    rows = [
        (patient_id, datetime(1921, 3, 14, 2, 30, 0, 1), 9_000_000_000, -0.125, None)
        for patient_id in patient_ids
    ]
    schema = "patient_id string, time timestamp_ntz, code bigint, amount double, `st. q's_rash` int"
    database.append("round_trip", create_literal_df(spark, rows, schema))
    assert_same_rows(database.read("round_trip"), rows)


def test_round_trip_preserves_null_nan_and_infinities(spark, database):
    amounts = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5]
    database.append(
        "special",
        create_literal_df(
            spark,
            [("a", amount) for amount in amounts],
            "patient_id string, amount double",
        ),
    )
    assert sorted(
        repr(amount) for _, amount in database.read("special").collect()
    ) == sorted(map(repr, amounts))


def test_read_balances_skewed_id_across_partitions(database, ids):
    database.append("walk_ins", ids(*["00000000"] * 10_000))
    partition_sizes = [
        size
        for _, size in database.read("walk_ins")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 4_000


def test_control_connections_use_configured_driver(spark, database, ids):
    derby_db = Database(
        spark, database.url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    )
    derby_db.append("by_class", ids("a"), "monday")
    assert derby_db.holds("by_class", "monday")
    with pytest.raises(Exception, match="no.such.Driver"):
        Database(spark, database.url, {"driver": "no.such.Driver"}).holds(
            "by_class", "monday"
        )


def test_append_is_idempotent_only_with_label(database, ids):
    for label in ("monday", "monday", None, None):
        database.append("labelled", ids("a"), label)
    assert database.read("labelled").count() == 3
    assert database.holds("labelled", "monday") and not database.holds(
        "other", "monday"
    )


def test_append_evolves_schema_with_new_columns(spark, database, ids):
    database.append("drifting", ids("a"))
    database.append(
        "drifting",
        create_literal_df(spark, [(5, "b")], "new_rash int, patient_id string"),
    )
    assert_same_rows(database.read("drifting"), [("a", None), ("b", 5)])


def test_task_retry_does_not_duplicate_rows_in_target_table(database, ids, monkeypatch):
    original_send, staging_tables = database._send, []

    def send_duplicates_on_first_attempt(df, table):
        staging_tables.append(table)
        original_send(df.union(df) if len(staging_tables) == 1 else df, table)

    monkeypatch.setattr(database, "_send", send_duplicates_on_first_attempt)
    database.append("rerun", ids("a", "a", "b"))
    assert_same_rows(database.read("rerun"), [("a",), ("a",), ("b",)])
    assert len(staging_tables) == 2 and not any(
        map(database._column_types, staging_tables)
    )


def test_failed_append_rolls_back_rows_and_label(spark, database):
    database.append(
        "refusing", create_literal_df(spark, [("a", 1)], "patient_id string, code int")
    )
    with pytest.raises(Exception, match="cannot hold values"):
        database.append(
            "refusing",
            create_literal_df(spark, [("b", "x")], "patient_id string, code string"),
            "monday",
        )
    assert_same_rows(database.read("refusing"), [("a", 1)])
    assert not database.holds("refusing", "monday")


def test_overwrite_is_atomic(spark, database):
    database.append(
        "replaced", create_literal_df(spark, [("a", 1)], "patient_id string, code int")
    )
    database.overwrite(
        "replaced", create_literal_df(spark, [("b", 2)], "patient_id string, code int")
    )
    with pytest.raises(Exception, match="cannot hold values"):
        database.overwrite(
            "replaced",
            create_literal_df(spark, [("c", "x")], "patient_id string, code string"),
        )
    assert_same_rows(database.read("replaced"), [("b", 2)])


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="not a plain table name"):
        database.read("patients; DROP TABLE patients")


def test_connection_is_configured_from_session_settings(spark, database, ids):
    assert Database.from_settings(spark) is None
    database.append("configured", ids("a"))
    # Dummy credentials; the embedded database accepts any user and password.
    settings = {
        "url": database.url,
        "user": "loader",
        "password": "made-up",
        "connections": "1",
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in settings.items()}
    ):
        assert_same_rows(Database.from_settings(spark).read("configured"), [("a",)])
