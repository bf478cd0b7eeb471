"""Tests for the streaming jobs, which are restarted for each input batch. Data is synthetic."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnotnull, raise_error, when

from caremill.session import session_settings
from caremill.sinks.table import Table
from caremill.streaming import encounters, medications, patients
from caremill.streaming.runner import read_file_stream
from tests.comparing import assert_same_rows
from tests.rows import make_arrow_table, raw

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a helper that writes records to the named source tables and runs a job until they are processed."""

    def run(job, *static_args, **records_by_table):
        for table, records in records_by_table.items():
            (tmp_path / table).mkdir(exist_ok=True)
            file_index = len(list((tmp_path / table).iterdir()))
            if records:
                pq.write_table(
                    make_arrow_table(table, records),
                    tmp_path / table / f"{file_index}.parquet",
                )
        streams = [
            read_file_stream(spark, table, str(tmp_path / table))
            for table in records_by_table
        ]
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            job(*streams, *static_args, warehouse).awaitTermination()

    return run


def update(update_id, day, **fields):
    return {"update_id": update_id, "extracted_at": datetime(2025, 1, day), **fields}


def test_medications_are_deduplicated_across_batches(deliver, warehouse):
    deliver(
        medications.load_medications,
        medications=[{"patient": "A"}, {"patient": "a"}, {}],
    )
    deliver(
        medications.load_medications,
        medications=[{"patient": "a"}, {}, {"patient": "a "}],
    )
    assert_same_rows(
        warehouse.read("medications").select("patient_id"), [("a",), ("a ",), (None,)]
    )


@pytest.mark.parametrize(
    "is_stored", [False, True], ids=["before the write", "after the write"]
)
def test_failed_batch_is_written_exactly_once_after_restart(
    deliver, warehouse, monkeypatch, is_stored
):
    original_append = Table.append

    def failing_append(table, df, label):
        if is_stored:
            original_append(table, df, label)
        raise ConnectionError("the application is lost")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="application is lost"
    ):
        patched.setattr(Table, "append", failing_append)
        deliver(medications.load_medications, medications=[{"patient": "a"}])
    deliver(
        medications.load_medications, medications=[{"patient": "a"}, {"patient": "b"}]
    )
    assert_same_rows(
        warehouse.read("medications").select("patient_id"), [("a",), ("b",)]
    )


def test_stream_join_matches_regardless_of_arrival_order(deliver, warehouse):
    def make_medication(encounter, code, offset_seconds):
        start = NOON + timedelta(seconds=offset_seconds)
        return {
            "encounter": encounter,
            "code": code,
            "start": f"{start:%Y-%m-%dT%H:%M:%SZ}",
        }

    first_encounter = {"id": "E1", "start": NOON}
    second_encounter = {"id": "e2", "start": NOON - timedelta(seconds=0.5)}
    deliver(
        medications.match_medications,
        encounters=[first_encounter],
        medications=[make_medication("E2", None, 5)],
    )
    second_batch = [
        make_medication("e1", "early", -1),
        make_medication("e1", "last", 86_400),
        make_medication("e1", "late", 86_401),
        make_medication("e2", None, 5),
    ]
    deliver(
        medications.match_medications,
        encounters=[first_encounter, second_encounter],
        medications=second_batch,
    )
    matches_df = warehouse.read(medications.ENCOUNTER_MEDICATIONS_TABLE).drop(
        "encounter_start", "medication_start"
    )
    assert_same_rows(matches_df, [("e1", "last", 86_400), ("e2", None, 5)])


def test_duplicates_across_files_produce_one_match_per_day(
    spark, tmp_path, deliver, warehouse
):
    start_times = [NOON + timedelta(days=day) for day in range(9)]
    encounter_records = [{"id": "e", "start": start} for start in start_times]
    medication_records = [
        {"encounter": "e", "start": f"{start + timedelta(days=1):%Y-%m-%d}"}
        for start in start_times
    ]
    for table, records in {
        "encounters": encounter_records,
        "medications": medication_records,
    }.items():
        raw(spark, table, records * 6).repartition(3).write.parquet(
            str(tmp_path / table)
        )
    deliver(medications.match_medications, encounters=[], medications=[])
    matches_df = warehouse.read(medications.ENCOUNTER_MEDICATIONS_TABLE).select(
        "encounter_start", "wait_seconds"
    )
    assert_same_rows(matches_df, [(start, 43_200) for start in start_times])


def test_stale_update_does_not_overwrite_newer_record(deliver, warehouse):
    first_batch = [
        update(1, 5, patient_id="A", first="New1"),
        update(2, 5, patient_id="b", address="Here"),
        update(3, 5),
    ]
    deliver(patients.upsert_patients, patient_updates=first_batch)
    second_batch = [
        update(4, 4, patient_id="a", first="Old"),
        update(5, 5, patient_id="b"),
        update(3, 5),
        update(6, 5),
    ]
    deliver(patients.upsert_patients, patient_updates=second_batch)
    current_df = warehouse.read(patients.CURRENT_PATIENTS_TABLE).select(
        "patient_id", "update_id", "first_name", "address"
    )
    assert_same_rows(current_df, [("a", 1, "New", None), ("b", 5, None, None)])
    assert_same_rows(
        warehouse.quarantine(patients.REJECTED_UPDATES_TABLE)
        .read()
        .select("update_id"),
        [(3,), (6,)],
    )


def test_later_duplicate_ssn_flags_earlier_update_as_conflict(
    spark, deliver, warehouse
):
    registry_df = raw(
        spark,
        "patients",
        [{"patient_id": "holder", "ssn": "1"}, {"patient_id": "own", "ssn": "3"}],
    )
    first_batch = [
        update(1, 3, patient_id="a", ssn="1"),
        update(2, 3, patient_id="b", ssn="2"),
    ]
    deliver(
        patients.watch_ssn_conflicts,
        registry_df,
        patient_updates=[*first_batch, update(3, 3, patient_id="OWN", ssn="3")],
    )
    assert_same_rows(
        warehouse.read(patients.SSN_CONFLICTS_TABLE),
        [("1", "a", 1, datetime(2025, 1, 3))],
    )
    second_batch = [
        update(4, 4, patient_id="c", ssn="2"),
        update(5, 1, patient_id="A", ssn="1"),
    ]
    fail_on_read_df = registry_df.withColumn(
        "ssn", when(isnotnull("ssn"), raise_error("read again")).otherwise("")
    )
    deliver(patients.watch_ssn_conflicts, fail_on_read_df, patient_updates=second_batch)
    assert_same_rows(
        warehouse.read(patients.SSN_CONFLICTS_TABLE),
        [
            ("1", "a", 1, datetime(2025, 1, 1)),
            ("2", "b", 1, datetime(2025, 1, 3)),
            ("2", "c", 1, datetime(2025, 1, 4)),
        ],
    )


def test_alert_is_raised_once_when_all_symptoms_reach_threshold(deliver, warehouse):
    alerts = []
    for symptom_scores in (
        "Rash:30;Joint Pain:40;Fatigue:50;Fever:29",
        "Fever:30",
        "Fever:99",
    ):
        deliver(
            patients.raise_symptom_alerts,
            symptoms=[
                {"patient": "A", "symptoms": symptom_scores},
                {"symptoms": symptom_scores},
            ],
        )
        alerts.append(
            [
                (row.patient_id, row.fever)
                for row in warehouse.read(patients.SYMPTOM_ALERTS_TABLE).collect()
            ]
        )
    assert alerts == [[], [("a", 30)], [("a", 30)]]
    assert_same_rows(
        warehouse.read(patients.ALERTED_PATIENTS_TABLE), [("a", 30, 40, 50, 99)]
    )


def test_late_and_duplicate_encounters_are_counted_once_by_event_date(
    deliver, warehouse
):
    encounter = {
        "id": "E1",
        "start": NOON,
        "encounterclass": "Home",
        "total_claim_cost": 5.0,
    }
    deliver(
        encounters.track_daily_volume,
        encounters=[encounter, {"id": "e2", "start": NOON + timedelta(days=400)}],
    )
    rebilled = {**encounter, "id": "e1", "total_claim_cost": 9.0}
    deliver(
        encounters.track_daily_volume,
        encounters=[rebilled, {**encounter, "id": "e3"}, {**encounter, "id": None}],
    )
    expected = [(date(2024, 3, 1), "home", 2, 9.0), (date(2025, 4, 5), None, 1, None)]
    assert_same_rows(warehouse.read(encounters.DAILY_VOLUME_TABLE), expected)


def test_late_arriving_encounter_merges_two_episodes(deliver, warehouse):
    def make_encounters(patient, *hour_offsets):
        return [
            {"patient": patient, "start": NOON + timedelta(hours=offset)}
            for offset in hour_offsets
        ]

    deliver(
        encounters.build_care_episodes,
        encounters=make_encounters("A", 0, 336, 504.001) + make_encounters("b", 0),
    )
    assert warehouse.read(encounters.CARE_EPISODES_TABLE).count() == 4
    deliver(encounters.build_care_episodes, encounters=make_encounters("a", 168, 0))
    next_episode_start = NOON + timedelta(hours=504.001)
    expected = [
        ("a", NOON, NOON + timedelta(hours=336), 3),
        ("a", next_episode_start, next_episode_start, 1),
        ("b", NOON, NOON, 1),
    ]
    assert_same_rows(warehouse.read(encounters.CARE_EPISODES_TABLE), expected)


def test_each_update_is_routed_exactly_once(deliver, warehouse):
    start_times = [
        datetime(2025, 1, 3),
        datetime(2025, 1, 2, 23),
        datetime(2025, 1, 20),
        None,
    ]
    updates = [
        update(update_id, 10, id="e", start=start)
        for update_id, start in enumerate(start_times)
    ]
    deliver(encounters.route_encounter_updates, encounter_updates=updates)
    deliver(
        encounters.route_encounter_updates,
        encounter_updates=[*updates, update(9, 10, start=start_times[0])],
    )
    day = date(2025, 1, 10)
    expected = [(day, "on_time", 2, 7), (day, "late", 1, 8), (day, "rejected", 2, None)]
    assert_same_rows(encounters.count_routes(warehouse), expected)
