"""Tests for the star schema: facts against reference SQL and key stability across two loads. Data is synthetic."""

from datetime import datetime, timedelta

import pytest

from caremill.plans.star import DIMENSIONS, EncounterStar, encounter_star_schema
from caremill.plans.star_sql import FACTS_WITH_DIMENSIONS
from caremill.storage import materialize
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import write_tables
from tests.shuffles import run_with_shuffle_metrics

DIMENSION_KEYS = [f"{name}_key" for name in DIMENSIONS]


def january_datetime(day):
    return datetime(2025, 1, day)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_dimension_joins_do_not_drop_or_duplicate_facts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    if data == "awkward_data":
        request.getfixturevalue("as_if_large")
    assert_matches_sql(
        encounter_star_schema(spark, data_dir).drop(*DIMENSION_KEYS),
        data_dir,
        FACTS_WITH_DIMENSIONS,
    )


def test_incremental_load_maps_facts_to_new_versions_and_preserves_surrogate_keys(
    spark, tmp_path, warehouse
):
    encounters = [
        ("before", "p", 4),
        ("at", "P", 5),
        (None, "p", 6),
        (None, "q", 1),
        ("early", "new", 4),
        ("late", "new", 6),
    ]
    patient_updates = [
        {
            "update_id": n,
            "extracted_at": january_datetime(5),
            "patient_id": patient_id,
            "zip": "2",
        }
        for n, patient_id in enumerate(["p", "new"])
    ]
    tables = {
        "patients": [{"patient_id": patient_id, "zip": "1"} for patient_id in "pq"],
        "patient_updates": patient_updates,
        "encounters": [
            {
                "id": encounter_id,
                "patient": patient_id,
                "start": january_datetime(day),
                "organization": "m",
            }
            for encounter_id, patient_id, day in encounters
        ],
        "encounter_updates": [
            {
                "update_id": 1,
                "extracted_at": january_datetime(9),
                "id": "added",
                "patient": "q",
                "organization": "a",
            }
        ],
    }
    facts_df = encounter_star_schema(
        spark, write_tables(tmp_path / "data", tables), warehouse.root
    )
    assert_same_rows(
        facts_df.select(
            "encounter_id",
            "patient_id",
            "version_no",
            "facility_key",
            "facility_id",
            "payer_key",
        ),
        [
            *[("before", "p", 1, 1, "m", 0), ("at", "p", 2, 1, "m", 0)],
            *[(None, "p", 2, 1, "m", 0), (None, "q", 1, 1, "m", 0)],
            *[
                ("early", None, None, 1, "m", 0),
                ("late", "new", 1, 1, "m", 0),
                ("added", None, None, 2, "a", 0),
            ],
        ],
    )
    patient_dim = EncounterStar(warehouse).dimensions["patient"].table
    key_columns = ["patient_key", "patient_id", "valid_from"]
    initial_members, current_members = (
        set(df.select(key_columns).collect())
        for df in (patient_dim.written("first extract"), patient_dim.read())
    )
    assert initial_members < current_members and sorted(
        member.patient_key for member in current_members
    ) == [0, 1, 2, 3, 4]


def test_unchanged_facts_shuffle_once_per_dimension_on_write_and_on_read(
    spark, tmp_path
):
    encounters = [
        {
            "id": f"e{n}",
            "patient": f"p{n % 10}",
            "start": january_datetime(1) - timedelta(hours=n),
        }
        for n in range(5000)
    ]
    update = {"update_id": 1, "extracted_at": january_datetime(5)}
    tables = {
        "patients": [{"patient_id": f"p{n}", "zip": "1"} for n in range(10)],
        "patient_updates": [{**update, "patient_id": "p1", "zip": "2"}],
        "encounters": encounters,
        "encounter_updates": [
            {**update, "id": "e1", "patient": "p1", "start": january_datetime(6)}
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    facts_df, shuffle_counts = run_with_shuffle_metrics(
        spark, lambda: materialize(encounter_star_schema(spark, data_dir))
    )
    assert_matches_sql(facts_df.drop(*DIMENSION_KEYS), data_dir, FACTS_WITH_DIMENSIONS)
    assert (
        len(encounters)
        < sum(shuffle_counts)
        < (2 * len(DIMENSIONS) + 1) * len(encounters)
    )
