"""Tests for patient erasure and pseudonymized releases. The patients and the secret are synthetic."""

import hashlib
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from caremill.plans.release import pseudonymized_release, write_release
from caremill.sinks.table import Table
from tests.comparing import assert_same_rows
from tests.rows import make_raw_sources

CUTOFF_DATE = date(2023, 1, 1)


def read_all_parquet_text(root):
    """Return the contents of every Parquet file under ``root`` as text, including files no table references."""
    return "".join(
        str(pq.read_table(file).to_pylist()) for file in Path(root).rglob("*.parquet")
    )


def test_release_enforces_k_anonymity_and_hides_ids_and_secret(
    spark, warehouse, monkeypatch, capsys
):
    def pseudonymize(value):
        return hashlib.sha256(f"made-up secret:{value}".encode()).hexdigest()

    original_overwrite = Table.overwrite
    monkeypatch.setattr(
        Table,
        "overwrite",
        lambda table, df: df.explain("extended") or original_overwrite(table, df),
    )
    people = [
        {
            "patient_id": f"Person{n}",
            "birthdate": "1980-05-05",
            "state": "A" if n < 5 else "B",
        }
        for n in range(9)
    ]
    visit = {
        "id": "Visit1",
        "patient": "PERSON0",
        "start": datetime(2024, 12, 31, 23),
        "code": 7,
    }
    release = write_release(
        make_raw_sources(spark, patients=people * 2, encounters=[visit]),
        warehouse,
        "made-up secret",
    )

    quasi_identifiers = [(1980, "A", None)] * 5 + [(None, None, None)] * 4
    assert_same_rows(
        release["patients"],
        [
            (pseudonymize(f"person{n}"), *values)
            for n, values in enumerate(quasi_identifiers)
        ],
    )
    assert_same_rows(
        release["encounters"],
        [(pseudonymize("person0"), pseudonymize("visit1"), 2024, "7")],
    )
    assert "made-up secret" not in capsys.readouterr().out + read_all_parquet_text(
        warehouse.root
    )


def test_persisted_release_requires_secret(spark, empty_data, warehouse):
    with pytest.raises(ValueError, match="needs a secret"):
        pseudonymized_release(spark, empty_data, warehouse.root)
