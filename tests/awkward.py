"""A small, mostly dirty data set, skewed so that a third of the rows share one key.

All data is synthetic, including the identity document numbers and the deliberately corrupted files.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from typing import Any

from caremill.quality.suites import EXPECTATION_TYPES
from caremill.sources import schemas
from tests.rows import build_sheet_xml, build_workbook

Record = dict[str, Any]

BAD_TIMES = [
    *(
        "",
        "unknown",
        "14/07/2022",
        "2021-02-30",
        "2021-1-1",
        "0000-01-01",
        " 2021-01-01",
        "2021-01-01\n",
    ),
    *(
        "2021-01-01T24:00:00Z",
        "2021-01-01T23:59:60Z",
        "2021-01-01T10:00:00",
        "2021-01-01 10:00:00Z",
        "٢٠٢١-٠١-٠١",
    ),
]
NUMERIC_STRINGS = [
    *(
        "25017",
        "25017.0",
        " +7.90 ",
        "-0.5",
        "007",
        "2147483647.9",
        "2147483648",
        "-2147483648.5",
        "12345678901",
    ),
    *("", "abc", "1e3", "12.", ".5", "\t5", "5\n", "NaN", "٣"),
]
AMOUNTS = [
    "2",
    "12.5",
    "25.00",
    "25.01",
    "25.02",
    "-3",
    "999999999999.99",
    "1234567890123",
    "$12.50",
    "1,204.00",
    " 5",
]
DOUBLES = [
    0.0,
    -0.0,
    -12.5,
    0.5,
    80_000.0,
    2147483647.5,
    2147483648.0,
    math.nan,
    math.inf,
    -math.inf,
]
TEXTS = [
    *("plain", "Plain", "plain ", "", " ", 'a "b", c', "back\\slash", "two\nlines"),
    *("é", "e\N{COMBINING ACUTE ACCENT}", "～", "😀", "nan"),
]
PATHOLOGIES = [
    *(
        "Velmor syndrome",
        "VELMOR SYNDROME",
        "Post-viral (type 2)",
        "Post viral type 2",
        "St. Q's `fever`",
    ),
    *("Élorv", "null", "", "Tal, zir", 'a "b"'),
]
MALFORMED_SYMPTOMS = [
    *(
        "",
        "garbage",
        "a:b:33",
        "x:Rash:44",
        "Rash:-4",
        "Rash:3.5",
        "Fever: 31",
        " Rash:90",
        "rash:99",
        "Fever:007",
    ),
    *("Fever:99999999999", "Rash:2147483647", ":5", "a:1:Fever:80", "Cough:50"),
]
CONDITION_CODES = [7, 12, 100, 4410, 4411, -3, 9_000_000_000]
BIRTH_DATES = ["1960-05-05", "2005-12-31", "2006-01-01"]
PEAK_PERIOD_STARTS = [
    datetime(2019, 12, 20),
    datetime(2023, 11, 1),
    datetime(2023, 11, 1),
    datetime(2024, 11, 1),
]
BAD_LAST_LINES = ["", '"cut', 'a"b,c', '"a"b,c', ",,,", "\r"]
BAD_SUITES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"expectations": {}}',
    '{"expectations": "[]"}',
    '{"expectations": [',
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float, value: Any, default: Any) -> Any:
        return value if self.random.random() < probability else default

    def key(self, suffix: str, cardinality: int) -> str:
        key = self.sometimes(
            1 / 3, f"0{suffix}", f"{self.random.randrange(cardinality):x}{suffix}"
        )
        return self.sometimes(
            0.25, self.pick([key.upper(), key.upper(), key.upper(), key + " ", ""]), key
        )

    def time(self) -> datetime:
        """Return a timestamp from a coarse grid, so that many fall on or next to a window boundary."""
        origin = self.pick(PEAK_PERIOD_STARTS)
        days = self.pick([0, 1, 7, 30, 31, 90]) + self.random.randrange(40)
        jitter = self.pick([0, 0, 0, 1e-6, -1e-6, 1, 9000, 43_200])
        return self.sometimes(
            0.02, datetime(1921, 3, 1), origin + timedelta(days=days, seconds=jitter)
        )

    def later(self, start: datetime) -> datetime:
        return start + timedelta(days=self.pick([0, 0.25, 1, 1, 3, 30, -2]))

    def text_time(self, timestamp: datetime) -> str:
        formatted = self.pick(
            [f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", f"{timestamp:%Y-%m-%d}"]
        )
        return self.sometimes(0.1, self.pick(BAD_TIMES), formatted)

    def name(self) -> str:
        return "".join(self.random.choices("aaAb7é😀", k=self.random.randrange(6)))

    def document(self, cardinality: int) -> str:
        return self.sometimes(
            0.3, self.pick(["000-00-0000", ""]), str(self.random.randrange(cardinality))
        )

    def soiled(self, records: list[Record]) -> list[Record]:
        """Inject nulls and duplicate rows, then shuffle the records."""
        with_nulls = [
            {name: self.sometimes(0.06, None, value) for name, value in row.items()}
            for row in records
        ]
        with_duplicates = (
            with_nulls
            + self.random.choices(with_nulls, k=len(with_nulls) // 8)
            + with_nulls[:1] * (len(with_nulls) // 8)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def patient(self, patient_id: str) -> Record:
        return {
            **{name: self.pick(TEXTS) for name in schemas.PATIENTS.names},
            "patient_id": patient_id,
            "birthdate": self.sometimes(
                0.1, self.pick(BAD_TIMES), self.pick(BIRTH_DATES)
            ),
            "deathdate": self.sometimes(0.4, self.text_time(self.time()), None),
            **{name: self.document(250) for name in ("ssn", "drivers", "passport")},
            **{name: self.name() for name in ("first", "last", "maiden")},
            "marital": self.pick(["M", None]),
            "race": self.pick(["white", "White", "black", "None"]),
            "fips": self.pick(NUMERIC_STRINGS),
            "zip": self.pick(["01234", "01234", "1234"]),
            "address": self.sometimes(0.3, self.pick(TEXTS), "1 Main Way"),
        }

    def symptom_report(self) -> Record:
        names = self.random.choices(
            ["Rash", "Joint Pain", "Fatigue", "Fever"], k=self.random.randrange(7)
        )
        pairs = [f"{name}:{self.pick([9, 10, 29, 30, 75])}" for name in names]
        entries = [
            self.sometimes(0.2, self.pick(MALFORMED_SYMPTOMS), pair) for pair in pairs
        ]
        return {
            "patient": self.key("-p", 90),
            "gender": self.sometimes(0.1, "M", "F"),
            "race": "white",
            "age_begin": self.sometimes(0.2, "40.0", "40"),
            "pathology": self.pick(PATHOLOGIES),
            "num_symptoms": self.pick([str(len(entries)), f"{len(entries)}.0", "0"]),
            "symptoms": ";".join(entries),
        }

    def dispensing(self) -> Record:
        start = self.time()
        reason_code = f"{self.pick(CONDITION_CODES)}{self.pick(['', '', '.0', '.00'])}"
        return {
            "start": self.text_time(start),
            "stop": self.text_time(self.later(start)),
            "patient": self.key("-p", 90),
            "payer": self.pick(["Payer", "payer"]),
            "encounter": self.key("-e", 40),
            "code": self.pick(["1", "01", "10", "2", "3", "4", "é", "😀", "～"]),
            "description": self.pick(TEXTS),
            **{
                name: self.pick(AMOUNTS[:2] * 5 + AMOUNTS)
                for name in ("base_cost", "dispenses")
            },
            "totalcost": self.pick(AMOUNTS),
            "reasoncode": self.sometimes(0.2, self.pick(NUMERIC_STRINGS), reason_code),
            "reasondescription": self.pick(TEXTS),
        }

    def diagnosis(self) -> Record:
        start = self.time()
        return {
            "start": start,
            "stop": self.sometimes(0.5, None, self.later(start)),
            "patient": self.sometimes(
                0.9, f"{self.random.randrange(90):X}-P", self.key("-p", 90)
            ),
            "encounter": self.key("-e", 40),
            "code": self.pick(CONDITION_CODES),
            "description": self.pick(TEXTS),
        }

    def encounter(self) -> Record:
        start = self.time()
        double_columns = (
            "base_encounter_cost",
            "total_claim_cost",
            "payer_coverage",
            "reasoncode",
        )
        return {
            "id": self.key("-e", 300),
            "start": start,
            "stop": self.later(start),
            "patient": self.key("-p", 90),
            "organization": self.key("-o", 3),
            "provider": self.key("-d", 12),
            "encounterclass": self.pick(
                ["inpatient", "INPATIENT", "emergency", "home", ""]
            ),
            "code": self.pick(CONDITION_CODES),
            "description": self.pick(TEXTS),
            **{
                name: self.sometimes(
                    0.15, self.pick(DOUBLES), self.random.randrange(1, 9) * 25.0
                )
                for name in double_columns
            },
        }

    def updates(self, records: list[Record]) -> list[Record]:
        def generate_extraction_time() -> datetime:
            day = datetime(2025, 1, self.pick([1, 2, 5])) - timedelta(
                days=self.pick([0, 40])
            )
            return day + timedelta(
                minutes=self.random.randrange(3), seconds=self.random.randrange(5)
            )

        update_records = [
            {
                "update_id": update_id,
                "extracted_at": generate_extraction_time(),
                **record,
            }
            for update_id, record in enumerate(self.soiled(records))
        ]
        return (
            self.random.sample(update_records, len(update_records))
            + update_records[::7]
        )

    def medication_file(self, existing_records: list[Record]) -> str:
        header = self.random.sample(
            [*schemas.MEDICATIONS.names, "remark", "code"], self.pick([15, 15, 12])
        )
        line_ending = self.pick(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(map(self.pick([str.upper, str.title]), header))
        for record in [
            *(self.dispensing() for _ in range(5)),
            *self.random.sample(existing_records, 3),
        ]:
            values = [record.get(name) for name in header]
            writer.writerow(
                self.sometimes(
                    0.2, self.pick([values[:4], [*values, "more"], []]), values
                )
            )
        return (
            self.pick(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
            + buffer.getvalue()
            + self.pick(BAD_LAST_LINES)
        )

    def condition_workbook(self) -> bytes:
        rows = [["CODE", "PATIENT", "START"]]
        rows += [
            [self.pick(CONDITION_CODES), f"{self.random.randrange(100):X}-P", 45_300]
            for _ in range(3)
        ]
        return build_workbook({"Sheet1": build_sheet_xml(rows)})


def _build_suite_json(*expectations: Any) -> str:
    return json.dumps({"expectations": expectations})


def _build_expectation(check_type: str, column: Any) -> Record:
    return {
        "expectation_type": EXPECTATION_TYPES.get(check_type, check_type),
        "kwargs": {"column": column},
    }


SUITES = [
    (
        "patients",
        _build_suite_json(
            _build_expectation("unique", "SSN"),
            _build_expectation("not_null", "ssn"),
            _build_expectation("unique", "SSN"),
        ),
    ),
    (
        "patients",
        _build_suite_json(
            _build_expectation("plausible", "SSN"),
            _build_expectation("unique", "MIDDLE"),
            _build_expectation("unique", None),
            None,
            5,
            {},
        ),
    ),
    (
        "encounters",
        _build_suite_json(
            _build_expectation("unique", "Id"),
            _build_expectation("unique", "REASONCODE"),
            _build_expectation("unique", "START"),
        ),
    ),
    ("Patients", _build_suite_json(_build_expectation("unique", "SSN"))),
    (None, _build_suite_json(_build_expectation("unique", "SSN"))),
    ("symptoms", _build_suite_json()),
    *[("symptoms", text) for text in BAD_SUITES],
    ("symptoms", "{'expectations': []}"),
    (
        "symptoms",
        _build_suite_json(_build_expectation("not_null", "PATIENT")) + " and more",
    ),
    (
        "symptoms",
        _build_suite_json(_build_expectation("not_null", "PATIENT"))[:-1]
        + ', "meta": 1, "meta": 2}',
    ),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate records for every raw table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    ids = [f"{i:x}-p" for i in range(80)]
    medications = gen.soiled([gen.dispensing() for _ in range(400)])
    csv_files = [None, "", "START", 'START,"STOP\n1,2', "\nSTART\n1"]
    csv_files += [gen.medication_file(medications) for _ in range(12)]
    workbooks = [
        None,
        b"PK cut off",
        build_workbook({"Other": ""}),
        *(gen.condition_workbook() for _ in range(5)),
    ]
    return {
        "patients": gen.soiled(
            [gen.patient(gen.pick([key, key.upper()])) for key in ids[::-1] + ids[:20]]
        ),
        "patient_gender": gen.soiled(
            [{"id": key, "gender": gen.pick("FFMf")} for key in ids[70::-1] + ids[5:15]]
        ),
        "symptoms": gen.soiled([gen.symptom_report() for _ in range(300)]),
        "medications": medications,
        "conditions": gen.soiled([gen.diagnosis() for _ in range(260)]),
        "encounters": gen.soiled([gen.encounter() for _ in range(400)]),
        "patient_updates": gen.updates(
            [gen.patient(gen.key("-p", 100)) for _ in range(120)]
        ),
        "encounter_updates": gen.updates([gen.encounter() for _ in range(120)]),
        "medication_files": _build_file_records(csv_files),
        "condition_workbooks": _build_file_records(workbooks),
        "expectation_suites": [
            {
                "suite_name": f"suite {i}",
                "source_table": table,
                "suite_json": suite_json,
            }
            for i, (table, suite_json) in enumerate(SUITES)
        ],
    }


def _build_file_records(contents: list[Any]) -> list[Record]:
    return [
        {"file_id": i, "file_name": f"file {i}", "content": content}
        for i, content in enumerate(contents)
    ]
