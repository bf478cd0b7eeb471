"""Check suite definitions and their JSON serialization."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

NOT_NULL = "not_null"
UNIQUE = "unique"

# Maps each check type to its expectation_type in stored JSON documents.
EXPECTATION_TYPES = {
    NOT_NULL: "expect_column_values_to_not_be_null",
    UNIQUE: "expect_column_values_to_be_unique",
}


@dataclass(frozen=True)
class Check:
    """An expectation on a single column, identified by its name in the source header.

    ``not_null`` fails for each null; empty strings are not null. ``unique`` ignores nulls and fails
    for every row with a duplicated value, including the first occurrence.
    """

    expectation: str
    column: str

    def __post_init__(self) -> None:
        if self.expectation not in EXPECTATION_TYPES:
            raise ValueError(f"Unknown kind of check: {self.expectation}")


@dataclass(frozen=True)
class Suite:
    """A named list of checks. Results identify each check by its 1-based position in the list."""

    name: str
    checks: tuple[Check, ...]

    def to_document(self) -> dict[str, Any]:
        """Serialize the suite to a JSON document."""
        expectations = [
            {
                "expectation_type": EXPECTATION_TYPES[check.expectation],
                "kwargs": {"column": check.column},
                "meta": {},
            }
            for check in self.checks
        ]
        return {
            "expectation_suite_name": self.name,
            "expectations": expectations,
            "meta": {},
        }

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Suite:
        """Deserialize a suite from a JSON document."""
        check_types = {
            json_type: expectation
            for expectation, json_type in EXPECTATION_TYPES.items()
        }
        checks = [
            Check(
                check_types.get(entry["expectation_type"], entry["expectation_type"]),
                entry["kwargs"]["column"],
            )
            for entry in document["expectations"]
        ]
        return cls(document["expectation_suite_name"], tuple(checks))


# Checks applied to every patient load.
PATIENT_SUITE = Suite(
    "patients_suite",
    (
        Check(NOT_NULL, "PATIENT_ID"),
        Check(NOT_NULL, "SSN"),
        Check(UNIQUE, "PATIENT_ID"),
        Check(UNIQUE, "SSN"),
        Check(UNIQUE, "PASSPORT"),
    ),
)
