"""Expressions for identifiers, personal names and column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, regexp_replace, translate


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return named(value) if isinstance(value, str) else value


def strip_digits(name: Column | str) -> Column:
    """Remove the digits 0-9 that the registry leaves in personal names."""
    return regexp_replace(name, "[0-9]+", "")


def normalize_name(text: Column | str) -> Column:
    """Convert text to a column name: lowercase it, replace spaces and hyphens with ``_``, drop parentheses."""
    return translate(lower(text), " -()", "__")


def patient_key(column: str = "patient") -> Column:
    """Return the ``patient_id`` join key, lowercased but not trimmed."""
    return lower(column).alias("patient_id")
