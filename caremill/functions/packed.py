"""Expressions for text that packs several scores, such as ``'Rash:34;Joint Pain:12'``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, split, struct, transform

from caremill.functions.numbers import digits_to_int

# Source format: semicolon-separated entries of the form name:integer.
ENTRY_SEPARATOR = ";"
# The lookbehind anchors the name and the possessive quantifier prevents backtracking, keeping matching linear.
PAIR_PATTERN = "(?<![^:])([^:]++):([0-9]+)"


def pieces(packed: Column | str) -> Column:
    """Split a delimited string into entries. An empty string yields one entry and null yields null."""
    return split(packed, ENTRY_SEPARATOR)


def extract_pair_name(entry: Column | str) -> Column:
    """Extract the untrimmed name of an entry's first pair, or an empty string if there is no pair."""
    return regexp_extract(entry, PAIR_PATTERN, 1)


def extract_pair_value(entry: Column | str) -> Column:
    """Extract the value of an entry's first pair, or null if it is missing or overflows a 32-bit integer."""
    return digits_to_int(regexp_extract(entry, PAIR_PATTERN, 2))


def pairs(packed: Column | str) -> Column:
    """Parse a delimited string into an array of ``(name, value)`` structs, dropping invalid entries."""
    parsed = transform(
        pieces(packed),
        lambda entry: struct(
            extract_pair_name(entry).alias("name"),
            extract_pair_value(entry).alias("value"),
        ),
    )
    return F.filter(parsed, lambda pair: pair["value"].isNotNull())
