"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caremill.llm.texts import TextBatch
from caremill.operators.frames import create_literal_df

SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "ve", "dor", "an", "el", "pra", "su", "né")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "!!! ???",
    "ÄÖÜ äöü 😀 漢字",
    "nul\0byte and\xa0no-break\x1fspace",
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "node",
    "size",
    "digest",
    "spans",
    "label",
    "count",
    "checksum",
    "score",
    "kept",
    "n_words",
    "matches",
    "findings",
    "length",
    "offset",
    "_key",
    "_RECORD",
    "__record",
    "_repeats",
    "_found",
    "a.dotted name",
)


def make_texts(texts: Iterable[str | None]) -> TextBatch:
    return TextBatch.of(pa.array(list(texts), pa.string()))


def words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``n_words`` random words, grouped into ten-word sentences."""
    all_words = words(rng, n_words, syllables)
    return " ".join(
        " ".join(all_words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def make_rows_with_edge_cases(
    texts: Iterable[str],
) -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows, then append edge-case texts, a duplicate row, a reused id and two null-id rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, rows[2][1]),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_extra_columns_unchanged(result_df: DataFrame) -> None:
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert all(set(row[2:]) == {"extra"} for row in result_df.collect())
