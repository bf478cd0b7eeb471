"""Detect benchmark contamination in the training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. A binary
search for every suffix of every benchmark item finds all verbatim matches at their full length.
The benchmark is sent to tasks in blocks of bounded size. A single block requires no document
shuffle. Each additional block adds a pass that persists only its matches; these are joined back once.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. They are
compared as bytes, not as hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    lit,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from caremill.llm.arrays import (
    flag_run_starts,
    merge_spans,
    to_struct_list_array,
    expand_segment_indices,
)
from caremill.llm.corpus import (
    Columns,
    attach_results,
    document_key,
    apply_text_udf,
    read_benchmark,
    read_documents,
    unique_column_name,
    text_as_bytes,
    with_fields,
)
from caremill.llm.suffix_arrays import match_suffixes, build_suffix_array
from caremill.llm.texts import ALPHANUMERIC, Spans, TextBatch
from caremill.operators.frames import union_by_name
from caremill.operators.ordered import BucketedWindow
from caremill.storage import ScratchSpace

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20

_LIST_FIELDS = ("hit_spans", "matches")


class _BenchmarkIndex:
    """A benchmark block encoded as word ids, with a -1 sentinel after each item, and the suffixes to search for."""

    def __init__(self, block: pa.Table, window: int) -> None:
        words = TextBatch.of(block["text"]).lower().words(ALPHANUMERIC)
        encoded = words.to_arrow().dictionary_encode()
        self._ids = block["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._symbols, offsets = _append_sentinels(words, encoded.indices.to_numpy())
        self._depth = int(words.counts.max(initial=0)) + 1
        # Per suffix: item index, offset within the item, offset in the symbol array and minimum match length.
        min_lengths = np.clip(words.counts, 1, window)
        self._items, self._places = expand_segment_indices(
            words.counts - min_lengths + 1
        )
        self._starts = offsets[self._items] + self._places
        self._needed = min_lengths[self._items]

    def search(self, texts: TextBatch) -> Columns:
        """Return the word count, matched spans and longest match per item for each text in a shard."""
        words = texts.lower().words(ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.to_arrow(), self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols, offsets = _append_sentinels(words, word_ids)
        # Assign unique ids to sentinels and out-of-vocabulary words so that no two compare equal.
        unknown = np.flatnonzero(symbols < 0)
        symbols[unknown] = len(self._vocabulary) + np.arange(len(unknown))

        match_ends = np.zeros(len(symbols), np.int64)
        longest_matches = np.zeros((0, 5), np.int64)
        for length, suffixes, positions in self._occurrences(symbols):
            match_ends[positions] = positions + length
            doc_idx = np.searchsorted(offsets, positions, "right") - 1
            neg_lengths = np.full(len(positions), -length)
            match_columns = [
                doc_idx,
                self._items[suffixes],
                neg_lengths,
                positions - offsets[doc_idx],
                self._places[suffixes],
            ]
            longest_matches = _min_row_per_pair(
                np.concatenate([longest_matches, np.column_stack(match_columns)])
            )

        starts, ends = merge_spans(
            np.flatnonzero(match_ends), match_ends[match_ends > 0]
        )
        span_docs = np.searchsorted(offsets, starts, "right") - 1
        doc_idx, item_idx, neg_lengths, start, item_start = longest_matches.T.copy()
        return {
            "n_words": words.counts,
            "hit_spans": to_struct_list_array(
                np.bincount(span_docs, minlength=len(texts)),
                start=starts - offsets[span_docs],
                end=ends - offsets[span_docs],
            ),
            "matches": to_struct_list_array(
                np.bincount(doc_idx, minlength=len(texts)),
                item_id=self._ids.take(item_idx),
                start=start,
                item_start=item_start,
                length=-neg_lengths,
            ),
        }

    def _occurrences(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each match length in ascending order, the suffixes with exactly that match, and their shard positions."""
        suffix_array = build_suffix_array(symbols, self._depth)
        for length, suffixes, low, high in match_suffixes(
            symbols, suffix_array, self._symbols, self._starts
        ):
            ranges = np.flatnonzero((low < high) & (length >= self._needed[suffixes]))
            if len(ranges):
                # Deduplicate by (item, range): a repetitive item matches the same range from many suffixes.
                ranges = ranges[
                    np.unique(
                        (self._items[suffixes] * len(suffix_array) + low)[ranges],
                        return_index=True,
                    )[1]
                ]
                range_idx, offsets = expand_segment_indices((high - low)[ranges])
                yield length, suffixes[ranges][range_idx], suffix_array[
                    low[ranges][range_idx] + offsets
                ]


def _append_sentinels(
    words: Spans, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a -1 sentinel after each text and return the word ids with the adjusted text offsets."""
    return np.insert(
        word_ids.astype(np.int64), words.offsets[1:], -1
    ), words.offsets + np.arange(len(words.offsets))


def _min_row_per_pair(rows: np.ndarray) -> np.ndarray:
    """Group by the first two columns and return each group's lexicographically smallest row, in ascending order."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[flag_run_starts(rows[:, 0]) | flag_run_starts(rows[:, 1])]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the deduplicated items in one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    items = (
        benchmark.select("item_id", text_as_bytes())
        .distinct()
        .withColumn("draw", xxhash64("item_id", "text"))
    )
    ordering = BucketedWindow([], ["draw", "item_id", "text"], shiftright("draw", 54))
    cumulative_df = ordering.with_places(items, F.length("text") + 1)
    with ScratchSpace(benchmark.sparkSession) as scratch:
        blocks_df = scratch.save(
            cumulative_df.select(
                "item_id", "text", ceil(col("place") / block_bytes).alias("block")
            )
        )
        for block in range(blocks_df.agg(F.max("block")).first()[0] or 1):
            yield blocks_df.where(col("block") == block + 1).toArrow().sort_by(
                "item_id"
            )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of ``n_words``, ``hit_spans`` and ``matches``; return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("window must be at least one word.")
    spark = documents.sparkSession
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    fields = (
        "n_words bigint, hit_spans array<struct<start: int, end: int>>, "
        f"matches array<struct<item_id: {item_type}, start: int, item_start: int, length: int>>"
    )
    indexes = (
        _BenchmarkIndex(block, window) for block in _blocks(benchmark, block_bytes)
    )
    search_exprs = (
        apply_text_udf(spark, index.search, fields, SHARD_BYTES) for index in indexes
    )
    name = unique_column_name(documents, "found")
    extra_col = unique_column_name(documents, "later")
    df = documents.withColumn(name, next(search_exprs))
    extra_df = _run_additional_passes(documents, search_exprs, extra_col)
    if extra_df is None:
        return df, name
    merged = [
        concat(col(name)[field], flatten(col(extra_col)[field])).alias(field)
        for field in _LIST_FIELDS
    ]
    return (
        attach_results(df, extra_df, extra_col)
        .withColumn(name, struct(f"{name}.n_words", *merged))
        .drop(extra_col),
        name,
    )


def _run_additional_passes(
    documents: DataFrame, search_exprs: Iterable[Column], name: str
) -> DataFrame | None:
    """Collect each search's results into the array ``name`` per matched ``key``; return ``None`` if there are no searches."""
    with ScratchSpace(documents.sparkSession) as scratch:
        pass_dfs = []
        for block, search_expr in enumerate(search_exprs):
            hits = with_fields(
                documents.select(document_key(), "text"), search_expr
            ).where(size("matches") > 0)
            pass_dfs.append(
                scratch.save(
                    hits.select(
                        "key",
                        struct(lit(block).alias("block"), *_LIST_FIELDS).alias(name),
                    )
                )
            )
        if not pass_dfs:
            return None
        return scratch.keep(
            union_by_name(pass_dfs)
            .groupBy("key")
            .agg(sort_array(collect_set(name)).alias(name))
        )


def _count_covered_words(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            max_end.alias("reach"), (acc["words"] + newly_covered).alias("words")
        )

    initial = struct(lit(0).alias("reach"), lit(0).cast("bigint").alias("words"))
    return aggregate(sort_array(spans), initial, add_span)["words"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where documents contain ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Adds ``n_words``, ``n_hit`` (the number of matched words), ``hit_spans`` (their word offsets) and
    ``matches``: the longest match per item, as ``item_id``, ``start`` in the document,
    ``item_start`` and ``length``. Ties go to the earliest match. Null texts have no words, items
    without words never match, and duplicate items are counted once.
    """
    result_df, name = _with_matches(documents, benchmark, window, block_bytes)
    result = col(name)
    columns = {field: result[field] for field in ("n_words", "hit_spans", "matches")}
    return result_df.withColumns(
        {**columns, "n_hit": _count_covered_words(result["hit_spans"])}
    ).drop(name)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents with any benchmark match, as defined by ``find_contamination``."""
    result_df, name = _with_matches(documents, benchmark, window, block_bytes)
    return result_df.where(size(col(name)["matches"]) == 0).drop(name)


def report_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in 10-gram benchmark matches and a digest of the matched item ids.

    Items with a null id contribute to ``n_hit`` but are excluded from the item count and digest.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    result_df = find_contamination(documents, read_benchmark(spark, data_dir))
    item_ids = sort_array(
        array_distinct(array_compact(col("matches.item_id").cast("array<string>")))
    )
    return result_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )
