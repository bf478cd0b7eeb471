"""Exact substring deduplication across the corpus, using suffix arrays.

A window is a substring of the configured length. Sharding by document would require merging every
pair of shards, so the data is partitioned by content instead, which co-locates equal windows:

1. A window's anchor (its minimizer) is the minimum hash of its shorter substrings. Equal windows have
   equal anchors and adjacent windows usually share one, so a text splits into a few excerpts per anchor.
2. An anchor that occurs only once cannot be part of a repeat. Excerpts for all other anchors are
   extracted, deduplicated with an occurrence count, and partitioned by anchor.
3. Each task splits its excerpts into shards and finds equal windows with each shard's suffix array and
   longest common prefix (LCP) array. When an anchor crosses a shard boundary, the sorted windows
   are merged by binary search.
4. Skewed anchors with too much data for one task, such as at the edge of a passage found in a third
   of all documents, have their excerpts reprocessed with the whole window as the anchor.

Hashes only determine partitioning. Window equality is checked on the actual bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from caremill.functions.aggregates import total
from caremill.llm.arrays import (
    flag_run_starts,
    eight_byte_view,
    merge_spans,
    mix64,
    to_struct_list_array,
    find_runs,
    split_by_size,
    expand_segment_indices,
)
from caremill.llm.corpus import (
    KEY_TYPE,
    Columns,
    arrow_schema,
    attach_results,
    document_key,
    map_groups,
    map_texts,
    read_documents,
    unique_column_name,
    text_as_bytes,
    with_fields,
    join_texts,
)
from caremill.llm.suffix_arrays import (
    compute_lcp_array,
    search_substrings,
    build_suffix_array,
)
from caremill.llm.texts import TextBatch
from caremill.operators.joins import lookup_join
from caremill.storage import ScratchSpace

REPEAT_BYTES = 200

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_REMOVAL_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed_spans {_SPANS_TYPE}, kept_bytes binary"
)
# Maximum windows per excerpt; only periodic text reaches this limit. Must be a power of two.
_MAX_WINDOWS = 4096
_SECTION_BYTES = 1 << 17
_SHARDS_PER_BUCKET = 16


@dataclass(frozen=True)
class RepeatSearch:
    """Finds windows of ``length`` bytes that occur more than once. The other settings only affect performance.

    ``shard_bytes`` is the amount of text per suffix array, which is fastest when it fits in the CPU
    cache. ``crowd_bytes`` is the skew threshold: the most text a task processes for one anchor.
    ``anchor_bytes`` is the anchor length, by default a third of a window.
    """

    length: int = REPEAT_BYTES
    shard_bytes: int = 1 << 18
    crowd_bytes: int = 8 << 20
    anchor_bytes: int | None = None

    def __post_init__(self) -> None:
        if not 1 <= self._anchor_length <= self.length:
            raise ValueError("length must be positive and at least anchor_bytes.")

    @property
    def _anchor_length(self) -> int:
        return self.anchor_bytes or max(self.length // 3, 1)

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return the repeated byte ``spans`` for each ``key`` whose ``text`` has any. Spans may overlap."""
        spark = texts.sparkSession
        with ScratchSpace(spark) as scratch:
            excerpts = self._excerpts_of_shared_anchors(texts, scratch)
            excerpt_sizes = excerpts.select("excerpt", "size").distinct()
            anchor_loads = scratch.save(
                excerpt_sizes.groupBy(col("excerpt.id").alias("anchor")).agg(
                    F.sum("size").alias("load")
                )
            )
            total_bytes, max_load_bytes = anchor_loads.agg(
                total("load"), F.max("load")
            ).first()
            unique_excerpts = excerpts.groupBy("excerpt", "text").agg(
                count("*").alias("copies")
            )
            unique_excerpts = unique_excerpts.withColumn("anchor", col("excerpt.id"))

            if (
                max_load_bytes or 0
            ) > self.crowd_bytes and self._anchor_length < self.length:
                skewed_anchors = anchor_loads.where(
                    col("load") > self.crowd_bytes
                ).select("anchor")
                unique_excerpts = scratch.save(unique_excerpts)
                matches = self._search(
                    unique_excerpts.join(skewed_anchors, "anchor", "left_anti"),
                    total_bytes,
                ).unionByName(
                    self._search_crowded(
                        unique_excerpts.join(skewed_anchors, "anchor", "left_semi")
                    )
                )
            else:
                matches = self._search(unique_excerpts, total_bytes)

            doc_matches = lookup_join(
                excerpts.select("key", "offset", "excerpt"),
                scratch.save(matches),
                ["excerpt"],
                "inner",
            )
            doc_span = struct(
                *[
                    (col("offset") + col(bound)).alias(bound)
                    for bound in ("start", "end")
                ]
            )
            spans = doc_matches.select("key", "offset", inline("spans"))
            return scratch.keep(
                spans.groupBy("key").agg(collect_set(doc_span).alias("spans"))
            )

    def _excerpts_of_shared_anchors(
        self, texts: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return the document key, offset, size, text and excerpt key of each excerpt that may contain a repeat."""
        schema = f"key {KEY_TYPE}, offset int, size int, anchor bigint, recurs boolean"
        anchor_runs = scratch.save(
            map_texts(texts, self._anchor, schema, _SECTION_BYTES)
        )
        occurrence_count = F.sum(1 + col("recurs").cast("int")).alias("sightings")
        shared_anchors = (
            anchor_runs.groupBy("anchor")
            .agg(occurrence_count)
            .where(col("sightings") > 1)
            .select("anchor")
        )
        candidates = scratch.save(
            lookup_join(anchor_runs, shared_anchors, ["anchor"], "left_semi")
            .groupBy("key")
            .agg(
                sort_array(collect_set(struct("offset", "size", "anchor"))).alias(
                    "places"
                )
            )
        )
        scratch.release(anchor_runs)
        schema = f"key {KEY_TYPE}, offset int, size int, anchor bigint, text binary"
        extracted = map_texts(join_texts(candidates, texts), _extract_excerpts, schema)
        excerpt_key = struct(
            col("anchor").alias("id"), xxhash64("text").alias("checksum")
        )
        excerpts = scratch.save(
            extracted.withColumn("excerpt", excerpt_key).drop("anchor")
        )
        scratch.release(candidates)
        return excerpts

    def _anchor(self, rows: pa.RecordBatch, texts: TextBatch) -> Columns:
        """Return one row per run of windows sharing an anchor; ``recurs`` is true if the anchor repeats in the run."""
        sections = [
            self._anchor_section(texts, start)
            for start in range(0, len(texts.data), _SECTION_BYTES)
        ]
        doc_indices, offsets, sizes, anchors, recurs = map(
            np.concatenate, zip(*sections)
        )
        return {
            "key": rows["key"].take(doc_indices),
            "offset": offsets,
            "size": sizes,
            "anchor": anchors,
            "recurs": recurs,
        }

    def _anchor_section(self, texts: TextBatch, start: int) -> tuple[np.ndarray, ...]:
        """Find the anchor runs for windows starting in one section, which bounds memory use on long texts."""
        hashes = _hash_substrings(
            texts.data[start : start + _SECTION_BYTES + self.length],
            self._anchor_length,
        )
        min_positions = _sliding_window_argmin(
            hashes, self.length - self._anchor_length + 1
        )
        doc_starts = texts.offsets[:-1] - start
        low = np.maximum(doc_starts, 0)
        high = np.minimum(doc_starts + texts.sizes - self.length + 1, _SECTION_BYTES)
        doc_indices, window_offsets = expand_segment_indices(np.maximum(high - low, 0))
        anchor_positions = min_positions[low[doc_indices] + window_offsets]
        anchors = hashes[anchor_positions].view(np.int64)
        run_starts, run_lengths = find_runs(
            flag_run_starts(anchors) | (window_offsets & _MAX_WINDOWS - 1 == 0)
        )
        offsets = (low - doc_starts)[doc_indices[run_starts]] + window_offsets[
            run_starts
        ]
        recurs = (
            anchor_positions[run_starts]
            != anchor_positions[run_starts + run_lengths - 1]
        )
        return (
            doc_indices[run_starts],
            offsets,
            run_lengths + self.length - 1,
            anchors[run_starts],
            recurs,
        )

    def _search(self, unique_excerpts: DataFrame, total_bytes: int) -> DataFrame:
        shuffle_partitions = int(
            unique_excerpts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = max(
            total_bytes // (self.shard_bytes * _SHARDS_PER_BUCKET), shuffle_partitions
        )
        bucketed = unique_excerpts.withColumn(
            "bucket", pmod("anchor", lit(num_buckets))
        )
        return map_groups(
            bucketed,
            "bucket",
            self._search_bucket,
            f"excerpt {KEY_TYPE}, spans {_SPANS_TYPE}",
        )

    def _search_crowded(self, unique_excerpts: DataFrame) -> DataFrame:
        copy_number = explode(sequence(lit(1), least("copies", lit(2))))
        texts = unique_excerpts.select(
            col("excerpt").alias("key"), "text", copy_number
        ).select("key", "text")
        return (
            replace(self, anchor_bytes=self.length)
            .spans(texts)
            .withColumnRenamed("key", "excerpt")
        )

    def _search_bucket(self, bucket: pa.Table) -> Columns:
        bucket = bucket.sort_by("anchor")
        excerpts = TextBatch.of(bucket["text"])
        excerpt_indices, positions = expand_segment_indices(
            excerpts.sizes - self.length + 1
        )
        positions += excerpts.offsets[excerpt_indices]
        canonical_ids = self._first_equal_windows(
            excerpts, bucket["anchor"].to_numpy(), excerpt_indices, positions
        )
        is_repeated = (np.bincount(canonical_ids) > 1)[canonical_ids] | (
            bucket["copies"].to_numpy() > 1
        )[excerpt_indices]
        run_starts, run_lengths = find_runs(
            flag_run_starts(is_repeated) | flag_run_starts(excerpt_indices)
        )
        run_starts, run_lengths = (
            run_starts[is_repeated[run_starts]],
            run_lengths[is_repeated[run_starts]],
        )
        starts, ends = merge_spans(
            positions[run_starts], positions[run_starts] + run_lengths + self.length - 1
        )
        span_excerpt_indices = np.searchsorted(excerpts.offsets, starts, "right") - 1
        matched_indices, span_counts = np.unique(
            span_excerpt_indices, return_counts=True
        )
        excerpt_starts = excerpts.offsets[span_excerpt_indices]
        return {
            "excerpt": bucket["excerpt"].take(matched_indices),
            "spans": to_struct_list_array(
                span_counts, start=starts - excerpt_starts, end=ends - excerpt_starts
            ),
        }

    def _first_equal_windows(
        self,
        excerpts: TextBatch,
        anchors: np.ndarray,
        excerpt_indices: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Map each window to the index of the canonical window with the same bytes."""
        uint64_view = eight_byte_view(excerpts.data)
        canonical_ids = np.empty(len(positions), np.int64)
        # Sorted distinct windows of the last anchor seen, carried over because it may continue in the next shard.
        carryover = np.zeros(0, np.int64)
        for shard in split_by_size(excerpts.sizes + 1, self.shard_bytes):
            start, end = excerpts.offsets[[shard.start, shard.stop]]
            suffix_array = build_suffix_array(excerpts.bytes[start:end], self.length)
            prefix_groups = np.cumsum(
                compute_lcp_array(uint64_view[start:], suffix_array, self.length)
                < self.length
            )

            shard_windows = np.arange(*np.searchsorted(positions, [start, end]))
            window_by_offset = np.full(end - start, -1)
            window_by_offset[positions[shard_windows] - start] = shard_windows
            is_window = window_by_offset[suffix_array] >= 0
            sorted_windows = window_by_offset[suffix_array[is_window]]
            is_first = flag_run_starts(prefix_groups[is_window])
            unique_windows = sorted_windows[is_first]

            window_anchors = anchors[excerpt_indices[unique_windows]]
            boundary_indices = np.flatnonzero(
                np.isin(window_anchors, anchors[[shard.start, shard.stop - 1]])
            )
            ranks, is_seen = search_substrings(
                uint64_view,
                positions[carryover],
                positions[unique_windows[boundary_indices]],
                self.length,
            )
            unique_windows[boundary_indices[is_seen]] = carryover[ranks[is_seen]]
            carryover = np.insert(
                carryover, ranks[~is_seen], unique_windows[boundary_indices[~is_seen]]
            )
            carryover = carryover[
                anchors[excerpt_indices[carryover]] == anchors[shard.stop - 1]
            ]
            canonical_ids[sorted_windows] = unique_windows[np.cumsum(is_first) - 1]
        return canonical_ids


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes using prefix doubling."""
    hashed_length = min(length, 8)
    hashes = mix64(eight_byte_view(data) & 256**hashed_length - 1)
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = (
            hashes[:-step] * pow(0x9E3779B97F4A7C15, hashed_length, 2**64)
            + hashes[step:]
        )
        hashed_length += step
    return hashes


def _sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing the upper 32 bits of each hash."""
    packed_minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_size += step
    return (packed_minima & 0xFFFFFFFF).view(np.int64)


def _extract_excerpts(rows: pa.RecordBatch, texts: TextBatch) -> Columns:
    doc_indices = pc.list_parent_indices(rows["places"]).to_numpy()
    offsets, sizes, anchors = rows["places"].flatten().flatten()
    starts = (texts.offsets[doc_indices] + offsets.to_numpy()).tolist()
    excerpts = [
        texts.data[start : start + size]
        for start, size in zip(starts, sizes.to_pylist())
    ]
    return {
        "key": rows["key"].take(doc_indices),
        "offset": offsets,
        "size": sizes,
        "anchor": anchors,
        "text": excerpts,
    }


def _with_repeats_removed(
    documents: DataFrame, search: RepeatSearch, whole_characters: bool
) -> tuple[DataFrame, str]:
    """Add a struct column with the removed spans and remaining bytes; return the DataFrame and the column name."""
    result_type = pa.struct(arrow_schema(_REMOVAL_SCHEMA))

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_spans(text.as_py(), doc_spans.values, whole_characters)
                for text, doc_spans in zip(texts, spans)
            ],
            result_type,
        )

    result_col = unique_column_name(documents, "repeats")
    repeat_spans = search.spans(
        documents.select(document_key(), "text")
    ).withColumnRenamed("spans", result_col)
    result = arrow_udf(
        remove_batch_spans, StructType.fromDDL(_REMOVAL_SCHEMA)
    ).asNondeterministic()(text_as_bytes(), result_col)
    return (
        attach_results(documents, repeat_spans, result_col).withColumn(
            result_col, result
        ),
        result_col,
    )


def _remove_spans(text: bytes, spans: pa.StructArray, whole_characters: bool) -> tuple:
    if not len(spans):
        return len(text), 0, [], text
    starts, ends = (
        bounds.tolist()
        for bounds in merge_spans(*(field.to_numpy() for field in spans.flatten()))
    )
    retained_parts = [
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    ]
    if whole_characters:
        retained_parts = [
            part.decode(errors="ignore").encode() for part in retained_parts
        ]
    return (
        len(text),
        sum(ends) - sum(starts),
        list(zip(starts, ends)),
        b"".join(retained_parts),
    )


def find_repeats(
    documents: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Mark every byte covered by a window that also occurs elsewhere, in the same document or another.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` (``start`` and ``end`` byte offsets)
    and ``kept_bytes``, the remaining text. Windows may overlap but never cross documents. Every
    occurrence is marked, including the first, so duplicate rows at least one window long lose all their
    text. Null text is treated as empty, and text shorter than a window is unchanged.
    """
    deduplicated, result_col = _with_repeats_removed(
        documents, search, whole_characters=False
    )
    return with_fields(deduplicated, col(result_col)).drop(result_col)


def remove_repeats(
    documents: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Remove repeated substrings from ``text`` and update ``n_chars`` if that column exists.

    A multi-byte character split by a span boundary is removed too. Documents that lose all their text
    are dropped; documents without repeats, including null or empty ones, are unchanged.
    """
    deduplicated, result_col = _with_repeats_removed(
        documents, search, whole_characters=True
    )
    has_repeats = col(result_col)["n_removed"] > 0
    clean_text = col(result_col)["kept_bytes"].cast("string")

    def update_if_repeated(column: str, value: Column) -> Column:
        return when(
            has_repeats, value.cast(documents.schema[column].dataType)
        ).otherwise(col(column))

    updates = {"text": clean_text, "n_chars": F.length(clean_text)}
    return (
        deduplicated.where(~has_repeats | (clean_text != ""))
        .withColumns(
            {
                column: update_if_repeated(column, updates[column])
                for column in updates.keys() & documents.columns
            }
        )
        .drop(result_col)
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the bytes in repeats of 200 bytes or more and the SHA-256 of the remaining text."""
    return find_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
