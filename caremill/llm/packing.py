"""Pack documents into fixed-length training sequences with best-two-fit bin packing.

Only documents longer than a sequence are split. Piece lengths are hash-partitioned into groups of
bounded size, so each group follows the corpus's length distribution and is packed independently.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from caremill.llm.arrays import pack_binary, sizes_to_offsets, expand_segment_indices
from caremill.llm.corpus import (
    Columns,
    map_groups,
    map_texts,
    read_documents,
    unique_column_name,
)
from caremill.llm.texts import TextBatch
from caremill.llm.tokens import shared_encoder
from caremill.storage import ScratchSpace

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# Each group wastes about half a sequence, an overhead of 1 in 40,000 at this size.
PIECES_PER_GROUP = 50_000

_CHUNK_BYTES = 8 << 20


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length``
    and its ``ids`` as little-endian 32-bit integers. Null or empty text yields only ``end_id``. The
    tokenizer file, by default ``TOKENIZER_FILE`` in ``$TOKENIZER_DIR``, is sent to the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least one token.")
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenize_chunk = partial(
        _tokenize_and_split_chunk, path.read_text(encoding="utf-8"), capacity, end_id
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        documents.select("doc_id", "text"), tokenize_chunk, schema, _CHUNK_BYTES
    )


def _tokenize_and_split_chunk(
    definition: str, capacity: int, end_id: int, rows: pa.RecordBatch, texts: TextBatch
) -> Columns:
    token_counts, token_ids = shared_encoder(definition).encode(texts)
    doc_indices, piece_indices = expand_segment_indices(token_counts // capacity + 1)
    lengths = np.minimum(
        token_counts[doc_indices] + 1 - piece_indices * capacity, capacity
    )
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": pack_binary(
            lengths,
            np.insert(token_ids, sizes_to_offsets(token_counts)[1:], end_id).astype(
                "<u4", copy=False
            ),
        ),
    }


class _UnpackedLengths:
    """Multiset of the piece lengths not yet assigned to a bin."""

    def __init__(self, lengths: np.ndarray) -> None:
        self._counts = np.bincount(lengths)
        self._distinct = np.flatnonzero(self._counts).tolist()

    def take(self, length: int) -> None:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._distinct[bisect_right(self._distinct, length) - 1]

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self._distinct, length)
        self._counts[length] += 1

    def longest(self, free_space: int) -> int:
        """Return the largest length that fits in ``free_space``, or 0 if none does."""
        index = bisect_right(self._distinct, free_space)
        return self._distinct[index - 1] if index else 0

    def best_two(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths that best fill ``free_space``, or an empty tuple if no pair fits.

        Ties go to the most balanced pair, which saves the short pieces for later gaps.
        """
        candidates = np.flatnonzero(self._counts[:free_space])
        max_partner_lengths = np.minimum(
            free_space - candidates, candidates - (self._counts[candidates] == 1)
        )
        partner_indices = np.searchsorted(candidates, max_partner_lengths, "right") - 1
        pair_sums = np.where(
            partner_indices >= 0, candidates + candidates[partner_indices], 0
        )
        if not pair_sums.any():
            return ()
        best_index = pair_sums.argmax()
        return int(candidates[best_index]), int(candidates[partner_indices[best_index]])


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack lengths from 1 to ``capacity`` into bins (Friesen and Langston, 1991).

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then swapped
    for the two unpacked pieces that best fill the resulting gap, until a swap no longer reduces waste.
    """
    if len(lengths) and not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    unpacked, bins = _UnpackedLengths(lengths), []
    while unpacked.longest(capacity):
        current_bin, free_space = [], capacity
        while length := unpacked.longest(free_space):
            unpacked.take(length)
            current_bin.append(length)
            free_space -= length
        while (
            free_space
            and len(current_bin) > 1
            and sum(pair := unpacked.best_two(free_space + current_bin[-1]))
            > current_bin[-1]
        ):
            for length in pair:
                unpacked.take(length)
            unpacked.put_back(current_bin.pop())
            current_bin = sorted([*current_bin, *pair], reverse=True)
            free_space = capacity - sum(current_bin)
        bins.append(current_bin)
    return bins


def assign_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack pieces by ``length``, adding each piece's ``sequence_id`` and its ``offset`` in that sequence.

    Pieces are laid out contiguously from offset 0, longest first. Ties are broken by input order, and
    duplicate rows are separate pieces. Only lengths are shuffled to the packing tasks, about
    ``group_pieces`` per group; the other columns are materialized and joined to the assignments.
    """
    row_id_col = unique_column_name(pieces, "number")
    with ScratchSpace(pieces.sparkSession) as scratch:
        # Materialize the row IDs before using them, so group assignment is deterministic across task retries.
        indexed = scratch.keep(
            pieces.drop("sequence_id", "offset").withColumn(
                row_id_col, monotonically_increasing_id()
            )
        )
        num_groups = max(-(-indexed.count() // group_pieces), 1)
        bucketed = indexed.select(
            row_id_col, "length", pmod(xxhash64(row_id_col), lit(num_groups))
        )
        pack_group = partial(_pack_group, capacity, num_groups)
        schema = "number bigint, sequence_id bigint, offset bigint"
        assignments = scratch.keep(
            map_groups(
                bucketed.toDF("number", "length", "group"), "group", pack_group, schema
            )
        )
    # Force a sort-merge join: assignments grow with the corpus and must not be broadcast, even if they compress well.
    return indexed.join(
        assignments.withColumnRenamed("number", row_id_col).hint("merge"),
        row_id_col,
        "left",
    ).drop(row_id_col)


def _pack_group(capacity: int, groups: int, group: pa.Table) -> Columns:
    """Assign a sequence ID and offset to each piece in a group. IDs are interleaved across ``groups``."""
    group = group.sort_by([("length", "ascending"), ("number", "ascending")])
    bins = best_two_fit(group["length"].to_numpy(), capacity)
    lengths = np.concatenate(bins)
    pieces_per_bin = np.fromiter(map(len, bins), np.int64)
    bin_indices, positions_in_bin = expand_segment_indices(pieces_per_bin)
    group_offsets = sizes_to_offsets(lengths)[:-1]
    length_order = np.argsort(lengths, kind="stable")
    return {
        "number": group["number"],
        "sequence_id": (bin_indices * groups + group["group"][0].as_py())[length_order],
        "offset": (
            group_offsets - group_offsets[np.arange(len(lengths)) - positions_in_bin]
        )[length_order],
    }


def pack_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Return the ``tokenize_and_split`` rows, including ``ids``, with ``sequence_id``, ``offset`` and ``ids_crc32``."""
    pieces = tokenize_and_split(documents, tokenizer_path, capacity, end_id)
    return assign_sequences(pieces, capacity).withColumn("ids_crc32", crc32("ids"))


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, ``ids``, and its pieces' ``doc_ids`` and ``lengths``.

    Token IDs are little-endian 32-bit integers, without padding.
    """
    return assemble_sequences(pack_pieces(documents, tokenizer_path, capacity, end_id))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_pieces`` into one row per sequence, as returned by ``pack_sequences``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each piece to a 2,048-token sequence, replacing its ``ids`` with the ``ids_crc32`` checksum."""
    pieces = tokenize_and_split(documents, tokenizer_path)
    return assign_sequences(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def plan_corpus_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plan for packing the whole corpus into 2,048-token sequences."""
    return build_packing_plan(read_documents(spark, data_dir))
