"""Text batches stored as a contiguous UTF-8 buffer, with words represented as byte offsets into it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caremill.llm.arrays import (
    eight_byte_view,
    mix64,
    sizes_to_offsets,
    split_by_size,
    expand_segment_indices,
)


def byte_set(members: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


# Word alphabets: anything but ASCII whitespace, or ASCII letters and digits plus all non-ASCII bytes.
NON_SPACE = byte_set(byte for byte in range(256) if not bytes([byte]).isspace())
ALPHANUMERIC = byte_set(
    byte for byte in range(256) if bytes([byte]).isalnum() or byte >= 0x80
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# The base is odd so that its powers are invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated texts, each newline-terminated so that no word or line crosses a text boundary."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        texts = column.cast(pa.large_binary()).fill_null(b"")
        return cls(
            b"\n".join([*texts.to_pylist(), b""]),
            sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets) - 1

    @property
    def bytes(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> TextBatch:
        """Return a batch with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.offsets)

    def flags(self, members: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in the given ``byte_set``."""
        return np.frombuffer(self.data.translate(members), bool)

    def words(self, alphabet: bytes) -> Spans:
        """Split the texts into words: maximal runs of bytes from the given ``byte_set``."""
        boundaries = np.flatnonzero(np.diff(self.flags(alphabet), prepend=False))
        return Spans(self, boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        """Split the texts on newlines. An empty text has one empty line."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        return Spans(self, np.concatenate([[0], ends + 1])[:-1], ends)


def iter_text_batches(
    column: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield size-bounded batches of a text column with their row slices. Texts are never split."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    for row_slice in split_by_size(sizes + 1, max_bytes):
        yield row_slice, TextBatch.of(column[row_slice])


@dataclass(frozen=True)
class Spans:
    """Half-open byte ranges of the words or lines in a text batch, in ascending order."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def where(self, mask: np.ndarray) -> Spans:
        """Return the spans selected by ``mask``."""
        return Spans(self.texts, self.starts[mask], self.ends[mask])

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first span, followed by the total span count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes, stable across batches. Spans must be non-empty."""
        sizes = self.ends - self.starts
        block_counts = (sizes + 7) >> 3
        span_indices, block_offsets = expand_segment_indices(block_counts)
        block_offsets <<= 3
        remaining = sizes[span_indices] - block_offsets
        blocks = (
            eight_byte_view(self.texts.data)[self.starts[span_indices] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.cumsum(mix64(blocks + remaining.view(np.uint64) * _HASH_BASE))[
            np.cumsum(block_counts) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))

    def grams(
        self, length: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position in the text and rolling hash of each n-gram of ``length`` spans.

        With ``whole_if_short``, a text with fewer spans (but at least one) yields a single shorter n-gram.
        """
        min_ngrams = np.minimum(self.counts, 1) if whole_if_short else 0
        text_indices, positions = expand_segment_indices(
            np.maximum(self.counts - length + 1, min_ngrams)
        )
        starts = self.offsets[text_indices] + positions
        ends = (
            np.minimum(starts + length, self.offsets[text_indices + 1])
            if whole_if_short
            else starts + length
        )
        prefix_sums, inverse_powers = self._rolling
        return (
            text_indices,
            positions,
            mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
        )

    def to_arrow(self, data_type: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return the contents of the spans as a large binary or large string Arrow array."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.texts.data)]
        gaps_and_spans = pa.Array.from_buffers(data_type, len(boundaries) - 1, buffers)
        return gaps_and_spans.take(np.arange(1, len(boundaries) - 1, 2))

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverse_powers,
        )
