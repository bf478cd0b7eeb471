"""Suffix array construction, longest common prefix (LCP) arrays and binary search for a single shard."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from caremill.llm.arrays import flag_run_starts

# Kasai's algorithm is sequential, so it is vectorized across blocks of this many positions.
_LCP_STRIDE = 16


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of non-negative ``symbols``, sorted by at least the first ``depth`` symbols.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes are first sorted by as many symbols
    as fit in one integer. Each pass then doubles the sorted depth by re-sorting only the tied
    groups, keyed on the rank of the suffix that starts that many symbols later.
    """
    size = len(symbols)
    if not size:
        return np.zeros(0, np.int64)
    index_bits = size.bit_length()
    codes = np.cumsum(np.bincount(symbols) > 0)[symbols]
    code_bits = int(codes.max()).bit_length()
    sorted_depth = max((63 - index_bits) // code_bits, 1)
    padded = np.concatenate([codes, np.zeros(sorted_depth, np.int64)])
    keys = codes
    for offset in range(1, sorted_depth):
        keys = keys << code_bits | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    # A group's rank is its first slot, 1-based; the empty suffix has rank 0 and sorts first.
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while True:
        keys, suffixes = _sort_by(keys, suffixes, index_bits)
        suffix_array[slots] = suffixes
        is_group_start = flag_run_starts(keys)
        group_ranks = np.maximum.accumulate(np.where(is_group_start, slots, 0)) + 1
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if sorted_depth >= depth or not len(tied):
            return suffix_array
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            group_ranks[tied] << index_bits
            | ranks[np.minimum(suffixes + sorted_depth, size)]
        )
        sorted_depth *= 2


def _sort_by(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Pairs are packed into one integer when they fit, which is 3x as fast."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & (1 << value_bits) - 1


def compute_lcp_array(
    byte_windows: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor, capped at ``limit``.

    ``byte_windows`` is the ``eight_byte_view`` of the text. The LCP drops by at most one byte from
    one text position to the next (Kasai et al., 2001), so each comparison resumes from that bound.
    """
    size = len(suffix_array)
    ranks = np.full(size + 2, -1)
    ranks[suffix_array] = np.arange(size)
    predecessors = np.concatenate([[size], suffix_array])[ranks[:size]]
    lcp_by_position = np.empty(size, np.int64)
    min_lcp = np.zeros(-(-size // _LCP_STRIDE), np.int64)
    for offset in range(min(_LCP_STRIDE, size)):
        current = np.arange(offset, size, _LCP_STRIDE)
        previous = predecessors[current]
        lcp = _extend_common_prefixes(
            byte_windows,
            current,
            previous,
            min_lcp[: len(current)],
            np.minimum(limit, size - np.maximum(current, previous)),
        )
        lcp_by_position[current] = lcp
        # Suffixes tied up to the sorted depth may be out of order, in which case the bound does not hold.
        min_lcp = np.where(
            ranks[previous + 1] < ranks[current + 1], np.maximum(lcp - 1, 0), 0
        )
    return lcp_by_position[suffix_array]


def _extend_common_prefixes(
    byte_windows: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_lcp: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing eight bytes at a time from ``min_lcp``."""
    lcp = min_lcp.copy()
    active = np.flatnonzero(lcp < limit)
    while len(active):
        matched_bytes = lcp[active]
        diff = (
            byte_windows[left[active] + matched_bytes]
            ^ byte_windows[right[active] + matched_bytes]
        )
        matched_bytes += np.bitwise_count((diff - 1) & ~diff) >> 3
        lcp[active] = matched_bytes
        active = active[(diff == 0) & (matched_bytes < limit[active])]
    return np.minimum(lcp, limit)


def search_substrings(
    byte_windows: np.ndarray,
    sorted_starts: np.ndarray,
    query_starts: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for the ``length``-byte substrings at ``query_starts`` among those at ``sorted_starts``.

    Returns each query's lower bound and whether it is an exact match. The prefix that a query
    shares with both ends of its search range is not compared again (Manber and Myers, 1993).
    """
    low = np.zeros(len(query_starts), np.int64)
    high = np.full(len(query_starts), len(sorted_starts))
    low_lcp = np.zeros_like(low)
    high_lcp = np.zeros_like(low)
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) >> 1
        queries = query_starts[active]
        candidates = sorted_starts[middle]
        min_lcp = np.minimum(low_lcp[active], high_lcp[active])
        lcp = _extend_common_prefixes(
            byte_windows, queries, candidates, min_lcp, np.full(len(queries), length)
        )
        is_less = (lcp < length) & (
            byte_windows[candidates + lcp] & 0xFF < byte_windows[queries + lcp] & 0xFF
        )
        go_right = active[is_less]
        go_left = active[~is_less]
        low[go_right], low_lcp[go_right] = middle[is_less] + 1, lcp[is_less]
        high[go_left], high_lcp[go_left] = middle[~is_less], lcp[~is_less]
    return low, high_lcp == length


def match_suffixes(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Binary-search a suffix array for the suffixes of ``queries`` at ``starts``, one symbol at a time.

    Yields ``(length, query_ids, low, high)`` in ascending order of length: the suffixes in
    ``suffix_array[low:high]`` share exactly ``length`` symbols with the suffix at ``starts[query_ids]``.
    Each sequence must end in a sentinel that does not occur in the other, and the suffix array must
    be sorted to the depth of the longest query.
    """
    query_ids = np.arange(len(starts))
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    for length in count():
        if not len(query_ids):
            return
        targets = queries[starts[query_ids] + length]
        match_start = _lower_bound(symbols[length:], suffix_array, low, high, targets)
        match_end = _lower_bound(
            symbols[length:], suffix_array, match_start, high, targets + 1
        )
        yield length, np.tile(query_ids, 2), np.concatenate(
            [low, match_end]
        ), np.concatenate([match_start, high])
        has_match = match_start < match_end
        query_ids = query_ids[has_match]
        low = match_start[has_match]
        high = match_end[has_match]


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) >> 1
        is_less = symbols[suffix_array[middle]] < targets[active]
        low[active[is_less]] = middle[is_less] + 1
        high[active[~is_less]] = middle[~is_less]
    return low
