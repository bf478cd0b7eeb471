"""Encode texts as token ids using a pretrained ``tokenizers`` file.

Most words in a corpus are repeats. If the tokenizer encodes words independently, each worker caches
the token ids per word and tokenizes only cache misses, which is several times as fast.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caremill.llm.arrays import to_list_array, sizes_to_offsets
from caremill.llm.texts import NON_SPACE, TextBatch

# Per-worker memory budget for cached words and their token ids.
CACHE_BYTES = 96 << 20

_TEXTS_PER_CALL = 2_000
# Covers every kind of ASCII whitespace, plus characters whose encoding may depend on adjacent words.
_PROBE_TEXT = " It's  a\ttest ,\n\n'll 12 3.5\r\ne \u0301e\x0bΣ ΑΣ\x0c-- end. "


class TextEncoder:
    """Caching encoder that exactly matches the tokenizer in the JSON ``definition``. Adds no special tokens."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = self._encode_each([])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
        self._goes_by_word = (
            self._encode_each([probe]).values == self._encode_each(probe.split()).values
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and the flattened token ids."""
        if not self._goes_by_word:
            bounds = zip(texts.offsets[:-1], texts.offsets[1:] - 1)
            ids = self._encode_each([texts.data[start:end] for start, end in bounds])
            return np.diff(ids.offsets.to_numpy()), ids.values.to_numpy()
        words = texts.words(NON_SPACE)
        dict_encoded = words.to_arrow().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        token_counts = pc.list_value_length(ids).to_numpy()
        return (
            np.diff(sizes_to_offsets(token_counts)[words.offsets]),
            ids.flatten().to_numpy(),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, tokenizing any cache misses.

        A full cache stops accepting entries rather than evicting, since frequent words appear early.
        """
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_each(new_words.to_pylist())])
        if self._words.nbytes + self._ids.nbytes < self._cache_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_each(self, texts: list[bytes]) -> pa.ListArray:
        chunks = [to_list_array(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL]
            ]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            chunks.append(
                to_list_array(
                    np.fromiter(map(len, ids), np.int64),
                    np.fromiter(chain(*ids), np.uint32),
                )
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the process-wide encoder, so that its word cache is reused across tasks.

    Tokenizer parallelism is disabled by default so that each task uses only its own core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)
