"""Word-level token cache that avoids tokenising repeated words.

A few frequent words make up most of a corpus. If a tokenizer is guaranteed never to cross a given kind of
boundary, texts can be split there, the distinct words encoded once, and the token ids concatenated.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa

from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets
from shelfcast.sources.files import PathName

# Words are deduplicated per slice, so larger slices need proportionally fewer cache lookups.
TOKENIZE_SLICE_BYTES = 1 << 21
# Text without spaces produces very long words, so the total number of cached token ids is also capped.
_IDS_PER_WORD = 8


def resolve_tokenizer_path(name: str, directory: PathName | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"] if directory is None else directory) / name


class WordTokenCache:
    """Caches token ids for ``capacity`` words. Eviction keeps the oldest half, as frequent words appear early."""

    def __init__(
        self, encode_words: Callable[[list[str]], list], capacity: int = 1 << 20
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._numbers: dict[bytes, int] = {}
        self._ids = RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def encode(self, texts: RaggedArray, split_mask: np.ndarray) -> RaggedArray:
        """Encode UTF-8 texts to token ids. Words start at each text's first byte and where ``split_mask`` is true."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        ids = self._look_up(words.dictionary.to_numpy(zero_copy_only=False)).take(
            words.indices.to_numpy()
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, words: np.ndarray) -> RaggedArray:
        max_ids = self._capacity * _IDS_PER_WORD
        if len(self._ids) > self._capacity or len(self._ids.values) > max_ids:
            cutoff = min(
                self._capacity // 2,
                np.searchsorted(self._ids.offsets[1:], max_ids // 2),
            )
            self._numbers, self._ids = dict(
                islice(self._numbers.items(), cutoff)
            ), self._ids.take(np.arange(cutoff))
        indices = np.fromiter(
            map(self._numbers.get, words, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(indices < 0)
        encoded = (
            self._encode_words([word.decode() for word in words[misses]])
            if len(misses)
            else []
        )
        added = RaggedArray.of_lists(pa.array(encoded, pa.list_(pa.int32())))
        indices[misses] = len(self._ids) + np.arange(len(misses))
        self._ids = RaggedArray(
            np.append(self._ids.values, added.values),
            lengths_to_offsets(np.append(self._ids.lengths, added.lengths)),
        )
        self._numbers.update(zip(words[misses], indices[misses].tolist(), strict=True))
        return self._ids.take(indices)
