"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets, concat_ranges

WHITESPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_byte_mask(members: str | bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for each byte value in ``members``."""
    mask = np.zeros(256, bool)
    mask[list(members.encode() if isinstance(members, str) else members)] = True
    return mask


NOT_WHITESPACE = ~make_byte_mask(WHITESPACE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read each sliding window ``data[i:i + 8]`` as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def keep_low_bytes(values: np.ndarray, byte_count: np.ndarray | int) -> np.ndarray:
    """Keep at most the low ``byte_count`` bytes of each value from :func:`uint64_windows`."""
    return values & _LOW_BYTE_MASKS[np.minimum(byte_count, 8)]


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: RaggedArray, word_bytes: np.ndarray = NOT_WHITESPACE
    ) -> WordSpans:
        """Tokenize each text into maximal runs of the bytes allowed by the ``word_bytes`` mask."""
        is_word_byte = word_bytes.take(texts.values)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
        ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def per_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-word values by text."""
        return RaggedArray(values, self.offsets)

    def spellings(self) -> RaggedArray:
        """Return the bytes of each word."""
        return RaggedArray(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_offsets(self.lengths),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the position-salted hashes of its 8-byte chunks."""
        chunk_counts = (self.lengths + 7) >> 3
        chunk_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        remaining_bytes = np.repeat(self.lengths, chunk_counts) - chunk_offsets
        chunks = keep_low_bytes(
            uint64_windows(self.data)[
                np.repeat(self.starts, chunk_counts) + chunk_offsets
            ],
            remaining_bytes,
        )
        return RaggedArray(
            mix64(chunks + mix64(remaining_bytes.view(np.uint64))),
            lengths_to_offsets(chunk_counts),
        ).sums(np.uint64)
