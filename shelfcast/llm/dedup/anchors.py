"""Minimizers (Roberts et al., 2004): select one short substring per window based only on the window's content."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shelfcast.llm.core.arrays import RaggedArray
from shelfcast.llm.core.words import uint64_windows, keep_low_bytes, mix64

# Odd multiplier used in Fibonacci hashing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_anchor_runs(
    chunks: RaggedArray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group each chunk's sliding windows of ``window_size`` bytes into runs that share an anchor position.

    A window's anchor is its ``anchor_size``-byte substring with the smallest hash, taking the leftmost on
    ties. Identical windows therefore have identical anchors and are never in the same run. Every chunk
    must contain at least one full window.

    Returns:
        For each run: the 63-bit anchor hash, chunk index, first window's offset in the chunk, and window count.
    """
    initial_width = min(anchor_size, 8)
    hashes = _sliding_reduce(
        mix64(keep_low_bytes(uint64_windows(chunks.values), initial_width)),
        initial_width,
        anchor_size,
        _hash_pair,
    )
    min_hashes = _sliding_reduce(hashes, 1, window_size - anchor_size + 1, np.minimum)[
        : len(chunks.values) - window_size + 1
    ]

    stops = chunks.offsets[1:] - window_size + 1
    is_boundary = np.zeros(len(min_hashes) + 1, bool)
    is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
        hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    )
    is_boundary[chunks.offsets[:-1]] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_indices = np.searchsorted(chunks.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[chunk_indices]
    starts = boundaries[:-1][in_bounds]
    chunk_indices = chunk_indices[in_bounds]
    return (
        (mix64(min_hashes[starts]) >> 1).view(np.int64),
        chunk_indices,
        starts - chunks.offsets[chunk_indices],
        np.diff(boundaries)[in_bounds],
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width``, at most doubling the width per step."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * _HASH_MULTIPLIER
    combined ^= combined >> 32
    combined += right
    return combined
