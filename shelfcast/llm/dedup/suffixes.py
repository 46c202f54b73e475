"""Per-shard suffix array construction by induced sorting (SA-IS), and the permuted longest-common-prefix (PLCP) array.

SA-IS follows Nong, Zhang and Chan (2009); PLCP follows Kärkkäinen, Manzini and Puglisi (2009).
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# Below this many suffixes per symbol, a plain loop is faster than a few vectorized operations per bucket.
_BULK_SCAN_THRESHOLD = 200
_MAX_COMPARISONS = 1 << 21


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. The last symbol must be the sentinel 0, and all others positive."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffix_types(text)
    # Treat the text as circular so the last suffix needs no special case: it is induced as the first one's predecessor.
    follows_s_type = np.roll(is_s_type, 1)
    is_lms = is_s_type & ~follows_s_type
    is_lml = follows_s_type & ~is_s_type
    lms_positions = np.flatnonzero(is_lms)
    lml_positions = np.flatnonzero(is_lml)
    l_pass = _InducedSortPass(text, ~is_s_type, lms_positions)
    s_pass = _InducedSortPass(text.max() - text, is_s_type, lml_positions)

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Induce L-type suffixes forwards from ``seeds``, then S-type suffixes backwards from the leftmost L-type (LML) ones."""
        l_suffixes = l_pass.run(seeds)
        return l_suffixes, s_pass.run(l_suffixes[is_lml[l_suffixes]][::-1])[::-1]

    _, s_suffixes = induce(lms_positions[np.argsort(text[lms_positions])])
    sorted_lms = s_suffixes[is_lms[s_suffixes]]
    lms_ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if lms_ranks.max() + 1 < len(lms_ranks):
        sorted_lms = lms_positions[build_suffix_array(lms_ranks)]
    # Within a bucket, L-type suffixes sort before S-type suffixes.
    suffixes = np.concatenate(induce(sorted_lms))
    return suffixes[np.argsort(text[suffixes], kind="stable")]


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each text position, the common prefix length of its suffix and the previous one in sorted order."""
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    # If the same symbol precedes both suffixes, the value is reducible: PLCP[i] = PLCP[i - 1] - 1.
    irreducible = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    match_ends = np.arange(len(text))
    match_ends[irreducible] += _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def flag_repeated_windows(segments: RaggedArray, length: int) -> np.ndarray:
    """Flag each offset whose window of ``length`` bytes fits in one segment and has an earlier occurrence."""
    positions = np.arange(len(segments.values)) + segments.rows
    # Symbol 0 is the sentinel, 1 terminates each segment, and byte values are shifted up by 2.
    text = np.ones(len(positions) + len(segments) + 1, np.int16)
    text[positions], text[-1] = segments.values.astype(np.int16) + 2, 0
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        build_plcp_array(text, suffix_array)[suffix_array] < length
    )
    is_duplicate = np.ones(len(text), bool)
    is_duplicate[np.minimum.reduceat(suffix_array, group_starts)] = False
    return is_duplicate[positions] & (
        segments.places + length <= np.repeat(segments.lengths, segments.lengths)
    )


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Classify each suffix as S-type (True) or L-type (False), based on the first symbol change after its start."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each substring from one leftmost S-type (LMS) position to the next."""
    by_position = np.empty(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    left, right = (
        text[concat_ranges(sorted_lms[same_length + step], lengths[same_length])]
        for step in (0, 1)
    )
    differs = np.ones(len(sorted_lms) - 1, bool)
    differs[same_length] = RaggedArray(
        left != right, lengths_to_offsets(lengths[same_length])
    ).sums(bool)
    by_position[sorted_lms] = lengths_to_offsets(differs)
    return by_position[lms_positions]


class _InducedSortPass:
    """An in-order bucket scan that appends each suffix's left neighbour to its own bucket if it is in ``type_mask``.

    Each bucket holds its induced suffixes followed by its ``seeds``, whose order may differ between runs.
    """

    def __init__(
        self, symbols: np.ndarray, type_mask: np.ndarray, seeds: np.ndarray
    ) -> None:
        alphabet_size = int(symbols.max()) + 1
        self._buckets = np.roll((symbols + 1) * type_mask - 1, 1)
        self._sizes = np.bincount(self._buckets + 1, minlength=alphabet_size + 1)[1:]
        seed_counts = np.bincount(symbols[seeds], minlength=alphabet_size)
        self._bounds = lengths_to_offsets(self._sizes + seed_counts)
        self._induced_slots = concat_ranges(self._bounds[:-1], self._sizes)
        self._seed_slots = concat_ranges(self._bounds[:-1] + self._sizes, seed_counts)

    def run(self, seeds: np.ndarray) -> np.ndarray:
        """Return the suffixes selected by ``type_mask``, in the order induced by the sorted ``seeds``."""
        slots = np.empty(self._bounds[-1], np.int32)
        slots[self._seed_slots] = seeds
        if len(slots) >= _BULK_SCAN_THRESHOLD * len(self._sizes):
            _induce_vectorized(slots, self._buckets, self._bounds, self._sizes)
        else:
            _induce_sequential(
                memoryview(slots),
                memoryview(self._buckets),
                memoryview(self._bounds.astype(np.int32)),
            )
        induced = slots[self._induced_slots].astype(np.int64)
        induced[induced < 0] = len(self._buckets) - 1
        return induced


def _induce_sequential(
    slots: memoryview, buckets: memoryview, heads: memoryview
) -> None:
    for suffix in slots:
        bucket = buckets[suffix]
        if bucket >= 0:
            head = heads[bucket]
            slots[head] = suffix - 1
            heads[bucket] = head + 1


def _induce_vectorized(
    slots: np.ndarray, buckets: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
) -> None:
    """Run the same scan as ``_induce_sequential``, processing all of a bucket's currently filled slots in each step."""
    heads, cursor = bounds[:-1].copy(), 0
    for symbol, end in enumerate(bounds[1:].tolist()):
        while cursor < end:
            stop = (
                end
                if heads[symbol] == bounds[symbol] + sizes[symbol]
                else heads[symbol]
            )
            suffixes = slots[cursor:stop]
            targets = buckets.take(suffixes)
            counts = np.bincount(targets + 1, minlength=len(heads) + 1)
            slots[concat_ranges(heads, counts[1:])] = (
                suffixes[np.argsort(targets, kind="stable")[counts[0] :]] - 1
            )
            heads += counts[1:]
            cursor = stop


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing in strides that grow as pairs are resolved."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs, n_compared = np.arange(len(left)), 0
    while len(active_pairs):
        offsets = n_compared + np.arange(
            max(min(n_compared, _MAX_COMPARISONS // len(active_pairs)), 2)
        )
        left_symbols, right_symbols = (
            text.take(starts[active_pairs, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = left_symbols != right_symbols
        lengths[active_pairs] = n_compared + mismatches.argmax(axis=1)
        active_pairs, n_compared = active_pairs[
            ~mismatches.any(axis=1)
        ], n_compared + len(offsets)
    return lengths
