"""Word shingling, bottom-k sketches, and document comparison for a bounded-size tile within a single task."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from shelfcast.llm.core.batches import to_struct_array
from shelfcast.llm.core.words import WordSpans, mix64

SKETCH_TYPE = "struct<n_shingles long, set_digest binary, sketch array<long>>"

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    A document's shingle set holds its distinct n-grams of ``words`` words, after splitting on ASCII whitespace
    and lowercasing A-Z. A shorter text yields a single shingle, and a text with no words yields none.

    Attributes:
        percent: Jaccard threshold. Documents are linked if ``100 * intersection >= percent * union``.
        sketch_size: Number of smallest hash values retained in each sketch.
        miss_rate: Maximum false negative rate of the sketch filter for a pair exactly at the threshold.
    """

    words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent between 1 and 100")
        if self.least_matches < 1:
            raise ValueError(
                "the sketch is too small to keep the miss rate at this threshold"
            )

    @cached_property
    def least_matches(self) -> int:
        """Minimum number of hashes that near duplicates share in a full union sketch, allowing for ``miss_rate``."""
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * intersection >= self.percent * union

    def hashed_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as 64-bit hashes in ascending order."""
        words = _split_lowercase_words(texts)
        hashes = self._shingles(
            words.per_text(words.hashes()),
            lambda acc, word_hash: mix64(acc) + word_hash,
        )
        return hashes.like(mix64(hashes.values).view(np.int64)).distinct()

    def exact_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as small, collision-free ids, comparable only within this call."""
        words = _split_lowercase_words(texts)
        word_ids = (
            words.spellings()
            .to_binary()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
            + 1
        )

        def encode_pairs(
            prefix_ids: np.ndarray, next_word_ids: np.ndarray
        ) -> np.ndarray:
            return np.unique(
                prefix_ids * (len(word_ids) + 1) + next_word_ids, return_inverse=True
            )[1]

        return self._shingles(words.per_text(word_ids), encode_pairs).distinct()

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return one ``SKETCH_TYPE`` struct per text."""
        shingle_sets = self.hashed_sets(texts)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        bottom_k = shingle_sets.head(self.sketch_size).to_lists()
        return to_struct_array(
            {
                "n_shingles": shingle_sets.lengths,
                "set_digest": digests,
                "sketch": bottom_k,
            }
        )

    def _shingles(
        self,
        words: RaggedArray,
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> RaggedArray:
        counts = np.maximum(
            words.lengths - self.words + 1, np.minimum(words.lengths, 1)
        )
        # Zero-pad each text so that a short one still yields one full-width shingle.
        offsets = lengths_to_offsets(words.lengths + self.words)
        padded = np.zeros(offsets[-1], words.values.dtype)
        padded[concat_ranges(offsets[:-1], words.lengths)] = words.values
        shingle_starts = concat_ranges(offsets[:-1], counts)
        return RaggedArray(
            reduce(
                combine, (padded[shingle_starts + step] for step in range(self.words))
            ),
            lengths_to_offsets(counts),
        )


def _split_lowercase_words(texts: pa.Array) -> WordSpans:
    raw = RaggedArray.of_bytes(texts)
    return WordSpans.of(raw.like(_ASCII_LOWER.take(raw.values)))


class SketchIndex:
    """Inverted index over the sketch hashes of one tile."""

    def __init__(self, sketches: RaggedArray, rule: SimilaritySettings) -> None:
        self._rule = rule
        distinct_hashes, ranks = np.unique(sketches.values, return_inverse=True)
        self._ranks = sketches.like(ranks)
        self._absent = len(distinct_hashes)
        self._holders = RaggedArray(
            sketches.rows[np.argsort(ranks)], lengths_to_offsets(np.bincount(ranks))
        )
        self._padded = np.full(
            (len(sketches), rule.sketch_size), self._absent, np.int32
        )
        self._padded[sketches.rows, sketches.places] = ranks

    def plausible(self, row: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices in ``candidate_mask`` whose sketches overlap that of ``row`` and pass the union-sketch filter."""
        rule, query_ranks = self._rule, self._ranks[row]
        overlaps = np.bincount(
            self._holders.take(query_ranks).values, minlength=len(candidate_mask)
        )
        candidates = np.flatnonzero(
            candidate_mask
            & (
                (overlaps >= rule.least_matches)
                | rule.links(overlaps, len(query_ranks))
            )
        )
        # The smallest hashes of two merged sketches are a uniform sample of the union of the two sets.
        merged = np.sort(
            np.hstack(
                [
                    self._padded[candidates],
                    np.tile(self._padded[row], (len(candidates), 1)),
                ]
            )
        )
        is_present = merged != self._absent
        is_duplicate = np.diff(merged, prepend=-1) == 0
        in_sample = is_present & (np.cumsum(~is_duplicate, axis=1) <= rule.sketch_size)
        matches = (in_sample & is_duplicate).sum(axis=1)
        sample_size = (in_sample & ~is_duplicate).sum(axis=1)
        return candidates[
            np.where(
                sample_size < rule.sketch_size,
                rule.links(matches, sample_size),
                matches >= rule.least_matches,
            )
        ]


def screen_tile(rule: SimilaritySettings, tile: pa.Table) -> pa.Table:
    """Keep the rows whose ``sketch`` has a candidate match in a different ``component``."""
    index = SketchIndex(RaggedArray.of_lists(tile["sketch"].combine_chunks()), rule)
    components = tile["component"].to_numpy()
    has_candidate = np.zeros(len(tile), bool)
    for row in range(len(tile)):
        if not has_candidate[row]:
            candidates = index.plausible(row, components != components[row])
            has_candidate[row] = len(candidates) > 0
            has_candidate[candidates] = True
    return tile.filter(has_candidate)


def link_tile(rule: SimilaritySettings, tile: pa.Table) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity and map each merged ``component`` to the smallest connected one.

    Pairs that are already connected are skipped, so a tile of near duplicates needs a linear number of comparisons.
    """
    index = SketchIndex(RaggedArray.of_lists(tile["sketch"].combine_chunks()), rule)
    shingle_sets = rule.exact_sets(tile["text"].combine_chunks())
    sizes = shingle_sets.lengths
    original_labels = tile["component"].to_numpy()
    labels = original_labels.copy()
    unvisited = np.ones(len(tile), bool)
    for row in range(len(tile)):
        unvisited[row] = False
        candidate_mask = unvisited & (labels != labels[row])
        if not candidate_mask.any() or not len(
            candidates := index.plausible(row, candidate_mask)
        ):
            continue
        candidate_sets = shingle_sets.take(candidates)
        n_shared = candidate_sets.like(
            np.isin(candidate_sets.values, shingle_sets[row], kind="table")
        ).sums(np.int64)
        matches = candidates[
            rule.links(n_shared, sizes[candidates] + sizes[row] - n_shared)
        ]
        labels_to_merge = labels[np.append(matches, row)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table({"node": original_labels, "parent": labels}).filter(
        labels != original_labels
    )
