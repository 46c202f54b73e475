"""SentencePiece normalisation that tracks the source byte offset of each output character."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from shelfcast.llm.tokens.piece_model import SPACE_MARK, PieceKind, PieceModel

SPACE = ord(" ")


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class AlignedTexts:
    """Normalised ``texts`` with the source offset of each byte and the source end offset of each text.

    Offsets are in bytes, relative to the start of the batch.
    """

    texts: RaggedArray
    sources: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> AlignedTexts:
        return AlignedTexts(self.texts.where(mask), self.sources[mask], self.ends)


class CharacterMap:
    """A precompiled map of byte strings to replacements: a double-array trie followed by null-terminated strings."""

    def __init__(self, compiled: bytes) -> None:
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # Each trie unit bit-packs its incoming edge label, an end-of-key flag and the offset of its children.
        self._labels = units & 0x800000FF
        self._ends_key = units & 0x100 > 0
        self._children = np.arange(len(units)) ^ units >> 10 << (units >> 6 & 8)
        self._values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_prefixes(self, texts: RaggedArray) -> np.ndarray:
        """Find the longest prefix match at every character with a vectorised trie traversal.

        Returns:
            For each byte, the length of the longest key that starts there (0 if none does), and the
            start and length of its replacement.
        """
        matches = np.zeros((3, len(texts.values)), np.int32)
        starts = np.flatnonzero(is_utf8_char_start(texts.values))
        remaining = np.repeat(texts.offsets[1:], texts.lengths)[starts] - starts
        bases = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            labels = texts.values.take(starts + depth, mode="clip")
            nodes, depth = bases ^ labels, depth + 1
            is_active = (self._labels.take(nodes, mode="clip") == labels) & (
                depth <= remaining
            )
            starts = starts[is_active]
            remaining = remaining[is_active]
            nodes = nodes[is_active]
            bases = self._children[nodes]
            is_terminal = self._ends_key[nodes]
            targets = self._values[bases[is_terminal]]
            sizes = (
                self._terminators[np.searchsorted(self._terminators, targets)] - targets
            )
            matches[:, starts[is_terminal]] = (
                np.full(len(targets), depth),
                targets,
                sizes,
            )
        return matches


class Normalizer:
    """Applies a model's character map and its rules for spaces. Spaces are left as they are, not yet escaped."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._map = CharacterMap(model.character_map) if model.character_map else None

    def normalize(self, texts: RaggedArray) -> AlignedTexts:
        aligned, maps_to_space = self._replace(texts)
        source_starts = texts.offsets[:-1]
        if self._model.squeeze_spaces:
            non_spaces = np.flatnonzero(np.append(~maps_to_space, True))
            aligned = _collapse_spaces(aligned)
            source_starts = non_spaces[np.searchsorted(non_spaces, source_starts)]
        non_empty = source_starts < texts.offsets[1:]
        if self._model.add_space and not self._model.space_as_suffix:
            aligned = _insert_space(
                aligned, non_empty, aligned.texts.offsets[:-1], source_starts
            )
        if self._model.squeeze_spaces:
            aligned = _strip_trailing_spaces(
                aligned, " " + SPACE_MARK * self._model.escape_spaces
            )
        if self._model.add_space and self._model.space_as_suffix:
            aligned = _insert_space(
                aligned, non_empty, aligned.texts.offsets[1:], aligned.ends
            )
        return aligned

    @cached_property
    def _protected(self) -> re.Pattern | None:
        """Finds the longest user-defined piece at each place. Such pieces are exempt from the map."""
        symbols = [
            text.encode()
            for text, kind in self._model.pieces
            if kind == PieceKind.USER_DEFINED
        ]
        alternation = b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
        return re.compile(b"(?=(" + alternation + b"))") if symbols else None

    def _replace(self, texts: RaggedArray) -> tuple[AlignedTexts, np.ndarray]:
        """Replace leftmost-longest matches, leaving unmatched bytes unchanged.

        Also returns a mask of the source bytes that map to a single ASCII space.
        """
        num_bytes = len(texts.values)
        maps_to_space = texts.values == SPACE
        if self._map is None and self._protected is None:
            return (
                AlignedTexts(texts, np.arange(num_bytes), texts.offsets[1:]),
                maps_to_space,
            )
        buffer, (consumed, targets, sizes) = texts.values, np.zeros(
            (3, num_bytes), np.int32
        )
        if self._map:
            consumed, targets, sizes = self._map.longest_prefixes(texts)
            buffer = np.append(buffer, self._map.replacements)
            targets = targets + num_bytes
        if self._protected:
            for text, offset in zip(texts, texts.offsets):
                for match in self._protected.finditer(text.tobytes()):
                    start = offset + match.start()
                    consumed[start], targets[start], sizes[start] = (
                        len(match[1]),
                        start,
                        len(match[1]),
                    )

        starts = _find_non_overlapping_matches(consumed)
        copy_offsets = np.arange(num_bytes)
        produced = np.ones(num_bytes, np.int64)
        matched = concat_ranges(starts, consumed[starts])
        is_space = (sizes[starts] == 1) & (buffer[targets[starts]] == SPACE)
        produced[matched], maps_to_space[matched] = 0, np.repeat(
            is_space, consumed[starts]
        )
        copy_offsets[starts], produced[starts] = targets[starts], sizes[starts]
        replaced = RaggedArray(
            buffer[concat_ranges(copy_offsets, produced)],
            lengths_to_offsets(produced)[texts.offsets],
        )
        return (
            AlignedTexts(
                replaced, np.repeat(np.arange(num_bytes), produced), texts.offsets[1:]
            ),
            maps_to_space,
        )


def _find_non_overlapping_matches(match_lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of non-overlapping matches, selected greedily from left to right."""
    starts = np.flatnonzero(match_lengths)
    selected, prev_end = [], 0
    for start, length in zip(
        starts.tolist(), match_lengths[starts].tolist(), strict=True
    ):
        if start >= prev_end:
            selected.append(start)
            prev_end = start + length
    return np.array(selected, np.int64)


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Drop the leading spaces of any replacement that follows a space or is at the start of its text."""
    texts = aligned.texts
    positions = np.arange(len(aligned.sources))
    last_non_space = np.maximum.accumulate(
        np.where(texts.values == SPACE, -1, positions)
    )
    replacement_start = np.searchsorted(aligned.sources, aligned.sources)
    text_start = np.repeat(texts.offsets[:-1], texts.lengths)
    return aligned.where(
        last_non_space >= np.maximum(replacement_start - 1, text_start)
    )


def _strip_trailing_spaces(aligned: AlignedTexts, strip_chars: str) -> AlignedTexts:
    texts = aligned.texts
    lengths = np.array(
        [len(text.tobytes().decode().rstrip(strip_chars).encode()) for text in texts],
        np.int64,
    )
    first_dropped = np.append(aligned.sources, 0)[texts.offsets[:-1] + lengths]
    trimmed = AlignedTexts(
        texts,
        aligned.sources,
        np.where(lengths < texts.lengths, first_dropped, aligned.ends),
    )
    return trimmed.where(texts.places < np.repeat(lengths, texts.lengths))


def _insert_space(
    aligned: AlignedTexts, mask: np.ndarray, positions: np.ndarray, sources: np.ndarray
) -> AlignedTexts:
    """Insert one space into each text selected by ``mask``."""
    values = np.insert(aligned.texts.values, positions[mask], SPACE)
    texts = RaggedArray(values, aligned.texts.offsets + lengths_to_offsets(mask))
    return AlignedTexts(
        texts, np.insert(aligned.sources, positions[mask], sources[mask]), aligned.ends
    )
