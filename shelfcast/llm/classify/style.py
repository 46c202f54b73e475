"""Language-agnostic style features: character classes, word shapes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from shelfcast.llm.core.arrays import RaggedArray
from shelfcast.llm.core.words import WordSpans, make_byte_mask, mix64

# All other bytes, mostly from non-ASCII letters, fall into one additional class.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}=_`",
    "#$%&*+@^~",
)
REPEATED_PHRASE_WORDS = (1, 2, 4)

_CLASS_OF_BYTE = sum(
    make_byte_mask(chars) * (index + 1) for index, chars in enumerate(CHARACTER_CLASSES)
)
_NUM_CLASSES = len(CHARACTER_CLASSES) + 1
_SYMBOL_BYTES = make_byte_mask(string.punctuation) & ~make_byte_mask(".,;:\"')")
_UPPERCASE_BYTES = make_byte_mask(string.ascii_uppercase)
_NON_NEWLINE_BYTES = ~make_byte_mask("\n")


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per full text, including each ratio's square root to capture nonlinear effects."""
    text_bytes = RaggedArray.of_bytes(texts)
    words = WordSpans.of(text_bytes)
    lines = WordSpans.of(text_bytes, _NON_NEWLINE_BYTES)
    word_hashes = words.per_text(words.hashes())
    word_counts = np.maximum(word_hashes.lengths, 1)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return words.per_text(mask).sums() / word_counts

    class_counts = np.bincount(
        text_bytes.rows * _NUM_CLASSES + _CLASS_OF_BYTE.take(text_bytes.values),
        minlength=len(text_bytes) * _NUM_CLASSES,
    )
    first_bytes = text_bytes.values[words.starts]
    last_bytes = text_bytes.values[words.ends - 1]
    ratios = np.column_stack(
        [
            class_counts.reshape(-1, _NUM_CLASSES)
            / np.maximum(text_bytes.lengths, 1)[:, None],
            word_ratio(_SYMBOL_BYTES[first_bytes]),
            word_ratio(_SYMBOL_BYTES[last_bytes]),
            word_ratio(_UPPERCASE_BYTES[first_bytes]),
            word_ratio(words.lengths <= 3),
            word_ratio(words.lengths >= 20),
            word_ratio(
                (word_hashes.values == np.roll(word_hashes.values, 1))
                & (word_hashes.places > 0)
            ),
            *(
                _duplicate_ratio(_hash_word_ngrams(word_hashes, n))
                for n in REPEATED_PHRASE_WORDS
            ),
            _duplicate_ratio(lines.per_text(lines.hashes())),
        ]
    )
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            np.log1p(word_ratio(words.lengths)),
            np.log(word_counts),
        ]
    )


def _hash_word_ngrams(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Return the hash of each word n-gram of length ``n``."""
    hashes = word_hashes.values
    for lag in range(1, n):
        hashes = mix64(hashes) + np.roll(word_hashes.values, lag)
    return word_hashes.like(hashes).where(word_hashes.places >= n - 1)


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return (items.lengths - items.distinct().lengths) / np.maximum(items.lengths, 1)
