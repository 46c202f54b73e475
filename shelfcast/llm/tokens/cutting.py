"""Tokenise documents with a ``tokenizers`` file and split long ones into chunks that fit the sequence length."""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets
from shelfcast.llm.core.batches import flat_map_texts, ensure_min_partitions
from shelfcast.llm.core.words import make_byte_mask
from shelfcast.llm.tokens.lexicon import TOKENIZE_SLICE_BYTES, WordTokenCache
from shelfcast.sources.files import PathName

# UTF-8 lead bytes of all non-ASCII whitespace. Some other characters share these lead bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BLANK = make_byte_mask(" \n")
_LETTER = make_byte_mask(string.ascii_letters)
_STOP = make_byte_mask(string.punctuation)
_WORDS_PER_CALL = 512


class DocumentTokenizer:
    """Encodes full texts as token ids using a ``tokenizers`` definition, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._lexicon = (
            WordTokenCache(self._encode)
            if _uses_byte_level_pretokenizer(config)
            else None
        )
        self._opens_word = ~make_byte_mask(
            bytes(range(33))
            + _WHITESPACE_LEAD_BYTES
            + b"".join(text.encode()[:1] for text in added_tokens)
        )
        self._ends_word = _STOP & ~make_byte_mask("".join(added_tokens))

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self._lexicon is None:
            return RaggedArray.of_lists(
                pa.array(self._encode(texts.to_pylist()), pa.list_(pa.int32()))
            )
        # The byte-level regex always splits at the last space or newline before a word, and at punctuation after a letter.
        text_bytes = RaggedArray.of_bytes(texts)
        can_start_word = self._opens_word.take(
            np.append(text_bytes.values, np.uint8(0))
        )
        can_start_word[text_bytes.offsets] = False
        split_mask = _BLANK.take(text_bytes.values) & can_start_word[1:]
        split_mask[1:] |= _LETTER.take(text_bytes.values[:-1]) & self._ends_word.take(
            text_bytes.values[1:]
        )
        return self._lexicon.encode(text_bytes, split_mask)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        results = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [encoding.ids for result in results for encoding in result]


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: PathName,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each full ``text``, append ``eos_token_id`` and replace the text with one row per chunk of ids.

    Only documents with more than ``capacity`` ids are split. The first chunk holds the remainder, so all
    later chunks are full. A null text is treated as empty and produces one chunk with a single id. Rows are
    processed independently. Other columns are copied to each chunk unless they share an output column's name.

    Returns:
        One row per chunk, with its zero-based index ``piece``, its token ``start`` offset and ``length``
        within the document, and its ``ids`` as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, list]:
        ids = _tokenizer(definition.value).encode(texts)
        full_chunk_counts, remainders = np.divmod(ids.lengths, capacity)
        lengths = RaggedArray(
            np.full(full_chunk_counts.sum() + len(ids), capacity),
            lengths_to_offsets(full_chunk_counts + 1),
        )
        lengths.values[lengths.offsets[:-1]] = remainders + 1
        chunks = RaggedArray(
            np.insert(ids.values, ids.offsets[1:], eos_token_id).astype("<u4"),
            lengths_to_offsets(lengths.values),
        )
        starts = chunks.offsets[:-1] - lengths_to_offsets(ids.lengths + 1)[lengths.rows]
        return lengths.rows, [
            lengths.places.astype(np.int32),
            starts,
            lengths.values,
            chunks.to_binary(),
        ]

    return flat_map_texts(
        ensure_min_partitions(documents),
        chunk_texts,
        "piece int, start long, length long, ids binary",
        TOKENIZE_SLICE_BYTES,
    )


# Cache the tokenizer per worker so that it and its word cache are reused across tasks.
@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> DocumentTokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return DocumentTokenizer(definition)


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    """Return whether texts are split by the standard byte-level regex and no other setting acts across the splits."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    has_only_plain_tokens = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & set(" \n")
        for token in config["added_tokens"]
    )
    extra_processing = (
        config["normalizer"]
        or config["truncation"]
        or config["padding"]
        or config["model"].get("dropout")
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and has_only_plain_tokens
        and not extra_processing
    )
