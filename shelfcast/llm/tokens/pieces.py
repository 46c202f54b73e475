"""SentencePiece encoding that keeps every piece's place in the original text, and decoding.

Normalisation changes lengths, so positions in the tokenizer's input say nothing about the source. Here
the text is normalised with a record of where each character came from, the model splits the result,
and the pieces' borders are projected back through that record. Spans found by other operators, such as
personal data or repeated passages, can then be turned into token masks.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets
from shelfcast.llm.core.batches import (
    flat_map_texts,
    distribute_package,
    ensure_min_partitions,
)
from shelfcast.llm.tokens.lexicon import TOKENIZE_SLICE_BYTES, WordTokenCache
from shelfcast.llm.tokens.normalizer import SPACE, Normalizer, is_utf8_char_start
from shelfcast.llm.tokens.piece_model import SPACE_MARK, PieceKind, PieceModel
from shelfcast.sources.files import PathName


class PieceCodec:
    """One model at work on batches of texts inside a task."""

    def __init__(self, content: bytes) -> None:
        model = PieceModel.parse(content)
        self._normalizer = Normalizer(model)
        self._splitter = SentencePieceProcessor(
            model_proto=model.without_normalization(), num_threads=1
        )
        self._decoder = SentencePieceProcessor(model_proto=content, num_threads=1)
        self._lexicon = (
            WordTokenCache(self._splitter.encode) if model.stays_within_words else None
        )
        # A byte piece is written like <0x8F>.
        as_byte = [
            int(text[1:-1], 16) if kind == PieceKind.BYTE else 0
            for text, kind in model.pieces
        ]
        self._continues_character = ~is_utf8_char_start(np.array(as_byte))
        self._widths = np.array(
            [1 if kind == PieceKind.BYTE else len(text) for text, kind in model.pieces],
            np.int32,
        )

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Each text's ids, and the start and exclusive end of every piece in its UTF-8 bytes."""
        source = RaggedArray.of_bytes(texts)
        aligned = self._normalizer.normalize(source)
        ids, widths = self._split(aligned.texts)
        character_sources = np.append(
            aligned.sources[is_utf8_char_start(aligned.texts.values)], 0
        ).astype(np.int32)
        borders = character_sources[lengths_to_offsets(widths)]
        ends, filled = borders[1:].copy(), ids.lengths > 0
        ends[ids.offsets[1:][filled] - 1] = aligned.ends[filled]
        text_starts = np.repeat(source.offsets[:-1].astype(np.int32), ids.lengths)
        return ids, ids.like(borders[:-1] - text_starts), ids.like(ends - text_starts)

    def decode(self, ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._decoder.decode(row.tolist()) or ""
                for row in RaggedArray.of_lists(ids)
            ],
            pa.string(),
        )

    def _split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """The ids of normalised texts, and how many characters each piece covers."""
        if self._lexicon:
            is_space = texts.values == SPACE
            after_blank = np.roll(
                is_space | (texts.values == SPACE_MARK.encode()[-1]), 1
            )
            ids = self._lexicon.encode(texts, is_space & ~after_blank)
        else:
            ids = RaggedArray.of_lists(
                pa.array(
                    self._splitter.encode(list(map(_decode_utf8, texts))),
                    pa.list_(pa.int32()),
                )
            )
        widths = ids.like(self._widths.take(ids.values))
        # A character that falls back to several byte pieces is counted at the last of them.
        widths.values[:-1] -= self._continues_character.take(ids.values[1:])
        for row in np.flatnonzero(
            ids.like(ids.values == self._splitter.unk_id()).sums(bool)
        ):
            unknown = ids[row] == self._splitter.unk_id()
            surfaces = self._splitter.encode_as_pieces(_decode_utf8(texts[row]))
            widths[row][unknown] = np.array([len(surface) for surface in surfaces])[
                unknown
            ]
        return ids, widths.values


def encode_pieces(
    documents: DataFrame, model_file: PathName, decode: bool = False
) -> DataFrame:
    """Replace every whole ``text`` by its ``ids`` and their byte spans, ``starts`` and exclusive ``ends``.

    The ids are those of the sentencepiece library, without begin or end ids. A piece that stands for no
    source byte, such as the space added in front, has an empty span. A null text is empty and has no
    pieces. Rows are treated one by one; other columns pass through, except those with the new names.

    With ``decode``, the text that the ids stand for is added as ``decoded``. That gives what
    :func:`decode_pieces` would, without a second Python worker in every task.
    """
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(texts: pa.Array) -> tuple[np.ndarray, list]:
        codec = _load_codec(model.value)
        columns = [rows.to_lists() for rows in codec.encode(texts)]
        return np.arange(len(texts)), (
            [*columns, codec.decode(columns[0])] if decode else columns
        )

    added = "ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if decode else ""
    )
    return flat_map_texts(
        ensure_min_partitions(documents), encode, added, TOKENIZE_SLICE_BYTES
    )


def decode_pieces(encoded: DataFrame, model_file: PathName) -> DataFrame:
    """Add the ``text`` that each row's ``ids`` stand for, in place of such a column. Null ids give an empty text."""
    distribute_package(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def decode(ids: pa.Array) -> pa.Array:
        return _load_codec(model.value).decode(ids)

    return encoded.withColumn("text", arrow_udf(decode, "string")("ids"))


# A worker keeps its codec, and with it the words it has seen, from task to task.
@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)


def _decode_utf8(text: np.ndarray) -> str:
    return text.tobytes().decode()
