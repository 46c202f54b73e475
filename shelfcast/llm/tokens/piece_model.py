"""Parse SentencePiece model files from the protobuf wire format."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

SPACE_MARK = "▁"

# Field numbers from the published ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADD_SPACE, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2
# The varint and length-delimited wire types, and the byte sizes of the two fixed-width types.
_NUMBER, _BYTES, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by token id, and the normalisation rules applied before tokenisation."""

    content: bytes
    pieces: tuple[tuple[str, PieceKind], ...]
    is_bpe: bool
    character_map: bytes
    add_space: bool
    space_as_suffix: bool
    squeeze_spaces: bool
    escape_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(content):
            if field_number == _PIECE:
                piece = dict(_iter_protobuf_fields(value))
                pieces.append(
                    (
                        piece[_PIECE_TEXT].decode(),
                        PieceKind(piece.get(_PIECE_KIND, PieceKind.NORMAL)),
                    )
                )
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer_spec = specs[_TRAINER]
        normalizer_spec = specs[_NORMALIZER]
        return cls(
            content=content,
            pieces=tuple(pieces),
            is_bpe=trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            add_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, False)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            escape_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, True)),
        )

    @property
    def stays_within_words(self) -> bool:
        """Whether this is a BPE model with byte fallback that never merges a word with the spaces after it."""
        has_byte_fallback = any(kind == PieceKind.BYTE for _, kind in self.pieces)
        spans_words = any(
            SPACE_MARK in text.replace(" ", SPACE_MARK).lstrip(SPACE_MARK)
            for text, _ in self.pieces
        )
        return self.is_bpe and has_byte_fallback and not spans_words

    def without_normalization(self) -> bytes:
        """Return the serialised model with normalisation disabled. Appended protobuf fields override earlier ones."""
        overrides = bytes(
            [
                _CHARACTER_MAP << 3 | _BYTES,
                0,
                _ADD_SPACE << 3,
                False,
                _SQUEEZE_SPACES << 3,
                False,
            ]
        )
        return (
            self.content
            + bytes([_NORMALIZER << 3 | _BYTES, len(overrides)])
            + overrides
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _NUMBER:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == _BYTES else _FIXED_SIZES[wire_type]
            position += size
            yield field_number, message[position - size : position]
