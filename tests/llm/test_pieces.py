"""Tests comparing token IDs, byte spans and decoding with the SentencePiece library."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shelfcast.llm.core.arrays import RaggedArray
from shelfcast.llm.jobs import SENTENCEPIECE_MODEL
from shelfcast.llm.tokens.lexicon import WordTokenCache, resolve_tokenizer_path
from shelfcast.llm.tokens.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from tests.support import records

FRAGMENTS = (
    *(
        "the",
        "ing",
        "a",
        "B",
        "7",
        ".",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\0",
        "\x01",
        "▁",
        "<s>",
        "<unk>",
        "é",
        "é",
    ),
    *(
        "́",
        "Ａ",
        "ﬁ",
        "㍿",
        "ｶ",
        "ﾞ",
        "¨",
        " ",
        "　",
        "​",
        "�",
        "漢",
        "🌿",
        "\U00020bb7",
        "ﷺ",
        "①②",
    ),
)


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size, varint_prefix = len(payload), b""
    while size >= 128:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def model_overrides():
    """Return serialized settings by variant name. Appending them to the model file overrides its settings."""
    nfkc_spec = encode_protobuf_field(
        3, SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    )

    def encode_whitespace_spec(add_dummy_prefix, remove_extra_whitespaces):
        return encode_protobuf_field(
            3,
            bytes(
                [
                    3 << 3,
                    add_dummy_prefix,
                    4 << 3,
                    remove_extra_whitespaces,
                    5 << 3,
                    True,
                ]
            ),
        )

    user_defined_symbol = encode_protobuf_field(
        1, encode_protobuf_field(1, "①②".encode()) + bytes([3 << 3, 4])
    )
    return {
        "as published": b"",
        "character map": nfkc_spec + encode_whitespace_spec(True, False),
        "squeezed spaces": nfkc_spec + encode_whitespace_spec(True, True),
        "no added space": nfkc_spec + encode_whitespace_spec(False, True),
        "space as suffix": nfkc_spec
        + encode_whitespace_spec(True, True)
        + encode_protobuf_field(2, b"\xc0\x01\x01"),
        "user-defined piece": nfkc_spec
        + encode_whitespace_spec(True, True)
        + user_defined_symbol,
        "unigram": encode_protobuf_field(2, bytes([3 << 3, 1])),
    }


@pytest.mark.parametrize("variant", model_overrides())
def test_token_ids_and_byte_spans_match_sentencepiece(variant):
    model_proto = (
        resolve_tokenizer_path(SENTENCEPIECE_MODEL).read_bytes()
        + model_overrides()[variant]
    )
    rng = random.Random(6)
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto)
    texts = [
        "",
        *FRAGMENTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(2, 12))) for _ in range(3000)),
    ]
    for batch in (texts, [""], [" "], ["\x01"]):
        for text, ids, starts, ends in zip(
            batch, *codec.encode(pa.array(batch)), strict=True
        ):
            expected = reference.encode_as_offset_mapping(text.encode())
            assert ids.tolist() == expected["ids"], text
            assert (
                list(zip(starts.tolist(), ends.tolist())) == expected["offsets"]
            ), text


def test_documents_round_trip_and_spans_reconstruct_source(spark):
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    reference = SentencePieceProcessor(model_file=str(model_path))
    rows = [*EDGE_CASE_ROWS, (1, "Many  words,\nagain and again. " * 80_000)]
    docs_df = make_documents(spark, rows).selectExpr("*", "coalesce(text, '') original")
    result = records(
        decode_pieces(encode_pieces(docs_df, model_path, decode=True), model_path)
    )
    assert len(result) == len(rows)
    for row in result:
        source = row["original"].encode()
        assert row["ids"] == reference.encode(row["original"])
        assert row["text"] == row["decoded"] == row["original"].replace("▁", " ")
        assert (
            b"".join(
                source[start:end] for start, end in zip(row["starts"], row["ends"])
            )
            == source
        )
        assert row["value"] == "the caller's value"


def test_handles_empty_input_and_null_ids(spark):
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    assert encode_pieces(make_documents(spark, []), model_path).count() == 0
    assert (
        decode_pieces(spark.sql("SELECT CAST(NULL AS ARRAY<INT>) ids"), model_path)
        .first()
        .text
        == ""
    )


def test_full_token_cache_evicts_words_and_still_encodes_correctly():
    cache_misses = []

    def encode_words(new_words):
        cache_misses.extend(new_words)
        return [list(word.encode()) for word in new_words]

    cache = WordTokenCache(encode_words, capacity=4)
    for text in (" a b a", " b c d e", " a f e"):
        raw = RaggedArray.of_bytes(pa.array([text, ""]))
        assert [
            bytes(ids.tolist()).decode()
            for ids in cache.encode(raw, raw.values == ord(" "))
        ] == [text, ""]
    assert cache_misses == [" a", " b", " c", " d", " e", " f", " e"]
