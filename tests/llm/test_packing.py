"""Tests for document chunking and sequence packing."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from shelfcast.llm.jobs import PACKING_TOKENIZER
from shelfcast.llm.tokens.cutting import DocumentTokenizer, tokenize_and_chunk
from shelfcast.llm.tokens.genetic import Island
from shelfcast.llm.tokens.lexicon import resolve_tokenizer_path
from shelfcast.llm.tokens.packing import (
    GeneticPackingSettings,
    assemble_sequences,
    pack_pieces,
)
from shelfcast.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from tests.support import records, values

FRAGMENTS = (
    *(
        "the",
        "a",
        "s",
        "ll",
        "Z",
        "42",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r",
        "\t",
        "\x1c",
        "'",
        "'s",
        ".",
        ",",
        "!!",
    ),
    *(
        "_",
        "é",
        " ",
        "\u0085",
        " ",
        "　",
        "—",
        "漢",
        "🌿",
        "\0",
        "<|endoftext|>",
        "<",
        "|",
    ),
)


def validate_and_count_sequences(packed, capacity):
    """Assert that each sequence's chunks are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_sizes(num_bins):
    """Generate triplets of item sizes that each sum to 1,000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, num_bins)
    medium = rng.integers(250, (1000 - large) // 2)
    return np.concatenate([large, medium, 1000 - large - medium])


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_json = resolve_tokenizer_path(name).read_text("utf-8")
    rng = random.Random(7)
    texts = [
        "",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(5000)),
    ]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    for text, ids, expected in zip(
        texts,
        DocumentTokenizer(tokenizer_json).encode(pa.array(texts)),
        encodings,
        strict=True,
    ):
        assert ids.tolist() == expected.ids, text


def test_packed_sequences_preserve_all_document_tokens_in_order(spark):
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    capacity = 16
    reference = Tokenizer.from_file(str(tokenizer_path))
    rows = [
        *EDGE_CASE_ROWS,
        *((count, " the" * count) for count in (14, 15, 16, 31, 32, 20_000)),
    ]
    docs_df = make_documents(spark, rows).selectExpr(
        "*", "coalesce(text, '') original", "monotonically_increasing_id() line"
    )
    docs_df = docs_df.selectExpr("*", "map('a', 1) tags")
    packed_df = pack_pieces(
        tokenize_and_chunk(docs_df, tokenizer_path, capacity), capacity
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in records(assemble_sequences(packed_df))
    }

    ids_by_doc = defaultdict(list)
    for chunk in records(packed_df.orderBy("line", "piece")):
        restored_ids = ids_by_doc[chunk["line"], chunk["original"]]
        assert chunk["start"] == len(restored_ids)
        assert chunk["piece"] == 0 or chunk["length"] == capacity
        restored_ids += sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    assert len(ids_by_doc) == len(rows)
    for (_, text), ids in ids_by_doc.items():
        assert ids == [*reference.encode(text, add_special_tokens=False).ids, 0]
    assert validate_and_count_sequences(packed_df, capacity) == math.ceil(
        sum(map(len, ids_by_doc.values())) / capacity
    )


def test_multi_pool_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = (
        np.clip(np.random.default_rng(1).lognormal(6, 1, 6000), 1, 2048)
        .astype(int)
        .tolist()
    )
    chunks_df = create_small_dataframe(
        spark, enumerate(lengths), "doc_id bigint, length bigint"
    )
    settings = GeneticPackingSettings(pool_size=500)
    packed, repacked = (
        pack_pieces(chunks_df.repartition(num_partitions), 2048, settings).toArrow()
        for num_partitions in (2, 5)
    )
    assert values(packed, "doc_id", "length") == list(enumerate(lengths))
    assert (
        validate_and_count_sequences(packed, 2048) <= math.ceil(sum(lengths) / 2048) + 2
    )
    assert packed.sort_by("doc_id") == repacked.sort_by("doc_id")


def test_genetic_packing_outperforms_best_fit_decreasing(spark):
    sizes = make_triplet_sizes(60)
    island = Island(sizes, 1000, np.random.default_rng(0))
    packed_df = pack_pieces(
        create_small_dataframe(spark, zip(sizes.tolist()), "length int"),
        1000,
        GeneticPackingSettings(children=100),
    )
    assert (
        60
        <= validate_and_count_sequences(packed_df, 1000)
        <= island.cost(island.founder(0))[0] - 3
    )


def test_crossover_inherits_whole_donor_bins_and_assigns_each_item_once():
    island = Island(make_triplet_sizes(40), 1000, np.random.default_rng(0))
    recipient = island.founder(0)
    optimal_donor = np.tile(np.arange(40), 3)
    child = island.crossover(recipient, optimal_donor)

    def get_bins(assignment):
        return {
            tuple(np.flatnonzero(assignment == bin_id))
            for bin_id in range(assignment.max() + 1)
        }

    assert get_bins(child) & get_bins(optimal_donor) - get_bins(recipient)
    assert child.min() == 0
    assert 0 < island.loads(child).min() <= island.loads(child).max() <= 1000


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_pieces(
            tokenize_and_chunk(
                make_documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
            )
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(PySparkException, match="between 1 and 2048"):
        pack_pieces(create_small_dataframe(spark, [(length,)], "length int"))
