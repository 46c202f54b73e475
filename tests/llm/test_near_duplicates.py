"""Tests for near-duplicate components against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.dedup import near
from shelfcast.llm.dedup.near import NearDuplicates
from shelfcast.llm.dedup.shingles import SimilaritySettings, SketchIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    id_order,
    words,
)
from tests.support import values


def shingle_set(text, size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    } - {()}


def brute_force_components(rows, config):
    shingle_sets, labels = [shingle_set(text, config.words) for _, text in rows], list(
        range(len(rows))
    )
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= config.percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    component_ids = [
        min(
            (row[0] for row, row_label in zip(rows, labels) if row_label == label),
            key=id_order,
        )
        for label in labels
    ]
    return Counter(
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def collect_components(duplicates):
    return Counter(
        values(duplicates.components(), "doc_id", "n_shingles", "component_id", "kept")
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    original = words(rng, 200)
    passage = words(rng, 120)
    long_doc = words(rng, 30_000)
    near_threshold_docs = [
        replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(90)
    ]
    shared_passage_docs = [passage + words(rng, rng.randint(5, 60)) for _ in range(90)]
    edit_chain = [words(rng, 150)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    # These have 10, 8 and 6 five-word shingles, so adjacent pairs have Jaccard similarities of exactly 0.8 and 0.75.
    prefix_docs = [long_doc[:14], long_doc[:12], long_doc[:10]]
    short_docs = [["Short", "ONE"], ["short\t", "one"], ["short"], ["É"], ["é"]]
    texts = [
        *near_threshold_docs,
        *shared_passage_docs,
        *edit_chain,
        *prefix_docs,
        *short_docs,
        *[edit_chain[0]] * 40,
    ]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 300),
        *(words(rng, 50) for _ in range(20)),
    ]
    rng.shuffle(texts)
    return [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS, (None, "SHORT one")]


@pytest.mark.parametrize(
    ("rule", "tile_side"),
    [(SimilaritySettings(), 16), (SimilaritySettings(words=4), 128)],
    ids=["small tiles", "four words"],
)
def test_components_match_brute_force(spark, rows, rule, tile_side):
    corpus_df = make_documents(spark, rows)
    duplicates = NearDuplicates(corpus_df, rule, tile_side)
    expected = brute_force_components(rows, rule)
    assert collect_components(duplicates) == expected

    deduplicated_df = duplicates.survivors()
    assert deduplicated_df.dtypes == corpus_df.dtypes
    retained_ids = Counter(
        doc_id for doc_id, _, _, is_retained in expected.elements() if is_retained
    )
    assert Counter(values(deduplicated_df, "doc_id")) == retained_ids - Counter([9004])


def test_work_is_linear_for_skewed_groups_and_shared_passages(spark, monkeypatch):
    def spy_tiles(candidates_df, tile_side, original_tiles=near._tiles):
        tile_row_counts.append(original_tiles(candidates_df, tile_side).count())
        return original_tiles(candidates_df, tile_side)

    rng, tile_row_counts = random.Random(3), []
    original = words(rng, 200)
    passage = words(rng, 100)
    texts = [
        *(replace_random_words(rng, original, 1) for _ in range(1500)),
        *(passage + words(rng, 20) for _ in range(1500)),
    ]
    monkeypatch.setattr(near, "_tiles", spy_tiles)
    components_df = NearDuplicates(
        make_documents(spark, enumerate(map(" ".join, texts)))
    ).components()
    assert values(components_df, "component_id") == [0] * 1500 + list(range(1500, 3000))
    assert sum(tile_row_counts) < 2 * len(texts)


def test_empty_input_returns_no_components(spark):
    assert collect_components(NearDuplicates(make_documents(spark, []))) == Counter()


@settings(max_examples=100)
@given(
    st.lists(st.text("aAb é\n\0", max_size=30) | st.none(), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_hashed_and_exact_sets_preserve_shingle_overlap(texts, size):
    config = SimilaritySettings(words=size)
    expected = [shingle_set(text, size) for text in texts]
    for build_sets in (config.hashed_sets, config.exact_sets):
        actual = [set(row.tolist()) for row in build_sets(pa.array(texts, pa.string()))]
        assert [len(a & b) for a in actual for b in actual] == [
            len(a & b) for a in expected for b in expected
        ]


def test_union_sketch_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    rng = random.Random(4)
    config = SimilaritySettings()
    original = words(rng, 1000)
    texts = [
        original,
        *(
            replace_random_words(rng, original, num_edits)
            for num_edits in [20] * 50 + [200] * 50
        ),
    ]
    index = SketchIndex(
        config.hashed_sets(pa.array(map(" ".join, texts))).head(config.sketch_size),
        config,
    )
    assert index.plausible(0, np.arange(len(texts)) > 0).tolist() == list(range(1, 51))


def test_raises_when_sketch_is_too_small_for_miss_rate():
    with pytest.raises(ValueError, match="too small"):
        SimilaritySettings(percent=10, sketch_size=16)
