"""Tests for graph-based nearest neighbour search against brute-force search."""

import logging
import math

import numpy as np
import pytest

from shelfcast.llm.search.descent import NNDescentSettings
from shelfcast.llm.search.neighbours import BeamSearchSettings, NeighbourIndex
from shelfcast.session import create_small_dataframe
from tests.support import values


def make_embeddings(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "'other' vector", "'other' node", "'other' score")


def test_recall_is_high_with_clusters_noise_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(10, 32)).repeat(100, axis=0) + 0.2 * rng.normal(
        size=(1000, 32)
    )
    vectors = rng.permutation(
        np.vstack([clustered, rng.normal(size=(1500, 32)), clustered[[0] * 1250]])
    )
    unindexed_vectors = clustered[::50] + 0.1 * rng.normal(size=(20, 32))
    queries = dict(list(enumerate(vectors))[::25]) | dict(
        enumerate(unindexed_vectors, start=10_000)
    )
    index = NeighbourIndex(make_embeddings(spark, enumerate(vectors.tolist())))
    result_df = index.search(
        make_embeddings(
            spark, [(query_id, vector.tolist()) for query_id, vector in queries.items()]
        )
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]

    rows = values(result_df, "query_id", "rank", "vec_id", "score")
    recall_by_query = {}
    for query_id, query in queries.items():
        similarities = (
            (vectors * query).sum(axis=1)
            / np.linalg.norm(vectors, axis=1)
            / np.linalg.norm(query)
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        recall_by_query[query_id] = len(set(ids) & set(expected_ids)) / 5
    assert (
        np.mean(
            [
                recall
                for query_id, recall in recall_by_query.items()
                if query_id < 10_000
            ]
        )
        >= 0.95
    )
    assert (
        np.mean(
            [
                recall
                for query_id, recall in recall_by_query.items()
                if query_id >= 10_000
            ]
        )
        >= 0.9
    )


def test_beam_width_increases_until_target_recall_is_met(spark, caplog):
    vectors = np.random.default_rng(1).normal(size=(1000, 32))
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    with caplog.at_level(logging.INFO, "shelfcast"):
        result_df = NeighbourIndex(
            embeddings_df, descent=NNDescentSettings(degree=12, max_steps=2)
        ).search(embeddings_df.limit(100), BeamSearchSettings(width=12))
    recall, width = caplog.records[-1].args
    similarities = vectors @ vectors.T / np.linalg.norm(vectors, axis=1)
    hits = [
        vec_id in np.argsort(-similarities[query_id])[:6]
        for query_id, vec_id in values(result_df, "query_id", "vec_id")
    ]
    assert width > 12
    assert recall >= 0.95
    assert np.mean(hits) == pytest.approx(recall, abs=0.01)


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1e200, 0.0]),
        (2, [1e-200]),
        (4, [0.0, 2.0]),
        (4, [0.0, 2.0]),
        (5, [-1.0, 0.0]),
    ]
    embeddings_df = make_embeddings(
        spark, [*enumerate(invalid_vectors, start=10), (None, [1.0, 1.0]), *valid_rows]
    )
    rows = values(
        NeighbourIndex(embeddings_df).search(embeddings_df),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert {row[0] for row in rows} == {1, 2, 3, 4, 5}
    assert rows[:4] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, 0.0), (1, 4, 5, -1.0)]
    assert [row[2] for row in rows if row[0] == 4] == [1, 2, 3, 5]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no rows", "one row"])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    embeddings_df = make_embeddings(spark, rows)
    assert NeighbourIndex(embeddings_df).search(embeddings_df).count() == 0
