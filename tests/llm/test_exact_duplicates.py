"""Tests for exact deduplication and the Golomb coding of its fingerprints."""

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.dedup import golomb
from shelfcast.llm.dedup.exact import ExactDuplicates
from shelfcast.llm.jobs_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, words
from tests.support import assert_same_rows, configured, get_final_plan, values


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2**62)))
def test_golomb_coding_is_lossless(numbers):
    assert golomb.decode(
        golomb.encode(np.array(sorted(numbers), np.int64))
    ).tolist() == sorted(numbers)


def test_golomb_encoded_size_is_near_entropy_bound():
    hashes = np.unique(np.random.default_rng(0).integers(0, 1 << 30, 10_000))
    assert (
        8 * len(golomb.encode(hashes)) / len(hashes)
        < math.log2(math.e * (1 << 30) / len(hashes)) + 0.2
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    unique_texts = [" ".join(words(rng, 8)) for _ in range(200)]
    whitespace_variants = [
        "a b",
        "ab",
        "a  b",
        "a\tb",
        "a\x0b\x0cb",
        "a b",
        "A b",
        "é é ",
        "éé",
    ]
    texts = [
        *unique_texts,
        *unique_texts[:20],
        *["a third of all rows"] * 120,
        *whitespace_variants,
        "long " * 400_000,
        "long" * 400_000,
    ]
    rng.shuffle(texts)
    return make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])


@pytest.mark.parametrize(
    "spare_bits", [10, 0], ids=["rare collisions", "constant collisions"]
)
def test_groups_match_group_by_full_text(corpus, spare_bits):
    with duckdb.connect() as connection:
        connection.register("documents", corpus.select("doc_id", "text").toArrow())
        expected = pa.table(connection.sql(EXACT_DUPLICATE_GROUPS))
    assert_same_rows(ExactDuplicates(corpus, spare_bits=spare_bits).groups(), expected)


def test_deduplication_preserves_columns_without_shuffling_text(spark, corpus):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        duplicates = ExactDuplicates(corpus)
        deduplicated_df = duplicates.survivors()
        plan = get_final_plan(deduplicated_df)
    assert plan.index("Bucketed: true") < plan.index("Exchange")
    assert deduplicated_df.dtypes == corpus.dtypes
    assert deduplicated_df.exceptAll(corpus).isEmpty()
    assert values(deduplicated_df, "doc_id") == values(
        duplicates.groups().where("kept"), "doc_id"
    )
    assert Counter(values(deduplicated_df, "text"))["the very same row twice"] == 1


def test_empty_input_returns_no_groups(spark):
    duplicates = ExactDuplicates(make_documents(spark, []))
    assert duplicates.groups().count() == duplicates.survivors().count() == 0
