"""Tests comparing induced suffix sorting (SA-IS) and substring deduplication with brute-force references."""

import random
from collections import Counter
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.core.arrays import RaggedArray
from shelfcast.llm.dedup.anchors import find_anchor_runs
from shelfcast.llm.dedup.repeats import ShardingSettings, remove_repeated_substrings
from shelfcast.llm.dedup.suffixes import build_plcp_array, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    id_order,
    words,
)
from tests.support import records


def assert_suffix_and_lcp_arrays(symbols):
    text = bytes([*symbols, 0])
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    text_array = np.array(list(text), np.int16)
    suffix_array = build_suffix_array(text_array)
    assert suffix_array.tolist() == expected_order
    expected_lcp = [
        len(commonprefix([text[prev:], text[start:]]))
        for prev, start in zip(expected_order, expected_order[1:])
    ]
    assert build_plcp_array(text_array, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_induced_sorting_matches_naive_suffix_sort(symbols):
    assert_suffix_and_lcp_arrays(symbols)


def test_large_buckets_and_deep_recursion():
    previous_word, fibonacci_word = [1], [1, 2]
    while len(fibonacci_word) < 2000:
        previous_word, fibonacci_word = fibonacci_word, fibonacci_word + previous_word
    assert_suffix_and_lcp_arrays(fibonacci_word)
    assert_suffix_and_lcp_arrays(
        random.Random(0).choices([1, 2, 3], k=4000) + [2] * 500
    )


@settings(max_examples=100)
@given(
    st.lists(st.text("ab", min_size=12, max_size=40), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_identical_windows_share_an_anchor_but_not_a_run(texts, anchor_bytes):
    anchor_by_window, covered = {}, []
    for anchor, text_index, run_start, count in zip(
        *find_anchor_runs(RaggedArray.of_bytes(pa.array(texts)), 12, anchor_bytes)
    ):
        windows = [
            texts[text_index][start : start + 12]
            for start in range(run_start, run_start + count)
        ]
        assert len(set(windows)) == count
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        covered += [
            (text_index, start) for start in range(run_start, run_start + count)
        ]
    assert covered == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - 11)
    ]


def brute_force_repeats(rows, length):
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        content = (text or "").encode()
        keep_mask = [True] * len(content)
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                keep_mask[start : start + length] = [False] * length
            seen.add(content[start : start + length])
        runs = (
            list(offsets)
            for is_kept, offsets in groupby(range(len(content)), keep_mask.__getitem__)
            if not is_kept
        )
        removed_spans = tuple((run[0], run[-1] + 1) for run in runs)
        results[
            doc_id, len(content), removed_spans, bytes(compress(content, keep_mask))
        ] += 1
    return results


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def make_text(num_words):
        return " ".join(words(rng, num_words, "abcdeé漢"))

    passage = make_text(60)
    line = make_text(8)
    base_words = words(rng, 300)
    long_text = make_text(9000)
    threshold_text = "".join(words(rng, 60))[:100]
    split_text = make_text(40)
    texts = [
        f"{make_text(rng.randint(0, 30))}{passage}{make_text(rng.randint(0, 30))}"
        for _ in range(40)
    ]
    texts += [f"{make_text(30)} {line} {make_text(30)}" for _ in range(40)]
    texts += [" ".join(replace_random_words(rng, base_words, 4)) for _ in range(20)]
    texts += [
        f"<{threshold_text}>",
        f"[{threshold_text}]",
        f"({threshold_text[:99]})",
        threshold_text,
        split_text,
        split_text[:60],
        split_text[60:],
    ]
    texts += [
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "d" * 5000,
        "ab " * 900,
        long_text,
        long_text[20_000:] + long_text[:25_000],
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, start=-20),
        *EDGE_CASE_ROWS,
        (None, passage),
        *[(9100, make_text(50))] * 2,
    ]


@pytest.mark.parametrize(
    ("length", "sharding"),
    [
        (100, ShardingSettings()),
        (100, ShardingSettings(anchor_bytes=12, crowd=3, shard_bytes=5000)),
        (7, ShardingSettings()),
    ],
    ids=["defaults", "crowded anchors", "short strings"],
)
def test_substring_deduplication_matches_brute_force(spark, rows, length, sharding):
    result = Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(span.values()) for span in row["removed"]),
            row["kept"],
        )
        for row in records(
            remove_repeated_substrings(make_documents(spark, rows), length, sharding)
        )
    )
    assert result == brute_force_repeats(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).count() == 0
