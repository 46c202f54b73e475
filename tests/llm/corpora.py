"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.session import create_small_dataframe

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "block",
        "document",
        "content",
        "summary",
        "value",
        "component",
        "first",
        "kept",
        "keep_id",
        "start",
    ),
    *(
        "score",
        "label",
        "merit",
        "predicted",
        "findings",
        "ids",
        "piece",
        "length",
        "offset",
        "size",
        "serial",
        "draw",
    ),
)

# Null IDs and texts, empty and whitespace-only texts, a duplicate row, and two texts sharing an ID.
EDGE_CASE_ROWS = (
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "a text without an id"),
    (None, None),
    (9004, "the very same row twice"),
    (9004, "the very same row twice"),
    (9005, "one id"),
    (9005, "but two texts"),
    (9006, "ñandú 🌿 漢字 \x00   İß ▁"),
)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions in operators."""
    df = create_small_dataframe(spark, rows, "doc_id bigint, text string")
    return df.withColumns(
        {name: lit(f"the caller's {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, vocabulary: Sequence[str], num_words: int) -> str:
    """Generate random text from ``vocabulary`` in ten-word sentences."""
    sampled_words = rng.choices(vocabulary, k=num_words)
    return " ".join(
        " ".join(sampled_words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def replace_random_words(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` words replaced at random."""
    edited = list(original)
    for index, word in zip(
        rng.sample(range(len(edited)), num_edits), words(rng, num_edits)
    ):
        edited[index] = word
    return edited


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
