"""Training corpus pipeline: quality filtering, exact and near deduplication, PII pseudonymization, sequence packing.

Each stage consumes the output of the previous one. Stage outputs are written to Parquet and read back,
so losing an executor never recomputes more than one stage, and each stage's temporary tables can be
cleaned up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct

from shelfcast.llm.classify.quality import classify_by_quantile, fit_ranker
from shelfcast.llm.dedup.exact import ExactDuplicates
from shelfcast.llm.dedup.near import NearDuplicates
from shelfcast.llm.dedup.shingles import SimilaritySettings
from shelfcast.llm.jobs import (
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    get_pseudonym_key,
    read_corpus,
)
from shelfcast.llm.privacy.pseudonyms import pseudonymize
from shelfcast.llm.tokens.cutting import tokenize_and_chunk
from shelfcast.llm.tokens.lexicon import resolve_tokenizer_path
from shelfcast.llm.tokens.packing import pack_pieces
from shelfcast.sources.scratch import scratch_folder, short_lived_scratch
from shelfcast.sources.tables import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that score below the quality threshold derived from ``labels``.

    Without negative examples, all documents are kept. Null text is scored as empty, and identical texts get
    the same prediction. Texts are scored twice, to select the threshold and then to apply it, which avoids
    materializing a copy of the corpus.
    """
    labels = read_corpus(spark, sf_dir, "labels")
    scored_df = (
        fit_ranker(docs, labels).with_merit(_to_operator_input(docs)).drop("text")
    )
    return (
        classify_by_quantile(scored_df, labels)
        .where(col("predicted") == 1)
        .select("document.*")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences. Null and blank texts form a single duplicate group."""
    return ExactDuplicates(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, 0.8 similarity threshold).

    Texts with no words are always kept.
    """
    return NearDuplicates(docs, SimilaritySettings(words=5, percent=80)).survivors()


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in each text. Text length is preserved, so ``n_chars`` stays valid. No rows are dropped."""
    masked_df = pseudonymize(_to_operator_input(docs), get_pseudonym_key(spark))
    return masked_df.select(
        col("document").withField("text", col("text")).alias("document")
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and its position in a packed sequence.

    Null text is encoded as a single end-of-text token.
    """
    chunks = tokenize_and_chunk(
        docs.select("doc_id", "text"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus(spark, sf_dir)
    for stage_name, transform in STAGES:
        stage_dir = scratch_folder(spark, stage_name)
        with short_lived_scratch(spark):
            docs = write_table(transform(spark, docs, sf_dir), stage_dir)
    return docs


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a struct to avoid collisions with added columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))
