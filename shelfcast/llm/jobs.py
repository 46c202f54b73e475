"""Jobs that run the corpus operators on a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    try_element_at,
    zeroifnull,
)

from shelfcast.llm.classify.examples import in_fold
from shelfcast.llm.classify.language import fit_language_model
from shelfcast.llm.classify.quality import classify_by_quantile, fit_ranker
from shelfcast.llm.classify.toxicity import fit_toxicity_model
from shelfcast.llm.dedup.exact import ExactDuplicates
from shelfcast.llm.dedup.near import NearDuplicates
from shelfcast.llm.dedup.repeats import remove_repeated_substrings
from shelfcast.llm.dedup.shingles import SimilaritySettings
from shelfcast.llm.privacy.pseudonyms import pseudonymize
from shelfcast.llm.search.neighbours import NeighbourIndex
from shelfcast.llm.tokens.cutting import tokenize_and_chunk
from shelfcast.llm.tokens.lexicon import resolve_tokenizer_path
from shelfcast.llm.tokens.packing import pack_pieces
from shelfcast.llm.tokens.pieces import encode_pieces
from shelfcast.sources.files import Location, PathName
from shelfcast.sources.scratch import stage

logger = logging.getLogger(__name__)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.shelfcast.pseudonym.secret"
INSECURE_DEMO_KEY = "a public key for trials, which protects nothing"


def read_corpus(
    spark: SparkSession, data_dir: PathName, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(
        str((Location(spark, data_dir) / f"{table_name}.parquet").require())
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymization key from the session config, or warn and fall back to the insecure demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set; anybody can reverse these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or INSECURE_DEMO_KEY


def toxicity_severity(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Predict each document's toxicity probability and expected severity with a model trained on ``labels.toxic``."""
    texts = _read_texts(spark, data_dir)
    return (
        fit_toxicity_model(texts, read_corpus(spark, data_dir, "labels"))
        .rate(texts)
        .drop("text")
    )


def near_duplicate_components(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Assign each document to a near-duplicate component, using a Jaccard threshold of 0.8 on four-word shingles."""
    return NearDuplicates(
        _read_texts(spark, data_dir), SimilaritySettings(words=4, percent=80)
    ).components()


def nearest_embeddings(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each row whose id is divisible by 50, excluding itself."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings, neighbours=5).search(
        embeddings.where(col("vec_id") % 50 == 0)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: PathName, tokenizer_dir: PathName | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its SentencePiece ids and of the decoded text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return encode_pieces(_read_texts(spark, data_dir), model_path, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-1)) - get("starts", 0))
        .cast("long")
        .alias("spanned_bytes"),
    )


def document_languages(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    documents = read_corpus(spark, data_dir)
    is_holdout = in_fold(2, 4)
    predictions = fit_language_model(documents.where(~is_holdout)).identify(
        documents.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", _held_out_flag(is_holdout), "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Score each document's quality. A third of the labels are ``held_out`` from training for evaluation."""
    texts = _read_texts(spark, data_dir)
    is_holdout = in_fold(1, 3)
    train_labels = read_corpus(spark, data_dir, "labels").where(~is_holdout)
    ranked = stage(
        fit_ranker(texts, train_labels).with_merit(texts).drop("text"), "ranked"
    )
    return classify_by_quantile(ranked, train_labels).select(
        "doc_id", _held_out_flag(is_holdout), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: PathName, tokenizer_dir: PathName | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pseudonymized_documents(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Replace the PII in each document with pseudonyms, and report the findings with their positions."""
    pseudonymized = pseudonymize(_read_texts(spark, data_dir), get_pseudonym_key(spark))
    return pseudonymized.withColumn("n_pseudonyms", size("findings"))


def repeated_passages(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Count each document's bytes in 100-byte substrings that occurred earlier, and hash the remaining bytes."""
    removed_bytes = col("n_bytes") - length("kept")
    return remove_repeated_substrings(_read_texts(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: PathName) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return ExactDuplicates(_read_texts(spark, data_dir)).groups()


def _read_texts(spark: SparkSession, data_dir: PathName) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _held_out_flag(in_test_fold: Column) -> Column:
    return coalesce(in_test_fold, lit(False)).alias("held_out")
