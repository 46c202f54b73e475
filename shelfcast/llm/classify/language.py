"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams. The training texts of each
language are clustered with spherical k-means, because a language may have several scripts, registers or
spellings. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if its distance exceeds that of nearly all training texts of the same language and length.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from shelfcast.llm.classify.examples import SparseRows
from shelfcast.llm.core.arrays import RaggedArray, lengths_to_offsets
from shelfcast.llm.core.batches import (
    apply_per_group,
    distribute_package,
    ensure_min_partitions,
    to_struct_array,
    make_text_udf,
    slice_texts,
    sanitize_text,
    with_struct_fields,
)
from shelfcast.session import create_small_dataframe
from shelfcast.sources.scratch import stage

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS

# Texts are bucketed by the bit length of their distinct n-gram count.
_NUM_LENGTH_BUCKETS = FEATURE_BITS + 2
# Odd multiplier for Fibonacci hashing: approximately 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Training hyperparameters. Document frequencies and rejection radii are computed from all training texts.

    Attributes:
        clustered_texts: Maximum number of texts per language used to fit the centroids.
        outlier_share: Fraction of a language's training texts ignored as outliers when setting its rejection radius.
        leeway: Relative margin by which a cosine similarity may fall below those of the training texts, which
            are biased upward because the centroids were fitted on them.
        max_languages: Maximum number of distinct labels, which bounds the model size. Exceeding it raises an error.
    """

    centroids: int = 8
    clustered_texts: int = 2000
    iterations: int = 8
    outlier_share: float = 0.002
    leeway: float = 0.25
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """Fitted nearest-centroid language classifier.

    Column ``c`` of ``centroids`` belongs to ``languages[owners[c]]``. ``radii`` is indexed by language and
    length bucket.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    radii: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` and ``rejected`` columns, using each row's full ``text``.

        ``score`` is the cosine similarity to the nearest centroid. Rejected texts keep that centroid's language,
        so the caller can decide how to handle them. Texts that are null or have no letters are labelled ``und``,
        scored 0 and rejected, as are all texts if the model is empty. Ties resolve to the first language by name.
        """
        return self._with_verdict(documents, "lang_pred", "score", "rejected")

    def _with_verdict(self, documents: DataFrame, *field_names: str) -> DataFrame:
        spark = documents.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        return_type = (
            "struct<lang_pred string, score double, rejected boolean, length_class int>"
        )
        predict_udf = make_text_udf(
            spark, lambda texts: broadcast_model.value._nearest(texts), return_type
        )
        return with_struct_fields(
            ensure_min_partitions(documents), predict_udf(sanitize_text()), *field_names
        )

    def _nearest(self, texts: pa.Array) -> pa.Array:
        vectors = _tf_idf(texts, self.idf)
        length_bucket = np.frexp(vectors.features.lengths)[1]
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        if self.languages:
            similarities = _cosine_similarities(vectors, self.centroids)
            has_letters = length_bucket > 0
            language_idx = self.owners[similarities.argmax(axis=1)]
            score = np.clip(similarities.max(axis=1), 0, 1)
            labels[has_letters] = np.array(self.languages, object)[
                language_idx[has_letters]
            ]
            rejected = ~has_letters | (
                1 - score > self.radii[language_idx, length_bucket]
            )
        return to_struct_array(
            {
                "lang_pred": labels,
                "score": score,
                "rejected": rejected,
                "length_class": length_bucket,
            }
        )


def fit_language_model(
    documents: DataFrame,
    training: LanguageTrainingSettings = LanguageTrainingSettings(),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns. ``doc_id`` is only used to sample texts for clustering.

    Rows with no label or no letters are ignored, and duplicate rows are dropped before clustering.
    """
    distribute_package(documents.sparkSession)
    sample_key = (pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)).alias(
        "draw"
    )
    labelled_df = ensure_min_partitions(
        documents.where(isnotnull("lang")).select(
            "lang", sanitize_text().alias("text"), sample_key
        )
    )
    idf, language_counts = _compute_corpus_statistics(labelled_df, training)
    grouped_samples = _sample_per_language(
        labelled_df, language_counts, training.clustered_texts
    ).groupBy("lang")
    centroids_df = apply_per_group(
        grouped_samples,
        _fit_centroids,
        "lang string, centroids array<float>",
        idf,
        training,
    )
    centroids_table = centroids_df.toArrow().sort_by("lang")
    centroids = RaggedArray.of_lists(centroids_table["centroids"].combine_chunks())
    model = LanguageModel(
        languages=tuple(centroids_table["lang"].to_pylist()),
        idf=idf,
        centroids=centroids.values.reshape(-1, NUM_FEATURES).T.copy(),
        owners=centroids.rows[::NUM_FEATURES].copy(),
        radii=np.ones((len(centroids_table), _NUM_LENGTH_BUCKETS)),
    )
    return replace(model, radii=_compute_rejection_radii(model, labelled_df, training))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its lowercase form, or to 0 if it is not a letter."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams within words, with a boundary marker at both ends of each word."""
    padded = [f" {text} " for text in texts.to_pylist()]
    letters = _build_lowercase_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    index_dtype = np.min_scalar_type((len(padded) + 1) * NUM_FEATURES)
    row_offsets = np.repeat(
        np.arange(len(padded), dtype=index_dtype) * NUM_FEATURES,
        [len(text) for text in padded],
    )
    is_letter = letters > 0
    hashes = letters * _HASH_MULTIPLIER
    flat_indices = [(row_offsets + (hashes >> 32 - FEATURE_BITS))[is_letter]]
    for n in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ (letters[n - 1 :] + n)
        ) * _HASH_MULTIPLIER
        letter_masks = [is_letter[offset:][: len(hashes)] for offset in range(n)]
        is_valid = (
            letter_masks[0] | letter_masks[1]
            if n == 2
            else np.logical_and.reduce(letter_masks[1:-1])
        )
        flat_indices.append(
            (row_offsets[: len(hashes)] + (hashes >> 32 - FEATURE_BITS))[is_valid]
        )
    return SparseRows.count(np.concatenate(flat_indices), len(padded), NUM_FEATURES)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.values.values)) * idf.take(counts.features.values)
    norms = np.sqrt(counts.values.like(weights**2).sums()).astype(np.float32)
    return counts.with_values(weights / np.repeat(norms, counts.values.lengths))


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    products = [
        values @ centroids.take(features, axis=0)
        for features, values in zip(vectors.features, vectors.values)
    ]
    return np.array(products, np.float64)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's document frequency per feature and its count of texts with letters per ``lang``."""
    doc_freqs = np.zeros(NUM_FEATURES, np.int64)
    language_counts = Counter()
    for batch in batches:
        for row_slice in slice_texts(batch["text"]):
            features = _count_ngrams(batch["text"][row_slice]).features
            doc_freqs += np.bincount(features.values, minlength=NUM_FEATURES)
            language_counts.update(
                batch["lang"][row_slice].filter(features.lengths > 0).to_pylist()
            )
    counts_array = pa.array(
        [list(language_counts.items())], pa.map_(pa.string(), pa.int64())
    )
    yield pa.record_batch({"holders": [doc_freqs], "sizes": counts_array})


def _compute_corpus_statistics(
    labelled_df: DataFrame, training: LanguageTrainingSettings
) -> tuple[np.ndarray, dict[str, int]]:
    """Return the inverse document frequency of each feature and the number of texts per language."""
    partials_df = stage(
        labelled_df.mapInArrow(
            _count_document_frequencies, "holders array<long>, sizes map<string, long>"
        ),
        "counts",
    )
    language_counts_df = (
        partials_df.select(explode("sizes")).groupBy("key").sum("value")
    )
    language_counts = dict(
        language_counts_df.limit(training.max_languages + 1).collect()
    )
    if len(language_counts) > training.max_languages:
        raise ValueError(
            f"lang has more than {training.max_languages} values; raise max_languages if that is right"
        )
    totals = (
        partials_df.select(posexplode("holders"))
        .groupBy("pos")
        .agg(F.sum("col").alias("texts"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["pos"].to_numpy(), totals["texts"].to_numpy(), NUM_FEATURES
    )
    return (1 + np.log((1 + sum(language_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    ), language_counts


def _sample_per_language(
    labelled_df: DataFrame, language_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language, downsampling on ``draw`` before any shuffle."""
    rates = [
        (language, 1.25 * limit / count) for language, count in language_counts.items()
    ]
    return (
        labelled_df.join(
            broadcast(
                create_small_dataframe(
                    labelled_df.sparkSession, rates, "lang string, rate double"
                )
            ),
            "lang",
        )
        .where((col("draw") < col("rate")) & col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .where(col("place") <= limit)
        .select("lang", "place", "text")
    )


def _fit_centroids(
    idf: np.ndarray, training: LanguageTrainingSettings, sample: pa.Table
) -> pa.Table:
    """Run spherical k-means on one language's sample. Empty clusters are dropped."""
    texts = sample.sort_by("place")["text"].combine_chunks()
    chunks = [_tf_idf(texts[row_slice], idf) for row_slice in slice_texts(texts)]
    lengths = np.concatenate([chunk.features.lengths for chunk in chunks])
    features = RaggedArray(
        np.concatenate([chunk.features.values for chunk in chunks]),
        lengths_to_offsets(lengths[lengths > 0]),
    )
    vectors = SparseRows(
        features,
        features.like(np.concatenate([chunk.values.values for chunk in chunks])),
    )

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        flat_indices = (
            np.repeat(assignments * NUM_FEATURES, features.lengths) + features.values
        )
        sums = np.bincount(
            flat_indices, vectors.values.values, training.centroids * NUM_FEATURES
        ).reshape(-1, NUM_FEATURES)
        sums = sums[sums.any(axis=1)]
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)

    centroids = compute_centroids(np.arange(len(features)) % training.centroids)
    for _ in range(training.iterations if len(features) else 0):
        centroids = compute_centroids(
            _cosine_similarities(vectors, centroids.T.copy()).argmax(axis=1)
        )
    return pa.table({"lang": sample["lang"][:1], "centroids": [centroids.ravel()]})[
        : len(centroids)
    ]


def _compute_rejection_radii(
    model: LanguageModel, labelled_df: DataFrame, training: LanguageTrainingSettings
) -> np.ndarray:
    """Compute the cosine distance threshold per language and length bucket, covering all texts except outliers."""
    distance_counts_df = (
        model._with_verdict(labelled_df, "lang_pred", "score", "length_class")
        .where((col("lang_pred") == col("lang")) & (col("length_class") > 0))
        .groupBy(
            "lang",
            "length_class",
            (floor(100 * (1 - col("score"))) + 1).alias("hundredths"),
        )
        .count()
    )
    histograms = defaultdict(lambda: np.zeros(102))
    for language, length_bucket, distance_bin, count in distance_counts_df.collect():
        histograms[model.languages.index(language), length_bucket][distance_bin] = count
    radii = np.zeros_like(model.radii)
    for key, histogram in histograms.items():
        quantile = (
            np.searchsorted(
                histogram.cumsum(), (1 - training.outlier_share) * histogram.sum()
            )
            / 100
        )
        radii[key] = quantile + training.leeway * (1 - quantile)
    # Shorter texts are noisier, so a bucket's radius must be at least that of any bucket of longer texts.
    radii = np.maximum.accumulate(radii[:, ::-1], axis=1)[:, ::-1]
    return np.minimum.accumulate(np.where(radii > 0, radii, 1), axis=1)
