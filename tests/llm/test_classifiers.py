"""Holdout tests for the toxicity, quality and language classifiers. All insults, junk and languages are synthetic."""

import random
from statistics import correlation, fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm.classify.examples import SparseRows, sample_labelled_texts, sigmoid
from shelfcast.llm.classify.language import LanguageTrainingSettings, fit_language_model
from shelfcast.llm.classify.quality import (
    classify_by_quantile,
    fit_pairwise_ranker,
    fit_ranker,
)
from shelfcast.llm.classify.toxicity import (
    ToxicityTrainingSettings,
    fit_cumulative_link,
    fit_toxicity_model,
)
from shelfcast.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, words
from tests.support import records, values

TRAINING_IDS = 600
VOCABULARY = words(random.Random(8), 500)
LONG_DOCUMENT = (9100, generate_text(random.Random(8), VOCABULARY, 300_000))


def make_training_labels(spark, label_col, labels):
    """Build the training labels DataFrame, including a duplicate row, a null ID and a null label."""
    rows = [
        *list(enumerate(labels))[:TRAINING_IDS],
        (0, labels[0]),
        (None, 1),
        (9001, None),
    ]
    return create_small_dataframe(spark, rows, f"doc_id bigint, {label_col} int")


def held_out(result_df):
    return records(
        result_df.where(col("doc_id").between(TRAINING_IDS, 8999)).orderBy("doc_id")
    )


@pytest.fixture(scope="module")
def abuse(spark):
    """Return a corpus and its severity grades (0 to 3). Higher grades contain more inflections of two toxic stems."""
    rng = random.Random(9)
    grades = rng.choices(range(4), [6, 1, 1, 1], k=900)
    suffixes = [words(rng, (0, 2, 7, 25)[grade]) for grade in grades]
    insults = (
        [rng.choice(["blorg", "Snarf"]) + suffix for suffix in doc_suffixes]
        for doc_suffixes in suffixes
    )
    texts = [
        " ".join([generate_text(rng, VOCABULARY, rng.randint(5, 200)), *doc_insults])
        for doc_insults in insults
    ]
    return (
        make_documents(
            spark,
            [
                *enumerate(texts),
                *EDGE_CASE_ROWS,
                LONG_DOCUMENT,
                (9101, LONG_DOCUMENT[1] + " blorgish" * 9),
            ],
        ),
        grades,
    )


def test_expected_severity_correlates_with_holdout_grades(spark, abuse):
    corpus_df, grades = abuse
    model = fit_toxicity_model(
        corpus_df, make_training_labels(spark, "severity", grades), "severity"
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    holdout_rows = held_out(model.rate(corpus_df))
    assert fmean(row["grade"] == grades[row["doc_id"]] for row in holdout_rows) > 0.95
    assert (
        correlation(
            [row["expected_severity"] for row in holdout_rows], grades[TRAINING_IDS:]
        )
        > 0.97
    )
    for row in holdout_rows:
        assert sum(row["grade_probabilities"]) == pytest.approx(1)
        assert row["expected_severity"] == pytest.approx(
            np.dot(row["grade_probabilities"], range(4))
        )


def test_binary_labels_suffice_to_detect_and_rank_toxicity(spark, abuse):
    corpus_df, grades = abuse
    scored_df = fit_toxicity_model(
        corpus_df,
        make_training_labels(spark, "toxic", [min(grade, 1) for grade in grades]),
    ).rate(corpus_df)
    holdout_rows = held_out(scored_df)
    assert (
        fmean(row["toxic"] == (grades[row["doc_id"]] > 0) for row in holdout_rows)
        > 0.98
    )
    assert (
        correlation(
            [row["expected_severity"] for row in holdout_rows], grades[TRAINING_IDS:]
        )
        > 0.9
    )
    edge_cases_df = scored_df.where("doc_id IS NULL OR doc_id > 9000")
    assert (edge_cases_df.count(), values(edge_cases_df.where("toxic"), "doc_id")) == (
        len(EDGE_CASE_ROWS) + 2,
        [9101],
    )


def test_cumulative_link_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, 0.5, 0])
    thresholds = np.array([1, 2.5, 4])
    features = SparseRows.count(rng.integers(0, 3 * 8000, 3 * 8000), 8000, 3)
    grades = np.searchsorted(
        thresholds, features.times(weights) + rng.logistic(size=8000)
    )
    fitted_params = fit_cumulative_link(features, grades, 3, ToxicityTrainingSettings())
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.15
    )


@pytest.mark.parametrize(
    "labels", [[], [(9006, 0)]], ids=["no labels", "only clean ones"]
)
def test_predicts_non_toxic_without_toxic_examples(spark, labels):
    corpus_df = make_documents(spark, EDGE_CASE_ROWS)
    model = fit_toxicity_model(
        corpus_df, create_small_dataframe(spark, labels, "doc_id bigint, toxic int")
    )
    assert values(model.rate(corpus_df), "score", "toxic", "expected_severity") == [
        (0, False, 0)
    ] * len(EDGE_CASE_ROWS)
    assert model.rate(make_documents(spark, [])).count() == 0


def test_sample_size_is_bounded_with_skewed_ids(spark):
    corpus_df = make_documents(
        spark,
        [
            *((doc_id, "text") for doc_id in range(20)),
            *((0, str(i)) for i in range(500)),
        ],
    )
    labels_df = spark.range(20).selectExpr("id doc_id", "1 label")
    assert [
        sample_labelled_texts(corpus_df, labels_df, limit).count() for limit in (5, 100)
    ] == [5, 20]


@pytest.fixture(scope="module")
def ranked(spark):
    rng = random.Random(10)
    corruptions = (
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
        lambda text: " ".join(text.split()[:2] * 40),
    )
    quality = rng.choices([0, 1], [1, 4], k=900)
    texts = [generate_text(rng, VOCABULARY, rng.randint(20, 300)) for _ in quality]
    texts = [
        text if is_clean else rng.choice(corruptions)(text)
        for text, is_clean in zip(texts, quality)
    ]
    corpus_df = make_documents(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, LONG_DOCUMENT]
    )
    labels_df = make_training_labels(spark, "quality", quality)
    return fit_ranker(corpus_df, labels_df).with_merit(corpus_df), labels_df, quality


def test_quality_predictions_match_holdout_labels(ranked):
    ranked_df, labels_df, quality = ranked
    scored_df = classify_by_quantile(ranked_df, labels_df)
    assert [row["predicted"] for row in held_out(scored_df)] == quality[TRAINING_IDS:]
    scores = values(scored_df, "score", "predicted")
    assert len(scores) == 900 + len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scores
    )


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_rejects_requested_fraction_of_corpus(ranked, share):
    ranked_df, labels_df, _ = ranked
    assert 1 - fmean(
        values(classify_by_quantile(ranked_df, labels_df, share), "predicted")
    ) == pytest.approx(share, abs=0.02)


def test_pairwise_ranker_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1, 0])
    features, (left, right) = rng.normal(size=(2000, 3)), rng.integers(
        2000, size=(2, 20_000)
    )
    left_wins = rng.random(20_000) < sigmoid(
        (features[left] - features[right]) @ weights
    )
    ranker = fit_pairwise_ranker(
        features,
        np.where(left_wins, left, right),
        np.where(left_wins, right, left),
        penalty=1,
    )
    assert ranker.weights == pytest.approx(weights, abs=0.1)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_accepts_all_documents_without_labels(spark, rows):
    corpus_df = make_documents(spark, rows)
    labels_df = create_small_dataframe(spark, [], "doc_id bigint, quality int")
    ranked_df = fit_ranker(corpus_df, labels_df).with_merit(corpus_df)
    assert values(classify_by_quantile(ranked_df, labels_df), "predicted") == [1] * len(
        rows
    )


def test_identifies_known_languages_and_rejects_unknown_language(spark):
    rng = random.Random(11)
    alphabets = [
        ("aa", "aeioklmnt"),
        ("bb", "aeiuklmrs"),
        ("cc", "aouäßnrst"),
        ("cc", "аеиоклмнт"),
    ]
    vocabularies = [(lang, words(rng, 300, alphabet)) for lang, alphabet in alphabets]
    rows = [
        (doc_id, generate_text(rng, vocabulary, rng.randint(10, 100)), lang)
        for doc_id, (lang, vocabulary) in enumerate(
            rng.choices(vocabularies, [6, 1, 1, 1], k=900)
        )
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (-1, "12 !?", "digits"),
        (-2, None, "aa"),
    ]
    rows += [(9100, generate_text(rng, vocabularies[1][1], 300_000), None)]
    rows += [(9101, generate_text(rng, words(rng, 300, "αβγδεζηθ"), 60), None)]
    corpus_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    ).withColumn("score", lit("other"))
    model = fit_language_model(
        corpus_df.where(col("doc_id") < TRAINING_IDS),
        LanguageTrainingSettings(clustered_texts=100),
    )
    assert model.languages == ("aa", "bb", "cc")

    identified_df = model.identify(corpus_df)
    holdout_rows = held_out(identified_df)
    assert all(
        row["lang_pred"] == row["lang"] and 0 < row["score"] <= 1
        for row in holdout_rows
    )
    assert fmean(row["rejected"] for row in holdout_rows) < 0.03
    predictions = {
        row[0]: row[1:]
        for row in values(identified_df, "doc_id", "lang_pred", "rejected", "score")
    }
    assert {predictions[doc_id] for doc_id in (-1, -2, 9001, 9002, 9003)} == {
        ("und", True, 0)
    }
    assert predictions[9100][:2] == ("bb", False)
    assert predictions[9101][0] in model.languages and predictions[9101][1]


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(
        create_small_dataframe(spark, [], "doc_id bigint, text string, lang string")
    )
    assert set(
        values(
            model.identify(make_documents(spark, EDGE_CASE_ROWS)), "lang_pred", "score"
        )
    ) == {("und", 0)}


def test_raises_when_labels_exceed_max_languages(spark):
    corpus_df = spark.range(5).selectExpr("id doc_id", "'word' text", "string(id) lang")
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(corpus_df, LanguageTrainingSettings(max_languages=4))
