"""Tests for the corpus jobs on shared sample data, and for the pipeline on a corpus with known defects."""

import hashlib
import random
import zlib
from statistics import fmean

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import jobs, jobs_sql
from shelfcast.llm.classify.toxicity import fit_toxicity_model
from shelfcast.llm.tokens.lexicon import resolve_tokenizer_path
from shelfcast.session import create_small_dataframe
from shelfcast.sources.scratch import stage
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, words
from tests.support import assert_same_rows, records, values


def read_column_by_doc_id(data_dir, table_name, column_name):
    return dict(
        values(pq.read_table(data_dir / f"{table_name}.parquet"), "doc_id", column_name)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicate_groups, jobs_sql.EXACT_DUPLICATE_GROUPS),
        (jobs.near_duplicate_components, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["exact", "near"],
)
def test_deduplication_jobs_match_reference_sql(spark, larger_sample_shop, job, sql):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(larger_sample_shop / "documents.parquet")
        )
        assert_same_rows(job(spark, larger_sample_shop), pa.table(connection.sql(sql)))


def test_language_holdout_accuracy(spark, larger_sample_shop):
    rows = records(jobs.document_languages(spark, larger_sample_shop))
    true_labels = read_column_by_doc_id(larger_sample_shop, "documents", "lang")
    assert len(rows) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        fmean(
            row["lang_pred"] == true_labels[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        > 0.97
    )


def test_quality_holdout_accuracy(spark, larger_sample_shop):
    rows = records(jobs.quality_scores(spark, larger_sample_shop))
    true_labels = read_column_by_doc_id(larger_sample_shop, "labels", "quality")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    holdout_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        fmean(row["predicted"] == true_labels[row["doc_id"]] for row in holdout_rows)
        > 0.95
    )


def test_toxicity_holdout_accuracy(spark, larger_sample_shop):
    corpus_df, labels_df = (
        jobs.read_corpus(spark, larger_sample_shop, name)
        for name in ("documents", "labels")
    )
    true_labels = read_column_by_doc_id(larger_sample_shop, "labels", "toxic")
    holdout_df = fit_toxicity_model(corpus_df, labels_df.where("doc_id % 3 > 0")).rate(
        corpus_df.where("doc_id % 3 = 0")
    )
    for scored_df in (holdout_df, jobs.toxicity_severity(spark, larger_sample_shop)):
        predictions = values(scored_df, "doc_id", "toxic")
        assert (
            fmean(
                toxic == true_labels[doc_id]
                for doc_id, toxic in predictions
                if doc_id in true_labels
            )
            > 0.94
        )


def test_token_digests_match_sentencepiece(spark, sample_shop):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL))
    )
    encoded = {
        doc_id: tokenizer.encode(text)
        for doc_id, text in read_column_by_doc_id(
            sample_shop, "documents", "text"
        ).items()
    }
    assert values(
        jobs.piece_round_trip(spark, sample_shop),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(tokenizer.decode(token_ids)),
        )
        for doc_id, token_ids in encoded.items()
    ]


def test_packed_checksums_match_reference_tokenizer(spark, sample_shop):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)))
    texts = read_column_by_doc_id(sample_shop, "documents", "text")
    pieces = records(jobs.packed_pieces(spark, sample_shop))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in texts.items()
    }
    assert sum(piece["length"] for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )


def test_passage_deduplication_removes_later_copies_and_preserves_unmodified_digests(
    spark, sample_shop
):
    texts = read_column_by_doc_id(sample_shop, "documents", "text")
    seen = set()
    for row in records(jobs.repeated_passages(spark, sample_shop).orderBy("doc_id")):
        text = texts.pop(row["doc_id"])
        if text in seen and row["n_bytes"] >= 100:
            assert (row["n_removed"], row["n_spans"], row["kept_sha256"]) == (
                len(text.encode()),
                1,
                sha256(""),
            )
        assert (
            (row["n_removed"] == 0)
            == (row["n_spans"] == 0)
            == (row["kept_sha256"] == sha256(text))
        )
        seen.add(text)
    assert not texts


def test_pseudonymization_only_changes_documents_with_pii(spark, sample_shop):
    texts = read_column_by_doc_id(sample_shop, "documents", "text")
    rows = records(jobs.pseudonymized_documents(spark, sample_shop))
    assert all(
        (row["text"] != texts[row["doc_id"]]) == (row["n_pseudonyms"] > 0)
        for row in rows
    )
    assert all(row["n_pseudonyms"] > 0 for row in rows if "@" in row["text"])


def test_nearest_embeddings_recall(spark, sample_shop):
    table = pq.read_table(sample_shop / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    similarities = vectors @ vectors.T / np.linalg.norm(vectors, axis=1) - 9 * np.eye(
        len(ids)
    )
    nearest_ids = ids[np.argsort(-similarities)[:, :5]]
    expected_pairs = {
        (query_id, vec_id)
        for query_id, neighbour_ids in zip(ids, nearest_ids)
        if query_id % 50 == 0
        for vec_id in neighbour_ids
    }
    actual_pairs = values(
        jobs.nearest_embeddings(spark, sample_shop), "query_id", "vec_id"
    )
    assert len(actual_pairs) == len(expected_pairs)
    assert len(expected_pairs.intersection(actual_pairs)) >= 0.9 * len(expected_pairs)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(12)
    vocabulary = words(rng, 500)
    clean_texts = [
        generate_text(rng, vocabulary, rng.randint(100, 900)) for _ in range(60)
    ]
    # This email address is fictitious.
    clean_texts[5] += " Write to nobody@example.org."
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:20]]
    exact_duplicate = clean_texts[0].replace(" ", "\t", 1)
    near_duplicate = clean_texts[1] + " The end."
    docs_df = make_documents(
        spark,
        enumerate([*clean_texts, *low_quality_texts, exact_duplicate, near_duplicate]),
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 80, 2)]
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    doc_ids_by_stage = {}
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stage(run_stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
        assert docs_df.drop("text").exceptAll(input_df.drop("text")).isEmpty()
        doc_ids_by_stage[name] = values(docs_df, "doc_id")
    clean_ids = list(range(60))
    assert doc_ids_by_stage == {
        "quality": [*clean_ids, 80, 81],
        "exact_dedup": [*clean_ids, 81],
        "near_dedup": clean_ids,
        "pii": clean_ids,
    }

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)))
    packed = [b""] * 60
    for doc_id, _, piece in values(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)),
        "doc_id",
        "piece",
        "ids",
    ):
        packed[doc_id] += piece
    decoded_texts = [
        tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        for token_bytes in packed
    ]
    assert [
        doc_id for doc_id in clean_ids if decoded_texts[doc_id] != clean_texts[doc_id]
    ] == [5]
    assert "nobody" not in decoded_texts[5] and len(decoded_texts[5]) == len(
        clean_texts[5]
    )


@pytest.mark.parametrize(
    ("rows", "packed_ids"),
    [(EDGE_CASE_ROWS, [None, 9003, 9004, 9005, 9005, 9006]), ([], [])],
    ids=["odd rows", "no rows"],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, packed_ids):
    make_documents(spark, rows).withColumn(
        "lang", lit(None).cast("string")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_dataframe(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == packed_ids
