"""End-to-end tests for the queries on the sample tables."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ferryline.llm import queries, query_sql
from ferryline.llm.tokens import read_tokenizer_file
from tests.llm.corpus import components, words_of
from tests.support import index_rows_by_key, values


@pytest.fixture(scope="module")
def docs(sample_tables):
    rows = pq.read_table(sample_tables / "documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.jaccard_join, query_sql.JACCARD_JOIN_SQL, id="jaccard"),
        pytest.param(
            queries.substring_dedup, query_sql.SUBSTRING_DEDUP_SQL, id="substrings"
        ),
        pytest.param(queries.top_k_search, query_sql.TOP_K_SEARCH_SQL, id="top_k"),
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    result_df = query(spark, str(sample_tables))
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.register(
                table_name, pq.read_table(sample_tables / f"{table_name}.parquet")
            )
        expected = connection.sql(statement)
        assert (result_df.columns, values(result_df)) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


def test_language_id_is_accurate_on_held_out_documents(spark, sample_tables, docs):
    predictions = index_rows_by_key(
        queries.language_id(spark, str(sample_tables)),
        "doc_id",
        "held_out",
        "lang_pred",
    )
    assert {doc_id: held_out for doc_id, (held_out, _) in predictions.items()} == {
        doc_id: fold(doc_id, 4) == 2 for doc_id in docs
    }
    eval_ids = [
        doc_id
        for doc_id, doc in docs.items()
        if fold(doc_id, 4) == 2 and doc["lang"] and doc["text"]
    ]
    assert (
        np.mean([predictions[doc_id][1] == docs[doc_id]["lang"] for doc_id in eval_ids])
        > 0.99
    )


def test_quality_filter_agrees_with_labels(spark, sample_tables):
    labels_df = queries.read(spark, str(sample_tables), "labels")
    classified_df = queries.quality_filter(spark, str(sample_tables)).filter(
        "n_tokens > 1"
    )
    by_quality = (
        classified_df.join(labels_df, "doc_id")
        .selectExpr("*", "int(keep) AS kept")
        .groupBy("quality")
    )
    retention_rates = dict(values(by_quality.avg("kept")))
    assert retention_rates[0] < 0.25 and retention_rates[1] > 0.98


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_tables, docs
):
    scored_rows = queries.lm_scoring(spark, str(sample_tables)).collect()
    tokens_by_doc = {
        doc_id: [*words_of(doc["text"], fold_case=True), None]
        for doc_id, doc in docs.items()
    }
    counts = Counter(
        token for doc_id in docs if fold(doc_id, 10) for token in tokens_by_doc[doc_id]
    )
    assert sorted(row[:5] for row in scored_rows) == [
        (
            doc_id,
            fold(doc_id, 10) == 0,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        for doc_id, tokens in sorted(tokens_by_doc.items())
    ]
    assert (
        np.mean([row.base_score < row.score < 0 for row in scored_rows if row.held_out])
        > 0.8
    )


def test_piece_encoding_round_trips_every_document(spark, sample_tables, docs):
    actual = index_rows_by_key(
        queries.piece_encoding(spark, str(sample_tables)), "doc_id", "round_trips"
    )
    assert actual == dict.fromkeys(docs, True)


def test_embedding_clusters_match_brute_force(spark, sample_tables):
    embeddings = pq.read_table(sample_tables / "embeddings.parquet")
    ids, vectors, labels = (
        np.array(column.to_pylist()) for column in embeddings.drop_null().columns
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = ids[
        np.argwhere((vectors @ vectors.T >= 0.98) & np.equal.outer(labels, labels))
    ]
    actual = index_rows_by_key(
        queries.embedding_dedup(spark, str(sample_tables)), "vec_id", "component_id"
    )
    assert actual == components(embeddings["vec_id"].to_pylist(), edges.tolist())


def test_sequence_packing_preserves_token_ids_with_little_padding(
    spark, sample_tables, docs
):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [doc["text"] or "" for doc in docs.values()], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(docs, encodings)
    }
    pieces = sorted(queries.sequence_packing(spark, str(sample_tables)).collect())
    packed_counts = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert packed_counts.total() > 0.995 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
