"""Tests for n-best segmentation against SentencePiece and brute-force enumeration."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct, transform
from sentencepiece import SentencePieceProcessor

from ferryline.llm import piece_lattice
from ferryline.llm.piece_lattice import (
    SCORE_UNIT,
    PieceVocabulary,
    find_n_best_paths,
    viterbi,
)
from ferryline.llm.queries import PIECE_MODEL
from ferryline.llm.sentence_pieces import apply_edits, decode_pieces, encode_pieces
from ferryline.llm.tokens import read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import index_rows_by_key, values

# Appending these protobuf fields to a model file sets its type to unigram and adds a piece
# with a score of -0.5, so that the scores are not interpreted as ranks.
UNIGRAM_PROTO_SUFFIX = (
    b"\x12\x02\x18\x01" + b"\x0a\x0c\x0a\x05qzqzq\x15\x00\x00\x00\xbf"
)


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(PIECE_MODEL)


def collect_segmentations(spark, texts, model, n_best):
    """Return the n-best segmentations of each text as (score, ids) pairs."""
    encoded_df = encode_pieces(documents(spark, texts), model, n_best)
    alternatives_col = transform(
        "alternatives",
        lambda alt: struct(alt.score, apply_edits(col("ids"), alt.edits)),
    )
    rows = (
        encoded_df.orderBy("doc_id").select("score", "ids", alternatives_col).collect()
    )
    return [
        [(score, ids), *map(tuple, alternatives)] for score, ids, alternatives in rows
    ]


def score_all_segmentations(text, vocabulary):
    if not text:
        return [0]
    scores = []
    for length in range(1, len(text) + 1):
        piece = text[:length].encode()
        if piece in vocabulary.ids or length == 1:
            ids = vocabulary.ids.get(piece, vocabulary.byte_ids[list(piece)])
            piece_score = vocabulary.scores[ids].sum()
            scores += [
                piece_score + suffix_score
                for suffix_score in score_all_segmentations(text[length:], vocabulary)
            ]
    return scores


def test_n_best_segmentations_match_brute_force(spark, model):
    texts = [
        "unthinkable",
        "the the the",
        "a  to,\nin",
        "x",
        "é🦬記",
        "----- aaaa",
        "\n",
        "he ▁ it",
    ]
    vocabulary = PieceVocabulary(model)
    for text, segmentations in zip(
        texts, collect_segmentations(spark, texts, model, 12), strict=True
    ):
        expected = sorted(
            score_all_segmentations(f" {text}", vocabulary), reverse=True
        )[:12]
        assert [round(score / SCORE_UNIT) for score, _ in segmentations] == expected
        assert [vocabulary.scores[ids].sum() for _, ids in segmentations] == expected
        assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)


def test_unigram_scores_match_sentencepiece(spark, model):
    texts = [
        "international relations",
        "the quick brown fox jumps",
        "segmentation of words",
    ]
    processor = SentencePieceProcessor(model_proto=model + UNIGRAM_PROTO_SUFFIX)
    for text, segmentations in zip(
        texts,
        collect_segmentations(spark, texts, model + UNIGRAM_PROTO_SUFFIX, 8),
        strict=True,
    ):
        expected_ids = processor.nbest_encode_as_ids(text, 8)
        assert segmentations[0][1] == expected_ids[0]
        expected_scores = [sum(map(processor.get_score, ids)) for ids in expected_ids]
        assert [score for score, _ in segmentations] == pytest.approx(expected_scores)


def test_sentencepiece_decodes_every_alternative_to_original_text(spark, model):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "<s> <unk> <0x41>",
        *(generate_text(rng, 200) for _ in range(5)),
    ]
    processor = SentencePieceProcessor(model_proto=model)
    for text, segmentations in zip(
        texts, collect_segmentations(spark, texts, model, 5), strict=True
    ):
        assert {processor.decode(ids) for _, ids in segmentations} == {text}


def test_round_trip_is_exact(spark, model):
    rng = random.Random(2)
    random_unicode = "".join(chr(rng.randrange(0xD800)) for _ in range(3000))
    texts = [
        *EDGE_CASE_TEXTS,
        "▁ marks ▁▁",
        random_unicode,
        generate_text(rng, 300_000),
        "ab" * 40_000,
    ]
    decoded_df = decode_pieces(encode_pieces(documents(spark, texts), model, 2), model)
    assert list(index_rows_by_key(decoded_df, "doc_id", "decoded").values()) == texts


def test_viterbi_paths_are_independent_of_lattice_block_size(model, monkeypatch):
    vocabulary = PieceVocabulary(model)
    texts = [*EDGE_CASE_TEXTS[2:], generate_text(random.Random(3), 50)]
    segments = pa.array([text.encode() for text in texts])
    expected = [column.tolist() for column in viterbi(segments, vocabulary)]
    for block_size in (5, 64):
        monkeypatch.setattr(piece_lattice, "LATTICE_BYTES", block_size)
        assert [column.tolist() for column in viterbi(segments, vocabulary)] == expected


def test_peak_memory_per_input_byte_is_bounded_for_text_without_whitespace(
    model, monkeypatch
):
    monkeypatch.setattr(piece_lattice, "LATTICE_BYTES", 512)
    vocabulary = PieceVocabulary(model)
    text = b"-" * 60_000
    viterbi(pa.array([b"-"]), vocabulary)
    tracemalloc.start()
    try:
        ids, _, _, forward_scores = viterbi(pa.array([text]), vocabulary)
        paths = find_n_best_paths(text, memoryview(forward_scores), vocabulary, 2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for path in [ids, *(path_ids for _, path_ids in paths)]:
        assert b"".join(vocabulary.surfaces.take(path).to_pylist()) == text
    assert peak_bytes < 60 * len(text)


def test_handles_edge_case_rows_and_rejects_zero_n_best(spark, model):
    rows = [(1, None), (2, ""), (None, "the"), (None, "the")]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "ids", "score", "decoded"
    )
    expected_ids = [PieceVocabulary(model).ids[b" the"]]
    assert values(
        encode_pieces(docs_df, model), "doc_id", "ids", "alternatives", "decoded"
    ) == [
        *[(None, expected_ids, [], "clash")] * 2,
        (1, None, None, "clash"),
        (2, [], [], "clash"),
    ]
    assert decode_pieces(encode_pieces(docs_df.limit(0), model), model).isEmpty()
    with pytest.raises(ValueError):
        encode_pieces(docs_df, model, 0)


def test_decode_skips_control_and_invalid_ids_and_replaces_incomplete_utf8(
    spark, model
):
    vocabulary = PieceVocabulary(model)
    # Deliberately corrupted token IDs.
    ids = [
        1,
        vocabulary.ids[b" the"],
        None,
        -4,
        99_999,
        int(vocabulary.byte_ids[0xC3]),
        2,
    ]
    decoded_df = decode_pieces(table(spark, "ids array<int>", [(ids,), (None,)]), model)
    assert values(decoded_df, "decoded") == [None, "the�"]
