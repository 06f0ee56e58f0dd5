"""Tests for per-word tokenisation and sequence packing against whole-text tokenisation."""

import json
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ferryline.llm import packing, tokens
from ferryline.llm.packing import pack_documents
from ferryline.llm.queries import PACKING_TOKENIZER
from ferryline.llm.tasks import get_or_build_cached
from ferryline.llm.tokens import TextEncoder, read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import values

SPACES = [chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()] + [
    "᠎",
    "﻿",
]
FRAGMENTS = [
    *SPACES,
    " ",
    "  ",
    "a",
    "It",
    "'s",
    "'",
    "12",
    "é",
    "あ",
    "€",
    "!",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_file(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(definition):
    return Tokenizer.from_buffer(definition)


def encode_reference_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_to_id_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def unpack_sequences(sequences, capacity):
    """Return each document's token IDs, asserting that sequences and documents have no gaps."""
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    pieces_with_ids = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        offsets = np.cumsum([0, *(piece.length for piece in sequence.pieces)]).tolist()
        assert [piece.offset for piece in sequence.pieces] == offsets[:-1]
        assert 0 < offsets[-1] == len(ids) == sequence.n_tokens <= capacity
        pieces_with_ids += [
            (piece, ids[piece.offset :][: piece.length]) for piece in sequence.pieces
        ]
    ids_by_doc = defaultdict(list)
    for piece, ids in sorted(pieces_with_ids):
        assert piece.start == len(ids_by_doc[piece.doc_id]) and ids
        ids_by_doc[piece.doc_id] += ids
    assert all(
        piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        for piece, _ in pieces_with_ids
    )
    return list(ids_by_doc.values())


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS)
def test_per_word_encoding_matches_whole_text_encoding(definition, tokenizer, texts):
    assert encode_to_id_lists(
        get_or_build_cached(TextEncoder, definition), texts
    ) == encode_reference_ids(tokenizer, texts)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_across_cache_evictions(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 20)
    definition = read_tokenizer_file(name)
    rng = random.Random(1)
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_buffer(definition)
    for _ in range(3):
        texts = [*EDGE_CASE_TEXTS, generate_text(rng, 200)]
        assert encode_to_id_lists(encoder, texts) == encode_reference_ids(
            tokenizer, texts
        )


def test_invalid_utf8_does_not_misalign_token_ids(definition, tokenizer):
    """The corrupted texts are made up for the test."""
    raw_texts = [b"one \xff two\xe2\x82 three", b" \x80\x80 four\xc2", b" five six"]
    ids, offsets = TextEncoder(definition).encode(pa.array(raw_texts).view(pa.string()))
    expected = encode_reference_ids(
        tokenizer, [text.decode(errors="replace") for text in raw_texts]
    )
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_added_token_with_lstrip_consumes_preceding_whitespace(definition):
    config = json.loads(definition)
    config["added_tokens"][0]["lstrip"] = True
    config = json.dumps(config).encode()
    texts = ["a   <|endoftext|> b c", " b d", " c"]
    expected = encode_reference_ids(Tokenizer.from_buffer(config), texts)
    assert encode_to_id_lists(TextEncoder(config), texts) == expected


@pytest.mark.parametrize(
    "open_windows, max_padding", [(64, 4), (3, 0), (1, 10), (16, 128)]
)
def test_every_token_is_packed_once(
    spark, definition, tokenizer, monkeypatch, open_windows, max_padding
):
    monkeypatch.setattr(packing, "TASKS_PER_MERGE", 3)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, rng.randint(1, 90)) for _ in range(600)),
    ]
    packed_df = pack_documents(
        documents(spark, texts, 5), definition, 128, 7, open_windows, max_padding
    )
    sequences = packed_df.collect()
    assert unpack_sequences(sequences, 128) == [
        [*ids, 7] for ids in encode_reference_ids(tokenizer, texts)
    ]
    assert sum(sequence.n_tokens < 128 - max_padding for sequence in sequences) <= 2
    assert sum(sequence.n_tokens for sequence in sequences) > 0.95 * 128 * len(
        sequences
    )
    if max_padding == 128:
        assert all(
            piece.start % 128 == 0
            for sequence in sequences
            for piece in sequence.pieces
        )


def test_best_fit_packing_evicts_fullest_window(spark, definition):
    sizes = [5, 7, 2, 6, 4, 8, 5]
    docs_df = documents(
        spark, [" a" * (size - 1) for size in sizes], 1
    ).sortWithinPartitions("doc_id")
    packed_df = pack_documents(
        docs_df, definition, capacity=10, open_windows=2, max_padding=10
    )
    piece_lengths = [
        row.length
        for row in packed_df.orderBy("sequence_id").select("pieces.length").collect()
    ]
    assert piece_lengths == [[7, 2], [6, 4], [5, 5], [8]]


def test_handles_edge_case_rows_and_rejects_zero_capacity(spark, definition):
    rows = [(None, "a"), (1, None), (2, "b c"), (2, "b c")]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "pieces", "sequence_id"
    )
    (sequence,) = pack_documents(docs_df, definition).collect()
    packed_docs = sorted((piece.doc_tokens, piece.doc_id) for piece in sequence.pieces)
    assert packed_docs == [(1, 1), (2, None), (3, 2), (3, 2)]
    assert values(pack_documents(docs_df.limit(0), definition)) == []
    with pytest.raises(ValueError):
        pack_documents(docs_df, definition, capacity=0)
