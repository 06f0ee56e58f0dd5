"""Test tokenizer alignment against a reference implementation. All texts are synthetic."""

import hashlib
import json
import random
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ferryline.llm import queries, token_alignment
from ferryline.llm.token_alignment import (
    align_tokens,
    count_links,
    describe_groups,
    encode_with_both_tokenizers,
    compute_link_support,
)
from ferryline.llm.tokens import read_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import index_rows_by_key, values

TEXTS = [
    *EDGE_CASE_TEXTS,
    "The ferry isn't late; it's 12,345 metres out.\r\n\r\n    def sail():\n\treturn 1 ",
    "<|endoftext|> <s>plain</s> <unk> <0x41>",
    "the mark ▁ comes back as a space",
    "�    x \n y",
    "-" * 5000,
    *(generate_text(random.Random(seed), 60) for seed in (1, 2, 2)),
]


@pytest.fixture(scope="module")
def files():
    return [
        read_tokenizer_file(name)
        for name in (queries.PACKING_TOKENIZER, queries.PIECE_MODEL)
    ]


@pytest.fixture(scope="module")
def plain(files):
    """Reference aligner returning groups (byte spans, token IDs) and links (positions, IDs)."""
    tokenizer_a = Tokenizer.from_buffer(files[0])
    tokenizer_b = SentencePieceProcessor(model_proto=files[1])
    tokenizer_a.encode_special_tokens = True

    def compute_spans(ids, sizes):
        return list(zip(ids, pairwise(accumulate(sizes, initial=0))))

    def align(text):
        if not text or "▁" in text:
            return [], []
        encoding_a = tokenizer_a.encode(" " + text, add_special_tokens=False)
        ids_b = tokenizer_b.encode(text)
        pieces = [
            tokenizer_b.id_to_piece(id_b).replace("▁", " ").encode() for id_b in ids_b
        ]
        spans_a = compute_spans(encoding_a.ids, map(len, encoding_a.tokens))
        spans_b = compute_spans(
            ids_b,
            [
                1 if tokenizer_b.is_byte(id_b) else len(p)
                for id_b, p in zip(ids_b, pieces)
            ],
        )
        byte_to_token_a, byte_to_token_b = (
            [position for position, (_, span) in enumerate(spans) for _ in range(*span)]
            for spans in (spans_a, spans_b)
        )
        boundaries = sorted(
            {end for _, (_, end) in spans_a} & {end for _, (_, end) in spans_b}
        )
        groups = [
            (
                start,
                end,
                [
                    id_a
                    for id_a, _ in spans_a[
                        byte_to_token_a[start] : byte_to_token_a[end - 1] + 1
                    ]
                ],
                [
                    id_b
                    for id_b, _ in spans_b[
                        byte_to_token_b[start] : byte_to_token_b[end - 1] + 1
                    ]
                ],
            )
            for start, end in pairwise([0, *boundaries])
        ]
        links = sorted(set(zip(byte_to_token_a, byte_to_token_b, strict=True)))
        return groups, [((i, j), (spans_a[i][0], spans_b[j][0])) for i, j in links]

    return align


def compute_reference_rows(align, texts):
    alignments = {doc_id: align(text) for doc_id, text in texts.items()}
    link_counts = Counter(pair for _, links in alignments.values() for _, pair in links)
    max_counts = Counter()
    for (_, id_b), count in link_counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    return {
        doc_id: (
            sum(len(group[2]) for group in groups),
            sum(len(group[3]) for group in groups),
            len(groups),
            len(links),
            sum(link_counts[pair] == max_counts[pair[1]] for _, pair in links),
            sum(link_counts[pair] for _, pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group[2:])
                for group in groups
            ),
        )
        for doc_id, (groups, links) in alignments.items()
    }


def collect_actual_rows(encodings_df):
    support_df = compute_link_support(encodings_df, count_links(encodings_df))
    metrics_df = describe_groups(encodings_df).join(support_df, "doc_id")
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    return index_rows_by_key(metrics_df, "doc_id", *columns)


@pytest.fixture(scope="module")
def encodings(spark, files):
    return encode_with_both_tokenizers(
        add_conflicting_columns(documents(spark, TEXTS), "ids_a", "groups"), *files
    )


@pytest.mark.parametrize("pairs_per_broadcast", [1 << 22, 60])
def test_metrics_match_reference_for_any_broadcast_size(
    encodings, plain, monkeypatch, pairs_per_broadcast
):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_BROADCAST", pairs_per_broadcast)
    assert count_links(encodings).count() > 2 * 60
    assert collect_actual_rows(encodings) == compute_reference_rows(
        plain, dict(enumerate(TEXTS))
    )


def test_group_and_link_positions_match_reference(encodings, plain):
    for row in align_tokens(encodings).collect():
        groups, links = plain(TEXTS[row.doc_id])
        assert [tuple(link) for link in row.links] == [
            positions for positions, _ in links
        ]
        assert [
            (
                g.start,
                g.end,
                row.ids_a[g.first_a :][: g.n_a],
                row.ids_b[g.first_b :][: g.n_b],
            )
            for g in row.groups
        ] == groups


def test_unseen_links_have_zero_support(spark, files):
    link_counts_df = count_links(
        encode_with_both_tokenizers(documents(spark, ["the the the"]), *files)
    )
    other_encodings_df = encode_with_both_tokenizers(
        documents(spark, ["the boat", "boat"]), *files
    )
    assert values(compute_link_support(other_encodings_df, link_counts_df)) == [
        (0, 1, 3),
        (1, 0, 0),
    ]


def test_handles_long_texts_duplicate_ids_and_empty_input(spark, files, plain):
    long_text = generate_text(random.Random(3), 250_000)
    rows = [(1, "b"), (1, "a"), (1, "a"), (None, "lost"), (2, long_text)]
    encodings_df = encode_with_both_tokenizers(
        table(spark, "doc_id int, text string", rows), *files
    )
    assert collect_actual_rows(encodings_df) == compute_reference_rows(
        plain, {1: "a", 2: long_text}
    )
    assert (
        collect_actual_rows(encode_with_both_tokenizers(documents(spark, []), *files))
        == {}
    )


def test_text_altered_by_tokenizer_yields_no_tokens(spark, files):
    lowercase_tokenizer = json.dumps(
        json.loads(files[0]) | {"normalizer": {"type": "Lowercase"}}
    ).encode()
    docs_df = documents(spark, ["Some Text", "some text"])
    groups_df = describe_groups(
        encode_with_both_tokenizers(docs_df, lowercase_tokenizer, files[1])
    )
    assert values(groups_df.drop("groups")) == [(0, 0, 0, 0, 0), (1, 2, 2, 2, 2)]
    with pytest.raises(ValueError, match="not a byte-level one"):
        encode_with_both_tokenizers(
            docs_df, read_tokenizer_file("word_bpe_49k.json"), files[1]
        )


def test_query_returns_metrics_and_hash_for_every_sample_document(
    spark, sample_tables, plain
):
    docs = pq.read_table(sample_tables / "documents.parquet").to_pydict()
    expected = compute_reference_rows(plain, dict(zip(docs["doc_id"], docs["text"])))
    assert values(queries.tokenizer_alignment(spark, str(sample_tables))) == [
        (doc_id, *metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*metrics, groups) in sorted(expected.items())
    ]
