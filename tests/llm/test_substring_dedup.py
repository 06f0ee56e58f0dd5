"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from ferryline.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    words_of,
)
from tests.support import values


def find_duplicates_brute_force(texts, window_size):
    seen = set()
    for words in map(words_of, texts):
        duplicate_indices = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        yield words, sorted(duplicate_indices)


def generate_overlapping_texts(rng):
    """Generate texts with copied passages, boilerplate, repeated phrases or a tiny vocabulary."""
    boilerplate = generate_text(rng, 13)
    texts = [generate_text(rng, 80) for _ in range(5)]
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            source_words = rng.choice(texts).split()
            excerpt = " ".join(
                source_words[rng.randrange(len(source_words)) :][: rng.randint(15, 60)]
            )
            repeated_phrase = " ".join(
                [generate_text(rng, rng.randint(1, 3))] * rng.randint(5, 30)
            )
            parts.append(
                rng.choice(
                    [
                        excerpt,
                        excerpt,
                        boilerplate,
                        repeated_phrase,
                        generate_text(rng, 30, "a"),
                        generate_text(rng, 9),
                    ]
                )
            )
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    return rng.sample(texts, len(texts)) + texts[:10] + EDGE_CASE_TEXTS


@pytest.mark.parametrize("length, anchor", [(20, 8), (20, 1), (50, 20), (6, 6), (1, 8)])
def test_removed_words_match_brute_force(spark, length, anchor):
    texts = generate_overlapping_texts(random.Random(length + anchor))
    deduped_rows = (
        remove_duplicate_substrings(documents(spark, texts, 5), length, anchor)
        .orderBy("doc_id")
        .collect()
    )
    for row, (words, duplicate_indices) in zip(
        deduped_rows, find_duplicates_brute_force(texts, length), strict=True
    ):
        assert [i for span in row.repeats for i in range(*span)] == duplicate_indices
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_indices))
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
        assert duplicate_indices or row.text == texts[row.doc_id]


def test_preserves_whitespace_outside_duplicates_and_is_case_sensitive(spark):
    texts = ["a b c d", " x\n\na\tb  c\ny \n", "z  b c d ", "A b c", "a b c d"]
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), min_words=3, anchor_words=2
    )
    assert values(deduped_df, "doc_id", "text") == list(
        enumerate(["a b c d", " x\n\ny \n", "z  ", "A b c", ""])
    )


def test_removes_duplicate_at_end_of_long_text(spark):
    words = [f"w{i}" for i in range(300_000)]
    texts = [
        " ".join(words + words[5:25]),
        " ".join(words[-19:]),
        " ".join(words[-20:]),
    ]
    deduped_df = remove_duplicate_substrings(documents(spark, texts))
    assert values(deduped_df, "doc_id", "n_removed") == [(0, 20), (1, 0), (2, 20)]


def test_long_repetition_keeps_first_occurrence_and_trailing_text(spark):
    deduped_df = remove_duplicate_substrings(
        documents(spark, ["in " + "a b " * 200_000 + "out", "b a " * 30])
    )
    assert values(deduped_df, "doc_id", "text") == [(0, "in a b out"), (1, "")]


def test_handles_edge_case_rows_and_rejects_zero_min_words(spark, as_if_huge):
    rows = [(-1, "a b"), (1, "z"), (1, "a b c"), (1, "a b c"), (None, "b c"), (2, None)]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "n_words", "start", "later"
    )
    assert values(
        remove_duplicate_substrings(docs_df, 2), "doc_id", "text", "n_words", "start"
    ) == [
        (-1, "a b", 2, "clash"),
        (1, "c", 3, "clash"),
        (2, None, 0, "clash"),
    ]
    assert remove_duplicate_substrings(docs_df.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        remove_duplicate_substrings(docs_df, 0)
