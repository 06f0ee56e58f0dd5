"""Tests for the Kneser-Ney model, perplexity scoring and quality filter. All text is synthetic."""

import math
import random

import numpy as np
import pytest

from ferryline.llm import kneser_ney, quality
from ferryline.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_shard,
    probabilities,
    train_trigram_model,
)
from ferryline.llm.quality import classify_quality, compute_perplexities
from ferryline.llm.trigrams import (
    END,
    START,
    TokenizerConfig,
    VocabularyOverflowError,
    trigram_keys,
)
from tests.llm import plain_kneser_ney
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    words_of,
)
from tests.llm.plain_kneser_ney import ReferenceKneserNey
from tests.support import index_rows_by_key, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 120), "ka to mi ru") for _ in range(80)]
    return [*texts, *texts[:4], generate_text(rng, 300), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("max_words, tokens_per_shard", [(1000, 1 << 20), (40, 150)])
def test_perplexities_match_reference_model(
    spark, training, monkeypatch, max_words, tokens_per_shard
):
    monkeypatch.setattr(quality, "LOOKUPS_PER_LANE", 30)
    model = train_trigram_model(
        documents(spark, training), TokenizerConfig(), max_words, tokens_per_shard
    )
    reference = ReferenceKneserNey([words_of(text) for text in training], max_words)
    assert model.smoothing.value.trigram_discounts == pytest.approx(
        reference.discounts[2]
    )
    assert reference.discounts[2] != list(FALLBACK_DISCOUNTS)
    assert (model.vocabulary.value.parts.max() > 1) == (tokens_per_shard == 150)

    rng = random.Random(2)
    texts = [*training[-20:], *(generate_text(rng, 40) for _ in range(10))]
    actual = index_rows_by_key(
        compute_perplexities(documents(spark, texts), model),
        "doc_id",
        "n_tokens",
        "perplexity",
    )
    n_rare_words = len(reference.word_counts) - len(reference.frequent)
    for text, (n_tokens, perplexity) in zip(texts, actual.values(), strict=True):
        costs = [
            -math.log(
                reference.probability(trigram)
                / (n_rare_words + 1 if trigram[2] is plain_kneser_ney.RARE else 1)
            )
            for trigram in reference.trigrams(words_of(text))
        ]
        assert n_tokens == len(costs)
        assert perplexity == pytest.approx(math.exp(sum(costs) / len(costs)), rel=1e-5)


def test_filter_with_default_settings_matches_reference_in_every_batch(spark):
    def tokenize_and_mask_repeats(text):
        """Split text into words, replacing each word in a repetition with a unique sentinel."""
        words = words_of(text)
        return [
            (
                object()
                if any(
                    words[i - 1 : i + 1] == words[i - lag - 1 : i - lag + 1]
                    for lag in lags
                )
                else word
            )
            for i, word in enumerate(words)
            for lags in [range(1, min(i, 9))]
        ]

    rng = random.Random(5)
    texts = {
        300 * n: generate_text(rng, 90) + " ka to" * (n % 7) + " X" * (n > 75)
        for n in range(80)
    }
    texts[7] = generate_text(rng, 90).upper()
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(*row, "aa") for row in texts.items()])
    trusted_df = docs_df.filter("doc_id % 300 = 0 AND doc_id < 20000")
    train_ids = values(
        trusted_df.filter(f"pmod(xxhash64(doc_id), {1 << 32}) < {3 << 30}"), "doc_id"
    )
    reference = ReferenceKneserNey(
        [tokenize_and_mask_repeats(texts[doc_id]) for doc_id in train_ids], 10_000
    )
    class_sizes = {
        plain_kneser_ney.RARE: len(reference.word_counts) - len(reference.frequent) + 1
    }
    log_perplexities = {
        doc_id: -np.mean(
            [
                math.log10(
                    reference.probability(trigram) / class_sizes.get(trigram[2], 1)
                )
                for trigram in reference.trigrams(tokenize_and_mask_repeats(text))
            ]
        )
        for doc_id, text in texts.items()
    }
    calibration_scores = [
        round(log_perplexities[doc_id], 3)
        for doc_id in values(trusted_df, "doc_id")
        if doc_id not in train_ids
    ]
    threshold = 2 * 10 ** np.quantile(calibration_scores, 0.99)
    assert index_rows_by_key(
        classify_quality(docs_df, trusted_df), "doc_id", "perplexity", "limit", "keep"
    ) == {
        doc_id: (
            pytest.approx(10**log_ppl, rel=1e-5),
            pytest.approx(threshold, rel=1e-3),
            10**log_ppl <= threshold,
        )
        for doc_id, log_ppl in log_perplexities.items()
    }


def test_training_sample_is_halved_on_vocabulary_overflow(spark, monkeypatch):
    def fake_choose_vocabulary(word_counts, n_texts, *args):
        sample_sizes.append(n_texts)
        if n_texts > 50:
            raise VocabularyOverflowError
        return original_choose_vocabulary(word_counts, n_texts, *args)

    sample_sizes = []
    original_choose_vocabulary = kneser_ney.choose_vocabulary
    monkeypatch.setattr(kneser_ney, "choose_vocabulary", fake_choose_vocabulary)
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "all the same", "aa") for doc_id in range(200)],
    )
    assert values(classify_quality(docs_df, docs_df), "keep") == [True] * 200
    assert sample_sizes[0] > 100 and 0 < sample_sizes[-1] <= 50


def test_conditional_probabilities_sum_to_one(spark, training):
    model = train_trigram_model(
        documents(spark, training), TokenizerConfig(), 60, tokens_per_shard=200
    )
    vocabulary = model.vocabulary.value
    smoothing = model.smoothing.value
    shards = index_rows_by_key(model.shards, "target", "trigrams", "bigrams")
    for first, middle in [
        (START, START),
        (START, 3),
        (3, 3),
        (4, 2),
        (50, 51),
        (END, END),
    ]:
        keys = trigram_keys(first, middle, np.arange(END, len(vocabulary.counts)))
        orders = estimate_shard(*shards[vocabulary.shard_of(keys)[0]], smoothing)
        assert probabilities(keys, orders, smoothing).sum() == pytest.approx(1)


def test_rejects_only_junk_in_low_and_high_perplexity_languages(spark):
    rng = random.Random(3)
    syllables_by_lang = {"easy": "ba bo", None: "ka to mi ru se na"}
    clean_rows = [
        (generate_text(rng, 80, syllables), lang)
        for _ in range(90)
        for lang, syllables in syllables_by_lang.items()
    ]
    junk_rows = [
        (
            " ".join(f"{word.upper()}!!" for word in generate_text(rng, 60).split()),
            None,
        ),
        (" | ".join(generate_text(rng, 60).split()), None),
        ("ka " * 30 + "to mi " * 20, None),
        ("ka to " * 300_000, None),
        (generate_text(rng, 80), "easy"),
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(clean_rows + junk_rows)],
    )
    classified_df = classify_quality(docs_df, spark.range(140).toDF("doc_id"))
    assert values(classified_df.filter("NOT keep"), "doc_id") == list(range(180, 185))
    (_, hard_lang_threshold), (_, easy_lang_threshold) = values(
        classified_df.select("lang", "limit").distinct()
    )
    assert hard_lang_threshold > 4 * easy_lang_threshold


def test_junk_does_not_set_threshold_for_languages_with_little_or_no_trusted_text(
    spark,
):
    rng = random.Random(4)
    languages = ["common"] * 120 + ["thin"] * 40 + ["unlabelled"] * 40
    clean_rows = [(generate_text(rng, 80), lang) for lang in languages]
    junk_rows = [
        (generate_text(rng, 80).upper(), lang) for lang in ["thin", "unlabelled"] * 10
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(clean_rows + junk_rows)],
    )
    classified_df = classify_quality(docs_df, spark.range(124).toDF("doc_id"))
    assert values(classified_df.filter("NOT keep"), "doc_id") == list(range(200, 220))


def test_distinguishes_all_repeated_training_words_from_unknown_words(spark):
    known_text, unknown_text = (
        " ".join(f"{prefix}{i}" for i in range(70_000)) for prefix in "ab"
    )
    rows = [
        (doc_id, text, "aa")
        for doc_id, text in enumerate([known_text] * 8 + [unknown_text])
    ]
    classified_df = classify_quality(
        table(spark, DOCUMENTS_SCHEMA, rows), spark.range(8).toDF("doc_id")
    )
    perplexities = index_rows_by_key(classified_df, "doc_id", "perplexity")
    assert perplexities[0] < 10 < 10_000 < perplexities[8]


def test_respects_max_training_documents(spark, monkeypatch):
    sample_sizes = []

    def train_spy(train_df, *args):
        sample_sizes.append(train_df.count())
        return train_trigram_model(train_df, *args)

    monkeypatch.setattr(quality, "train_trigram_model", train_spy)
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "all the same", "aa") for doc_id in range(200)],
    )
    classified_df = classify_quality(docs_df, docs_df, max_training_documents=20)
    assert values(classified_df, "keep") == [True] * 200
    assert 0 < sample_sizes[0] <= 20


def test_handles_edge_case_rows_without_trusted_text(spark):
    rows = [
        (1, None, "aa"),
        (2, " ", "bb"),
        (3, "b", None),
        (3, "a b", "aa"),
        (None, "c", "aa"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows * 2),
        "keep",
        "limit",
        "calibrates",
        "target",
    )
    unmatched_ids_df = table(spark, "doc_id long", [(None,), (9,), (9,)])
    assert values(
        classify_quality(docs_df, unmatched_ids_df),
        "doc_id",
        "lang",
        "n_tokens",
        "keep",
    ) == [
        (1, "aa", 1, False),
        (2, "bb", 1, False),
        (3, "aa", 3, True),
    ]
    assert classify_quality(docs_df.limit(0), unmatched_ids_df).isEmpty()
