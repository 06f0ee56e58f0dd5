"""Tests for Elias-Fano sequences, the n-gram trie built on them, and language model scoring."""

import bisect
import math
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferryline.llm import blocks
from ferryline.llm.arrays import count_keys, run_starts, sorted_runs
from ferryline.llm.elias_fano import EliasFano, PackedIntegers
from ferryline.llm.kneser_ney import estimate_shard, probabilities, train_trigram_model
from ferryline.llm.lm_scoring import TOKENIZATION, build_trie_model, score_texts
from ferryline.llm.ngram_trie import COST_UNIT, NgramTrie, open_trie, quantise
from ferryline.llm.open_vocabulary import (
    BUCKETS,
    build_shard_ids,
    train_open_vocabulary_model,
)
from ferryline.llm.trigrams import bigram_keys, trigram_keys
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
    words_of,
)
from tests.llm.plain_kneser_ney import ReferenceKneserNey
from tests.support import values

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**62), max_size=200
)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 150), "ka To mi ru") for _ in range(60)]
    return [*texts, *texts[:3], generate_text(rng, 200), *EDGE_CASE_TEXTS]


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_packed_integers_round_trip(numbers):
    packed = PackedIntegers(PackedIntegers.encode(np.array(numbers, np.int64)))
    assert packed[np.arange(len(numbers))].tolist() == numbers


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_successor_match_sorted_list(numbers, extra_targets):
    numbers, targets = sorted(numbers), [*numbers, *extra_targets]
    sequence = EliasFano(EliasFano.encode(np.array(numbers, np.int64)))
    assert sequence[np.arange(len(numbers))].tolist() == numbers
    indices, is_match = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [
        bisect.bisect_left(numbers, target) for target in targets
    ]
    assert is_match.tolist() == [target in numbers for target in targets]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(-1, 1), st.integers(0, 1)), max_size=60
    )
)
def test_sorted_runs_match_stable_sort_on_composite_keys(entries):
    columns = np.array(entries, np.int64).reshape(-1, 3).T
    order, starts = sorted_runs(*columns, stable=True)
    assert order.tolist() == sorted(range(len(entries)), key=entries.__getitem__)
    assert starts.tolist() == run_starts(*columns[:, order]).tolist()


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_element():
    numbers = np.cumsum(np.random.default_rng(1).integers(0, 2 * 256, 100_000))
    assert 64 * len(EliasFano.encode(numbers)) / len(numbers) < 8 + 2.01


def test_trie_probabilities_are_within_quantisation_error(spark, training):
    model = train_trigram_model(
        documents(spark, training), TOKENIZATION, 40, tokens_per_shard=300
    )
    vocabulary = model.vocabulary.value
    smoothing = model.smoothing.value
    all_trigrams = trigram_keys(
        *np.indices([len(vocabulary.counts)] * 3).reshape(3, -1)
    )
    for shard in model.shards.collect():
        orders = estimate_shard(shard.trigrams, shard.bigrams, smoothing)
        keys = all_trigrams[vocabulary.shard_of(all_trigrams) == shard.target]
        costs = NgramTrie(NgramTrie.encode(*orders)).costs(
            keys, quantise(smoothing.unigram_probabilities)
        )
        exact_costs = -np.log10(probabilities(keys, orders, smoothing)) / COST_UNIT
        assert np.abs(costs - exact_costs).max() <= 1.5
        assert (
            np.abs(costs - exact_costs)[np.isin(keys, orders[1].ngrams)].max(initial=0)
            <= 0.5
        )


@pytest.mark.parametrize("broadcast, tokens_per_shard", [(1000, 1 << 20), (30, 200)])
def test_scores_match_reference_model(
    spark, training, monkeypatch, broadcast, tokens_per_shard
):
    monkeypatch.setattr(blocks, "FAN_OUT", 4)
    rng = random.Random(2)
    texts = [*training[-15:], *(generate_text(rng, 30).upper() for _ in range(8))]
    model = build_trie_model(
        documents(spark, training), None, broadcast, tokens_per_shard
    )
    scored_rows = (
        score_texts(documents(spark, texts), model).orderBy("doc_id").collect()
    )

    reference = ReferenceKneserNey(
        [words_of(text, fold_case=True) for text in training]
    )
    counts = reference.word_counts
    total = reference.word_counts.total() + len(training)
    for text, row in zip(texts, scored_rows, strict=True):
        words = words_of(text, fold_case=True)
        token_counts = [*(counts[word] for word in words), len(training)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == total
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 2)))
            for count in token_counts
        )
        assert row.base_score == pytest.approx(base_score)
        score = sum(
            math.log10(reference.probability(trigram))
            for trigram in reference.trigrams(words)
        )
        assert row.score == pytest.approx(
            score, abs=COST_UNIT * (1 + 2 * math.sqrt(len(token_counts)))
        )


def test_large_vocabulary_preserves_word_contexts(spark):
    pairs = [f"a{i} b{i}" for i in range(140_000)]
    train_df = documents(spark, [" ".join(pairs[start::50]) for start in range(50)] * 2)
    mismatched_text = " ".join(f"a{i} b{i + 1}" for i in range(0, 5000, 50))
    eval_df = documents(
        spark, [" ".join(pairs[:5000:50]), mismatched_text, "a1 never seen b1", None]
    )
    default_scores, broadcast_scores = (
        values(
            score_texts(eval_df, build_trie_model(train_df, **options)),
            "doc_id",
            "n_known",
            "score",
        )
        for options in ({}, {"broadcast_words": 300_000})
    )
    assert default_scores == broadcast_scores
    assert default_scores[1][2] < 5 * default_scores[0][2]


def test_sharding_preserves_scores_with_bounded_size_overhead(spark):
    rng = random.Random(4)
    texts = [
        " ".join(f"the w{rng.randrange(1500)} {rng.choice('abc')}" for _ in range(100))
        for _ in range(36)
    ]
    train_df = documents(spark, texts[:30])
    eval_df = documents(spark, [*texts[24:], "the the x", None])
    baseline_model = build_trie_model(train_df)
    # Only "the" is broadcast. It is spread across shards; the buckets of "a", "b" and "c" are split.
    sharded_model = build_trie_model(train_df, broadcast_words=1, tokens_per_shard=25)
    assert len(sharded_model.vocabulary.value.spread_words) > 100
    assert sharded_model.n_ngrams < 1.25 * baseline_model.n_ngrams
    columns = "doc_id", "n_tokens", "n_known", "score"
    expected, actual = (
        values(score_texts(eval_df, model), *columns)
        for model in (baseline_model, sharded_model)
    )
    assert expected == actual


def test_largest_shared_shard_keys_do_not_overflow_with_oversized_shard_setting(spark):
    vocabulary = train_open_vocabulary_model(
        documents(spark, ["a b"]), TOKENIZATION, 9, 1 << 40
    ).vocabulary.value
    tails = BUCKETS * np.arange(2 * vocabulary.tokens_per_shard)
    keys = np.full(len(tails), trigram_keys(*[vocabulary.first_bucket] * 3))
    bigrams = count_keys(bigram_keys(keys), tails, tails)
    ids = build_shard_ids(vocabulary, (keys, tails, tails, tails), bigrams)
    local_keys = ids.trigrams(keys, tails, tails, tails)
    assert local_keys[0] >= 0 and (np.diff(local_keys) > 0).all()


def test_trie_files_are_compact_and_memory_mapped(spark, training, tmp_path):
    model_dir = tmp_path / "odd [name] 100%"
    model = build_trie_model(documents(spark, training), str(model_dir))
    (trie_path,) = model_dir.glob("*/*")
    assert model.size_bytes == trie_path.stat().st_size < 3 * model.n_ngrams
    trie = open_trie(model.folder, 0)
    if (proc_maps := Path("/proc/self/maps")).exists():
        assert trie and str(trie_path) in proc_maps.read_text()
    with pytest.raises(FileExistsError):
        build_trie_model(documents(spark, training), str(model_dir))


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(3)
    phrases = [generate_text(rng, 6) for _ in range(30)]
    *train_texts, held_out = (
        " ".join(rng.choices(phrases, k=count)) for count in [10] * 50 + [40_000]
    )
    shuffled = " ".join(rng.sample(held_out.split(), 240_000))
    model = build_trie_model(documents(spark, train_texts))
    original_row, shuffled_row = sorted(
        score_texts(documents(spark, [held_out, shuffled]), model).collect()
    )
    assert original_row.n_tokens == 240_001
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < original_row.base_score < 3 * original_row.score


def test_scores_edge_case_rows_with_empty_model(spark):
    rows = [(1, None), (2, "b"), (2, "a b"), (2, "a b"), (None, "c")]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "score", "word", "count"
    )
    model = build_trie_model(docs_df.limit(0))
    token_score = -int(quantise(np.array(0.5))) * COST_UNIT
    assert values(score_texts(docs_df, model)) == [
        (1, 1, 0, 0, 0, token_score),
        (2, 3, 0, 0, 0, 3 * token_score),
    ]
    assert score_texts(docs_df.limit(0), model).isEmpty()
