"""A trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is a DataFrame with one row of counts per shard. Only the unigram probabilities, one per
word id, and nine discounts are held on the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ferryline.llm.arrays import Columns, count_keys, search_sorted_keys, run_starts
from ferryline.llm.blocks import (
    BLOCK_SCHEMA,
    sum_batches_by_key,
    repartition_by_target,
    entries_by_target,
    pack,
    iter_rows,
    build_shuffle_blocks,
    unpack,
)
from ferryline.llm.tasks import Batches, OutputColumns, map_batches, materialize
from ferryline.llm.trigrams import (
    ID_BITS,
    ID_MASK,
    TokenizerConfig,
    Vocabulary,
    bigram_keys,
    choose_vocabulary,
    count_words,
    count_trigrams,
)

# Discounts for counts of 0, 1, 2 and 3+, used when the data is too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters shared by all shards."""

    unigram_probabilities: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. ``shards`` has ``target``, training ``tokens`` and a count block per order."""

    vocabulary: Broadcast
    smoothing: Broadcast
    shards: DataFrame
    word_counts: DataFrame


class NgramOrder(NamedTuple):
    """A shard's estimates for one n-gram order. Unseen n-grams back off to the next lower order.

    For trigrams, ``endings`` holds the index of each trigram's suffix bigram.
    """

    ngrams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray
    endings: np.ndarray | None = None


class ContextTotal(NamedTuple):
    """The total n-gram count and backoff weight of one context."""

    total: int
    backoff: float


class Unigrams(NamedTuple):
    """Unigram continuation probabilities, interpolated with a uniform distribution."""

    by_count: np.ndarray
    equal_share: float
    total: int

    @classmethod
    def fit(
        cls,
        follows: np.ndarray,
        extra_total: int = 0,
        count_of_counts: Sequence[int] = (0,) * 5,
    ) -> "Unigrams":
        """Fit the distribution to ``follows``, the continuation count of each word id.

        Words without an id are passed as aggregates: ``extra_total`` is the sum of their counts,
        and ``count_of_counts`` is how many have a count of 1, 2, 3, 4 and 5+.
        """
        # START never follows another token, so exclude it from the uniform distribution.
        n_outcomes = len(follows) - 1 + sum(count_of_counts)
        total = int(follows.sum()) + extra_total
        count_of_counts = np.bincount(np.minimum(follows, 5), minlength=6)[
            1:
        ] + np.array(count_of_counts)
        discount_by_count = discounts(count_of_counts[:4].tolist())
        total_discount = (
            count_of_counts @ discount_by_count[[1, 2, 3, 3, 3]] if total else 1
        )
        return cls(discount_by_count, total_discount / n_outcomes, max(total, 1))

    def of(self, follows: np.ndarray) -> np.ndarray:
        """Return the probabilities of words with the given continuation counts."""
        return (
            follows - self.by_count[np.minimum(follows, 3)] + self.equal_share
        ) / self.total


def train_trigram_model(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    max_words: int | None = None,
    tokens_per_shard: int = 1 << 20,
) -> TrigramModel:
    """Train a trigram model on the full ``text`` of every row, treating null as empty.

    Every word that occurs more than once gets an id, unless ``max_words`` caps the vocabulary.
    ``tokens_per_shard`` only bounds task memory and does not affect the probabilities.
    """
    spark = docs.sparkSession
    docs = docs.select("text")
    word_counts = count_words(docs, tokenizer_config)
    vocabulary = choose_vocabulary(
        word_counts, docs.count(), tokenizer_config, max_words, tokens_per_shard
    )
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)

    trigrams, bigrams = count_ngrams(docs, vocabulary_bc)
    unigram_counts = continuation_counts(bigrams, len(vocabulary.counts))
    smoothing = SmoothingParams(
        Unigrams.fit(unigram_counts).of(unigram_counts),
        estimate_discounts(bigrams),
        estimate_discounts(trigrams),
    )
    # Every shard of a split word needs the bigrams that start with it, at most one per word id.
    replicate = partial(_replicate_blocks, shared=vocabulary_bc)
    replicated_bigrams = map_batches(
        bigrams.select("target", "block"), replicate, BLOCK_SCHEMA
    )
    shards = build_shard_table(vocabulary_bc, trigrams, bigrams=replicated_bigrams)
    return TrigramModel(
        vocabulary_bc, spark.sparkContext.broadcast(smoothing), shards, word_counts
    )


def count_ngrams(docs: DataFrame, shared: Broadcast) -> tuple[DataFrame, DataFrame]:
    """Return trigram counts and bigram continuation counts, each as one block per shard."""
    trigrams = _merge_count_blocks(
        count_trigrams(docs, shared), shared.value.key_columns(3)
    )
    return trigrams, _merge_count_blocks(
        _bigram_continuation_counts(trigrams, shared), shared.value.key_columns(2)
    )


def build_shard_table(
    shared: Broadcast, trigrams: DataFrame, **extra_tables: DataFrame
) -> DataFrame:
    """Build one row per shard, left-joining its trigram block and its block from each extra table."""
    shards = (
        trigrams.sparkSession.range(shared.value.shards)
        .selectExpr("int(id) AS target")
        .join(
            trigrams.selectExpr("target", "tokens", "block AS trigrams"),
            "target",
            "left",
        )
    )
    for name, blocks in extra_tables.items():
        shards = shards.join(
            blocks.select("target", col("block").alias(name)), "target", "left"
        )
    return shards


def discounts(count_of_counts: list[int]) -> np.ndarray:
    """Return discounts for counts of 0, 1, 2 and 3+, given how many n-grams have counts 1 to 4."""
    if all(count_of_counts):
        counts = np.arange(1, 4)
        frequencies = np.array(count_of_counts)
        scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
        estimates = counts - (counts + 1) * scale * frequencies[1:] / frequencies[:-1]
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.array(FALLBACK_DISCOUNTS)


def estimate_shard(
    trigrams: bytes | None, bigrams: bytes | None, smoothing: SmoothingParams
) -> list[NgramOrder]:
    """Estimate a shard's bigram and trigram probabilities from its count blocks."""
    empty_counts = np.zeros((2, 0), np.int64)
    counts = (unpack(block) if block else empty_counts for block in (trigrams, bigrams))
    return estimate_orders(*counts, smoothing, ID_BITS)


def estimate_orders(
    trigrams: Columns,
    bigrams: Columns,
    smoothing: SmoothingParams,
    bits: int,
    context_total: ContextTotal | None = None,
) -> list[NgramOrder]:
    """Like ``estimate_shard``, but from sorted keys (``bits`` bits per word) and their counts.

    If ``bigrams`` is a subset of one context's bigrams, ``context_total`` covers the full context.
    """
    keys, counts = bigrams
    lower_order_probs = smoothing.unigram_probabilities[keys & (1 << bits) - 1]
    bigram_order = _interpolate(
        keys, counts, smoothing.bigram_discounts, lower_order_probs, bits, context_total
    )
    keys, counts = trigrams
    suffix_indices = search_sorted_keys(bigram_order.ngrams, bigram_keys(keys, bits))
    lower_order_probs = bigram_order.probabilities[suffix_indices]
    trigram_order = _interpolate(
        keys, counts, smoothing.trigram_discounts, lower_order_probs, bits
    )
    return [bigram_order, trigram_order._replace(endings=suffix_indices)]


def probabilities(
    trigrams: np.ndarray, orders: list[NgramOrder], smoothing: SmoothingParams
) -> np.ndarray:
    """Return the probability of each trigram's last word given its first two."""
    result = smoothing.unigram_probabilities[trigrams & ID_MASK]
    for order, keys in zip(orders, (bigram_keys(trigrams), trigrams)):
        found, indices = _find_keys(order.contexts, keys >> ID_BITS)
        result[found] *= order.backoffs[indices]
        found, indices = _find_keys(order.ngrams, keys)
        result[found] = order.probabilities[indices]
    return result


def _find_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, keys)
    found = np.append(sorted_keys, -1)[indices] == keys
    return found, indices[found]


def _interpolate(
    keys: np.ndarray,
    counts: np.ndarray,
    discount_by_count: np.ndarray,
    lower_order_probs: np.ndarray,
    bits: int,
    context_total: ContextTotal | None = None,
) -> NgramOrder:
    is_context_start = run_starts(keys >> bits)
    context_starts = np.flatnonzero(is_context_start)
    context_indices = np.cumsum(is_context_start) - 1
    ngram_discounts = discount_by_count[np.minimum(counts, 3)]
    totals = np.add.reduceat(counts, context_starts)
    backoffs = np.add.reduceat(ngram_discounts, context_starts) / totals
    if context_total:
        totals[:], backoffs[:] = context_total
    interpolated = (counts - ngram_discounts) / totals[context_indices] + backoffs[
        context_indices
    ] * lower_order_probs
    return NgramOrder(keys, interpolated, keys[context_starts] >> bits, backoffs)


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5].tolist()


def _merge_count_blocks(blocks: DataFrame, key_columns: int) -> DataFrame:
    """Merge count blocks into one per target, with its total and count-of-counts for 1 to 4."""

    def merge(batches: Batches) -> Iterator[OutputColumns]:
        for target, partial_counts in entries_by_target(batches):
            ((*keys, counts),) = sum_batches_by_key(
                partial_counts, key_columns=key_columns
            )
            yield [target], [pack(*keys, counts)], [counts.sum()], [
                _count_of_counts(counts)
            ]

    schema = f"{BLOCK_SCHEMA}, tokens long, count_of_counts array<long>"
    return materialize(map_batches(repartition_by_target(blocks), merge, schema))


def estimate_discounts(merged: DataFrame) -> np.ndarray:
    """Estimate the discounts for one of the DataFrames returned by ``count_ngrams``."""
    return discounts(
        list(merged.agg(*(F.sum(col("count_of_counts")[n]) for n in range(4))).first())
    )


def count_suffix_bigrams(trigrams: bytes) -> Columns:
    """Return a trigram block's suffix bigrams and the number of distinct trigrams ending in each."""
    keys, *extra_keys, _ = unpack(trigrams)
    return count_keys(bigram_keys(keys), *extra_keys[1:])


def _bigram_continuation_counts(trigrams: DataFrame, shared: Broadcast) -> DataFrame:
    """Count the distinct words preceding each bigram, returning blocks keyed by shard."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for (block,) in iter_rows(batches):
            yield count_suffix_bigrams(block)

    def get_shard(*bigrams: np.ndarray) -> np.ndarray:
        return shared.value.bigram_shard_of(*bigrams)

    n_shards = shared.value.shards
    n_key_columns = shared.value.key_columns(2)
    return build_shuffle_blocks(
        trigrams.select("block"),
        count_partition,
        get_shard,
        n_shards,
        key_columns=n_key_columns,
    )


def _replicate_blocks(batches: Batches, shared: Broadcast) -> Iterator[OutputColumns]:
    vocabulary: Vocabulary = shared.value
    is_split = vocabulary.parts > 1
    replica_counts = dict(
        zip(vocabulary.homes[is_split].tolist(), vocabulary.parts[is_split].tolist())
    )
    for first_shard, block in iter_rows(batches):
        for shard in range(
            first_shard, first_shard + replica_counts.get(first_shard, 1)
        ):
            yield [shard], [block]


def continuation_counts(bigrams: DataFrame, ids: int) -> np.ndarray:
    """Count the distinct words preceding each word id."""

    def count_partition(batches: Batches) -> Iterator[OutputColumns]:
        local_counts = np.zeros(ids, np.int64)
        for (block,) in iter_rows(batches):
            np.add.at(local_counts, unpack(block)[0] & ID_MASK, 1)
        yield np.flatnonzero(local_counts), local_counts[local_counts > 0]

    partial_counts = map_batches(
        bigrams.select("block"), count_partition, "id int, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts
