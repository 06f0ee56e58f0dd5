"""An open-vocabulary Kneser-Ney model that keeps every training word distinct, with no size limit.

Only the ids of frequent words are broadcast. All other words are *rare* and identified by hash: the
low bits select a bucket, whose id is used in the n-gram key and determines the shard, and the
remaining bits are stored alongside the key as the *tail*. Each shard then assigns local ids to its
rare words.

A bucket that is too large for one shard is partitioned by word, so no rare word spans shards. A
frequent word that is too large for one shard is *split*: its trigrams are partitioned by first word
and its bigrams by last word. Each of its shards replicates only the suffix bigrams of its own
trigrams, so there is at most one replica per trigram, regardless of the number of shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from ferryline.llm.arrays import (
    Columns,
    distinct,
    coalesce_batches,
    joined,
    argsort_keys,
    search_sorted_keys,
    run_starts,
)
from ferryline.llm.blocks import (
    BLOCK_SCHEMA,
    ENTRIES_AT_ONCE,
    repartition_by_target,
    entries_by_target,
    pack,
    iter_rows,
    build_shuffle_blocks,
    unpack,
)
from ferryline.llm.kneser_ney import (
    ContextTotal,
    SmoothingParams,
    TrigramModel,
    Unigrams,
    count_suffix_bigrams,
    continuation_counts,
    count_ngrams,
    build_shard_table,
    estimate_discounts,
)
from ferryline.llm.tasks import Batches, OutputColumns, map_batches, materialize
from ferryline.llm.trigrams import (
    END,
    FIRST_WORD,
    ID_BITS,
    ID_MASK,
    RARE,
    START,
    TokenizerConfig,
    Vocabulary,
    choose_vocabulary,
    count_words,
    build_trigrams,
    trigram_keys,
)
from ferryline.llm.words import TokenizedTexts

BUCKETS = 1 << 16


def mask_first_word(trigrams: np.ndarray, bits: int = ID_BITS) -> np.ndarray:
    """Set the first word to ``END``. Such trigrams never occur, so they back off at no cost."""
    return trigram_keys(END, trigrams >> 2 * bits, trigrams & (1 << bits) - 1, bits)


@dataclass(frozen=True)
class OpenVocabulary(Vocabulary):
    """A vocabulary of word ids followed by bucket ids. ``RARE`` is reserved for unseen words."""

    @property
    def first_bucket(self) -> int:
        """The id of the first hash bucket."""
        return FIRST_WORD + len(self.words)

    @cached_property
    def spread_words(self) -> np.ndarray:
        """The word id for each shard of a split word. These shards are numbered first."""
        word_ids = np.flatnonzero(self.parts[: self.first_bucket] > 1)
        return np.repeat(word_ids, self.parts[word_ids])

    def shard_of(self, trigrams: np.ndarray, *tails: np.ndarray) -> np.ndarray:
        """Return each trigram's shard. A trigram starting with ``END`` represents its bigram."""
        middle = trigrams >> 2 * ID_BITS
        shards = self.homes[middle]
        split_idx = np.flatnonzero(self.parts[middle] > 1)
        keys = trigrams[split_idx]
        middle = middle[split_idx]
        first_hash, middle_hash, last_hash = (
            tail[split_idx] // BUCKETS for tail in tails
        )
        first = keys >> ID_BITS & ID_MASK
        neighbour_hash = np.where(
            first == END, last_hash + (keys & ID_MASK), first_hash + first
        )
        partition_key = np.where(
            middle < self.first_bucket, neighbour_hash, middle_hash
        )
        shards[split_idx] += partition_key % self.parts[middle]
        return shards

    def bigram_shard_of(self, bigrams: np.ndarray, *tails: np.ndarray) -> np.ndarray:
        """Return the shard in which each bigram is counted and later looked up."""
        keys = trigram_keys(END, bigrams >> ID_BITS, bigrams & ID_MASK)
        return self.shard_of(keys, np.zeros_like(keys), *tails)

    def questions(self, *occurrences: np.ndarray) -> Columns:
        """Return the lookup keys: every trigram, plus its bigram if the middle word is split."""
        middle = occurrences[0] >> 2 * ID_BITS
        split_idx = np.flatnonzero(
            (self.parts[middle] > 1) & (middle < self.first_bucket)
        )
        keys, first_tails, *others = (column[split_idx] for column in occurrences)
        return joined(
            [occurrences, (mask_first_word(keys), np.zeros_like(first_tails), *others)]
        )

    def key_columns(self, order: int) -> int:
        """Return the number of columns that identify an n-gram: its key and one tail per word."""
        return 1 + order

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's id, or its bucket id if the word is rare."""
        ids = super().ids_of(hashes)
        return np.where(ids == RARE, self.first_bucket + (hashes & BUCKETS - 1), ids)

    def rare_hashes(self, ids: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Reconstruct the full hashes of the rare words, skipping all other words."""
        rare_idx = np.flatnonzero(ids >= self.first_bucket)
        return tails[rare_idx] | ids[rare_idx] - self.first_bucket

    def trigrams(self, texts: pa.Array) -> Columns:
        """Return trigram keys, first, middle and last word tails, and trigram counts per text."""
        words = TokenizedTexts(texts)
        hashes = self.reading.hashes(words)
        ids = self.ids_of(hashes)
        tails = np.where(ids >= self.first_bucket, hashes & -BUCKETS, 0)
        keys = trigram_keys(*build_trigrams(ids, words.offsets, START, END))
        return keys, *build_trigrams(tails, words.offsets, 0, 0), words.counts + 1


@dataclass(frozen=True)
class OpenVocabularyModel(TrigramModel):
    """A trigram model over an ``OpenVocabulary``.

    ``word_counts`` holds only the rare words, with their continuation counts in ``follows``. Each
    row of ``shards`` also has a block of those counts for the rare words that end its bigrams.
    ``unigrams`` converts them to probabilities. ``spread_totals`` holds the bigram totals of each
    split word.
    """

    unigrams: Unigrams
    spread_totals: dict[int, ContextTotal]


@dataclass(frozen=True)
class ShardIds:
    """Shard-local word ids, with rare words numbered in hash order after the frequent ones.

    ``rare`` holds the hashes for first, middle and last words. Middle ids are relative to the start
    of ``middles``, so a shard of one very frequent word leaves the key bits for its neighbours.
    """

    vocabulary: OpenVocabulary
    rare: Columns
    middles: range = range(0)

    @property
    def bits(self) -> int:
        """The bit width of the first or last word in a key."""
        first, _, last = self.rare
        bits = (self.vocabulary.first_bucket + max(len(first), len(last))).bit_length()
        if len(self.middles).bit_length() + 2 * bits > 63:
            raise ValueError(
                "a shard has too many different words; lower tokens_per_shard"
            )
        return bits

    def of(self, position: int, keys: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Map the low bits of the keys to local ids of first (0), middle (1) or last (2) words.

        A rare word that does not occur at that position in this shard maps to ``RARE``.
        """
        ids = keys & ID_MASK
        known_hashes = self.rare[position]
        first_bucket = self.vocabulary.first_bucket
        rare_idx = np.flatnonzero(ids >= first_bucket)
        hashes = self.vocabulary.rare_hashes(ids[rare_idx], tails[rare_idx])
        ranks = search_sorted_keys(known_hashes, hashes)
        found = ranks < len(known_hashes)
        found[found] = known_hashes[ranks[found]] == hashes[found]
        ids[rare_idx] = np.where(found, first_bucket + ranks, RARE)
        return ids

    def bigrams(
        self, keys: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Convert global bigram keys and tails to shard-local keys."""
        return self._middles(keys >> ID_BITS, middle) << self.bits | self.of(
            2, keys, last
        )

    def trigrams(
        self, keys: np.ndarray, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Convert global trigram keys and tails to shard-local keys."""
        first = self.of(0, keys >> ID_BITS, first)
        last = self.of(2, keys, last)
        return trigram_keys(
            first, self._middles(keys >> 2 * ID_BITS, middle), last, self.bits
        )

    def _middles(self, keys: np.ndarray, tails: np.ndarray) -> np.ndarray:
        ids = self.of(1, keys, tails) - self.middles.start
        missing_id = len(self.middles)
        return np.where(ids < 0, missing_id, np.minimum(ids, missing_id))


def build_shard_ids(
    vocabulary: OpenVocabulary, trigrams: Columns, bigrams: Columns
) -> ShardIds:
    """Build a shard's local id mapping from its trigram and bigram counts."""
    middles = bigrams[0] >> ID_BITS, bigrams[1]
    words_by_position = (
        (trigrams[0] >> ID_BITS & ID_MASK, trigrams[1]),
        middles,
        (bigrams[0] & ID_MASK, bigrams[2]),
    )
    rare = tuple(
        distinct(vocabulary.rare_hashes(*words)) for words in words_by_position
    )
    ids = ShardIds(vocabulary, rare).of(1, *middles)
    return ShardIds(
        vocabulary, rare, range(ids.min(), ids.max() + 1) if len(ids) else range(0)
    )


def train_open_vocabulary_model(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    broadcast_words: int,
    tokens_per_shard: int,
) -> OpenVocabularyModel:
    """Train a model on all trigrams in every row's full ``text``, treating null as empty.

    The probabilities depend on neither ``broadcast_words`` nor ``tokens_per_shard``.
    """
    spark = docs.sparkSession
    docs = docs.select("text")
    word_counts = count_words(docs, tokenizer_config)
    max_words = min(broadcast_words, ID_MASK - FIRST_WORD - BUCKETS)
    frequent = choose_vocabulary(
        word_counts,
        docs.count(),
        tokenizer_config,
        max_words,
        tokens_per_shard,
        min_count=1,
    )
    vocabulary = _build_open_vocabulary(frequent, word_counts)
    shared = spark.sparkContext.broadcast(vocabulary)
    trigrams, bigrams = count_ngrams(docs, shared)

    totals = (
        _count_rare_continuations(bigrams, shared)
        .groupBy("word")
        .agg(F.sum("follows").alias("follows"))
    )
    rare_counts = materialize(word_counts.join(totals, "word"))
    continuations = continuation_counts(bigrams, len(vocabulary.counts))[
        : vocabulary.first_bucket
    ]
    rare_stats = rare_counts.selectExpr(
        "coalesce(sum(follows), 0)",
        *(f"count_if(least(follows, 5) = {n})" for n in range(1, 6)),
    ).first()
    unigrams = Unigrams.fit(continuations, rare_stats[0], rare_stats[1:])
    smoothing = SmoothingParams(
        unigrams.of(continuations),
        estimate_discounts(bigrams),
        estimate_discounts(trigrams),
    )

    bigram_blocks = bigrams.select("target", "block")
    split_totals = {}
    if len(vocabulary.spread_words):
        is_split = col("target") < len(vocabulary.spread_words)
        split_totals = _aggregate_split_context_totals(
            bigram_blocks.filter(is_split), smoothing.bigram_discounts
        )
        bigram_blocks = bigram_blocks.filter(~is_split).union(
            _exchange_bigram_counts(trigrams.filter(is_split), shared)
        )
    shard_words = (
        _count_rare_continuations(bigram_blocks, shared)
        .select("target", "word")
        .join(rare_counts, "word")
    )
    continuation_blocks = _pack_continuation_blocks(
        shard_words.select("target", "word", "follows"), vocabulary.shards
    )
    shards = build_shard_table(
        shared, trigrams, bigrams=bigram_blocks, follows=continuation_blocks
    )
    return OpenVocabularyModel(
        shared,
        spark.sparkContext.broadcast(smoothing),
        shards,
        rare_counts,
        unigrams,
        split_totals,
    )


def _aggregate_split_context_totals(
    bigrams: DataFrame, discounts: np.ndarray
) -> dict[int, ContextTotal]:
    """Aggregate each split word's shards. Collects at most one row per broadcast word."""

    def summarise_blocks(batches: Batches) -> Iterator[OutputColumns]:
        for _, block in iter_rows(batches):
            keys, *_, counts = unpack(block)
            counts_of_counts = np.bincount(np.minimum(counts, 3), minlength=4)[1:]
            yield keys[:1] >> ID_BITS, [counts.sum()], *counts_of_counts[:, None]

    by_shard = map_batches(
        bigrams,
        summarise_blocks,
        "id long, total long, once long, twice long, more long",
    )
    by_word = by_shard.groupBy("id").sum("total", "once", "twice", "more").collect()
    return {
        word: ContextTotal(total, discounts[1:] @ counts_of_counts / total)
        for word, total, *counts_of_counts in by_word
    }


def _exchange_bigram_counts(trigrams: DataFrame, shared: Broadcast) -> DataFrame:
    """Return one block per shard of a split word, with the global counts of the bigrams it needs.

    Each shard sends its partial count to the shard that owns the bigram and receives the total.
    """

    def emit_partial_counts(batches: Batches) -> Iterator[Columns]:
        for shard, block in iter_rows(batches):
            *bigrams, counts = count_suffix_bigrams(block)
            yield *bigrams, np.full(len(counts), shard), counts

    def get_owner_shard(*bigrams: np.ndarray) -> np.ndarray:
        return shared.value.bigram_shard_of(*bigrams)

    def sum_partial_counts(batches: Batches) -> Iterator[Columns]:
        for owner, parts in entries_by_target(batches):
            *bigrams, senders, counts = _sort_bigram_entries(joined(parts))
            is_run_start = run_starts(*bigrams)
            owned_idx = np.flatnonzero(is_run_start)
            replica_idx = np.flatnonzero(senders != owner)
            sums = np.add.reduceat(counts, owned_idx)[np.cumsum(is_run_start) - 1]
            output_idx = np.append(owned_idx, replica_idx)
            targets = np.append(np.full(len(owned_idx), owner), senders[replica_idx])
            yield _sort_bigram_entries(
                (*(column[output_idx] for column in bigrams), targets, sums[output_idx])
            )

    def pack_blocks(batches: Batches) -> Iterator[OutputColumns]:
        for shard, parts in entries_by_target(batches):
            *bigrams, _, counts = _sort_bigram_entries(joined(parts))
            yield [shard], [pack(*bigrams, counts)]

    n_shards = len(shared.value.spread_words)
    blocks = trigrams.select("target", "block")
    partials = repartition_by_target(
        build_shuffle_blocks(
            blocks,
            emit_partial_counts,
            get_owner_shard,
            n_shards,
            summed=False,
            key_columns=3,
        )
    )
    totals = build_shuffle_blocks(
        partials,
        sum_partial_counts,
        lambda *keys: keys[-1],
        n_shards,
        summed=False,
        key_columns=4,
    )
    return materialize(
        map_batches(repartition_by_target(totals), pack_blocks, BLOCK_SCHEMA)
    )


def _sort_bigram_entries(entries: Columns) -> Columns:
    """Sort entries by their first three columns: the bigram key and its two tails."""
    order = argsort_keys(*entries[:3])
    return tuple(column[order] for column in entries)


def _build_open_vocabulary(
    frequent: Vocabulary, word_counts: DataFrame
) -> OpenVocabulary:
    bucket_totals = word_counts.groupBy(pmod("word", BUCKETS)).sum("count").toArrow()
    bucket_tokens = np.zeros(BUCKETS, np.int64)
    bucket_tokens[bucket_totals[0].to_numpy()] = bucket_totals[1].to_numpy()
    np.subtract.at(
        bucket_tokens, frequent.words % BUCKETS, frequent.counts[FIRST_WORD:]
    )
    counts = np.append(frequent.counts, bucket_tokens)
    counts[RARE] = 0
    # A shard with several ids has fewer than twice this many tokens, so its word ids fit in a key.
    tokens_per_shard = min(
        frequent.tokens_per_shard, (ID_MASK - len(frequent.counts)) // 2
    )
    return OpenVocabulary(
        frequent.reading, frequent.words, counts, frequent.rare_words, tokens_per_shard
    )


def _count_rare_continuations(bigrams: DataFrame, shared: Broadcast) -> DataFrame:
    """Count the distinct predecessors (``follows``) of each rare ``word`` per ``target`` shard."""

    def count_predecessors(batches: Batches) -> Iterator[OutputColumns]:
        for target, block in iter_rows(batches):
            keys, _, tails, _ = unpack(block)
            hashes = shared.value.rare_hashes(keys & ID_MASK, tails)
            words, counts = np.unique(hashes, return_counts=True)
            yield np.full(len(words), target), words, counts

    schema = "target long, word long, follows long"
    return map_batches(bigrams.select("target", "block"), count_predecessors, schema)


def _pack_continuation_blocks(continuations: DataFrame, n_shards: int) -> DataFrame:
    """Pack the continuation counts into one block per ``target``, sorted by word hash."""

    def read_entries(batches: Batches) -> Iterator[Columns]:
        entries = (
            tuple(column.to_numpy() for column in batch.columns) for batch in batches
        )
        return coalesce_batches(entries, ENTRIES_AT_ONCE)

    def pack_blocks(batches: Batches) -> Iterator[OutputColumns]:
        for target, parts in entries_by_target(batches):
            _, words, counts = joined(parts)
            yield [target], [pack(counts[np.argsort(words)])]

    blocks = build_shuffle_blocks(
        continuations, read_entries, lambda targets: targets, n_shards, summed=False
    )
    return materialize(
        map_batches(repartition_by_target(blocks), pack_blocks, BLOCK_SCHEMA)
    )
