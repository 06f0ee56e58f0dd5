"""Word trigram extraction, with sharded counting and lookup.

The most frequent words get their own ids, and all others map to ``RARE``. This bounds the broadcast
vocabulary and lets a trigram be packed into one 64-bit key, ordered as middle, first, last word.
Trigrams are sharded by middle word, which co-locates each with its backoff bigram. To limit skew, a
word that is too frequent for one shard is split across several by its preceding word.

``open_vocabulary`` extends this to distinguish all words.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ferryline.llm.arrays import (
    Columns,
    count_keys,
    coalesce_batches,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sorted_runs,
)
from ferryline.llm.blocks import (
    ENTRIES_AT_ONCE,
    EntryProducer,
    sum_batches_by_key,
    repartition_by_target,
    entries_by_target,
    build_shuffle_blocks,
)
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    map_batches,
    materialize,
    get_shuffle_partitions,
)
from ferryline.llm.words import TokenizedTexts
from ferryline.operators.filters import union_all

START, END, RARE, FIRST_WORD = range(4)
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
# Sentinel hash for words in a repetition loop.
REPEATED_WORD_HASH = 0
# This many consecutive document ids are aggregated together, which keeps shuffle blocks small.
DOCUMENTS_PER_GROUP = 256
# Lookups are larger than their source texts, so score in several passes to limit disk usage.
SCORING_PASSES = 3


class VocabularyOverflowError(ValueError):
    """Raised when the texts contain more distinct repeated words than there are ids."""


def trigram_keys(
    first: np.ndarray, middle: np.ndarray, last: np.ndarray, bits: int = ID_BITS
) -> np.ndarray:
    """Pack trigrams into keys that sort by context. The context key is ``key >> bits``."""
    return middle << 2 * bits | first << bits | last


def bigram_keys(trigrams: np.ndarray, bits: int = ID_BITS) -> np.ndarray:
    """Return the (middle, last) bigram key of each trigram."""
    return (trigrams >> 2 * bits) << bits | trigrams & (1 << bits) - 1


def build_trigrams(
    values: np.ndarray, offsets: np.ndarray, bos_id: int, eos_id: int
) -> Columns:
    """Return trigram columns, left-padding each row with ``bos_id`` and appending ``eos_id``."""
    last = np.insert(values, offsets[1:], eos_id)
    row_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    middle = np.roll(last, 1)
    middle[row_starts] = bos_id
    first = np.roll(middle, 1)
    first[row_starts] = bos_id
    return first, middle, last


@dataclass(frozen=True)
class TokenizerConfig:
    """Word tokenisation options.

    ``fold_case`` lowercases ASCII letters. An n-gram model does not penalise text that loops over
    a few common words, so a word is treated as unseen if the bigram ending in it also occurs up to
    ``loop_words`` positions earlier.
    """

    fold_case: bool = False
    loop_words: int = 0

    def hashes(self, words: TokenizedTexts) -> np.ndarray:
        """Return one hash per word."""
        hashes = words.hashes(self.fold_case)
        positions = concat_ranges(0, words.counts)
        in_loop = np.zeros(len(hashes), bool)
        for period in range(1, self.loop_words + 1):
            is_repeat = (hashes == np.roll(hashes, period)) & (positions >= period)
            in_loop |= is_repeat & np.roll(is_repeat, 1)
        hashes[in_loop] = REPEATED_WORD_HASH
        return hashes.view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes for the ids starting at ``FIRST_WORD``, and the training count of each id."""

    reading: TokenizerConfig
    words: np.ndarray
    counts: np.ndarray
    rare_words: int
    tokens_per_shard: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def parts(self) -> np.ndarray:
        """Number of shards each middle-word id is split across."""
        return np.clip(-(-self.counts // self.tokens_per_shard), 1, len(self.counts))

    @cached_property
    def homes(self) -> np.ndarray:
        """First shard of each id. Split words get dedicated shards; the rest share shards."""
        is_split = self.parts > 1
        dedicated_offsets = lengths_to_offsets(self.parts * is_split)
        shared_offsets = (
            lengths_to_offsets(self.counts * ~is_split)[:-1] // self.tokens_per_shard
        )
        return np.where(
            is_split, dedicated_offsets[:-1], dedicated_offsets[-1] + shared_offsets
        )

    @property
    def shards(self) -> int:
        """Total number of shards."""
        return int((self.homes + self.parts).max())

    def key_columns(self, order: int) -> int:
        """Return the number of key columns that identify an n-gram of the given order."""
        return 1

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard of each trigram."""
        middle = trigrams >> 2 * ID_BITS
        return self.homes[middle] + (trigrams >> ID_BITS & ID_MASK) % self.parts[middle]

    def bigram_shard_of(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the shard in which each bigram is counted."""
        return self.homes[bigrams >> ID_BITS]

    def questions(self, *occurrences: np.ndarray) -> Columns:
        """Return the shard lookups for trigram occurrences. The last column holds document ids."""
        return occurrences

    def ids_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to ids, using ``RARE`` for out-of-vocabulary words."""
        indices = self._index.get_indexer(hashes)
        return np.where(indices < 0, RARE, indices + FIRST_WORD)

    def trigrams(self, texts: pa.Array) -> Columns:
        """Return a trigram key per word and end-of-text token, and the trigram count per text."""
        words = TokenizedTexts(texts)
        ids = self.ids_of(self.reading.hashes(words))
        return (
            trigram_keys(*build_trigrams(ids, words.offsets, START, END)),
            words.counts + 1,
        )


def count_words(docs: DataFrame, reading: TokenizerConfig) -> DataFrame:
    """Return the ``count`` of every ``word`` hash in the texts."""

    def count_partition(batches: Batches) -> Iterator[OutputColumns]:
        hashes = ((reading.hashes(TokenizedTexts(batch["text"])),) for batch in batches)
        for (chunk,) in coalesce_batches(hashes, 4 * ENTRIES_AT_ONCE):
            yield np.unique(chunk, return_counts=True)

    partial_counts = map_batches(
        docs.select("text"), count_partition, "word long, count long"
    )
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def choose_vocabulary(
    word_counts: DataFrame,
    texts: int,
    reading: TokenizerConfig,
    max_words: int | None,
    tokens_per_shard: int,
    min_count: int = 2,
) -> Vocabulary:
    """Select up to ``max_words`` of the most frequent words seen at least ``min_count`` times.

    Words with tied counts are included or excluded together. If ``max_words`` is None, all
    qualifying words are included, and running out of ids raises ``VocabularyOverflowError``.
    """
    limit = ID_MASK - FIRST_WORD if max_words is None else max_words
    if not 0 < limit <= ID_MASK - FIRST_WORD:
        raise ValueError(f"a vocabulary has from 1 to {ID_MASK - FIRST_WORD} words")
    histogram = word_counts.groupBy("count").agg(count("*").alias("words"))
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram_pdf = histogram.toPandas().sort_values("count", ascending=False)
    excluded_counts = histogram_pdf["count"][histogram_pdf["words"].cumsum() > limit]
    if max_words is None and (excluded_counts >= min_count).any():
        raise VocabularyOverflowError(
            f"the texts repeat more than {limit} words; train on fewer documents"
        )
    count_cutoff = excluded_counts.to_numpy().max(initial=min_count - 1)
    is_frequent = expr(f"count > {count_cutoff} AND word != {REPEATED_WORD_HASH}")
    frequent = word_counts.where(is_frequent).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    rare_df = word_counts.where(~is_frequent).selectExpr(
        f"if(word = {REPEATED_WORD_HASH}, count, 1)", "count"
    )
    rare_words, rare_tokens = (total or 0 for total in rare_df.groupBy().sum().first())
    counts = np.concatenate([[texts, texts, rare_tokens], frequent["count"].to_numpy()])
    return Vocabulary(
        reading, frequent["word"].to_numpy(), counts, rare_words, tokens_per_shard
    )


def count_trigrams(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """Count trigrams into shuffle blocks, sharded by the broadcast vocabulary ``shared``."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        trigrams = (shared.value.trigrams(batch["text"])[:-1] for batch in batches)
        for chunk in coalesce_batches(trigrams, ENTRIES_AT_ONCE):
            yield count_keys(*chunk)

    num_shards = shared.value.shards
    key_width = shared.value.key_columns(3)
    return build_shuffle_blocks(
        texts,
        count_partition,
        lambda *keys: shared.value.shard_of(*keys),
        num_shards,
        key_columns=key_width,
    )


def build_lookups(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """Build per-shard shuffle blocks of (trigram, document id, count) lookups."""

    def extract_occurrences(batch: pa.RecordBatch) -> Columns:
        *keys, lengths = shared.value.trigrams(batch["text"])
        return shared.value.questions(
            *keys, np.repeat(batch["doc_id"].to_numpy(), lengths)
        )

    def generate_lookups(batches: Batches) -> Iterator[Columns]:
        for *keys, doc_ids in coalesce_batches(
            map(extract_occurrences, batches), ENTRIES_AT_ONCE
        ):
            order, is_key_start = sorted_runs(*keys, stable=True)
            group_starts = np.flatnonzero(is_key_start | run_starts(doc_ids[order]))
            first_idx, counts = order[group_starts], np.diff(
                group_starts, append=len(order)
            )
            yield *(column[first_idx] for column in keys), doc_ids[first_idx], counts

    def get_shard(*keys: np.ndarray) -> np.ndarray:
        return shared.value.shard_of(*keys)

    num_shards = shared.value.shards
    key_width = shared.value.key_columns(3)
    return build_shuffle_blocks(
        texts,
        generate_lookups,
        get_shard,
        num_shards,
        summed=False,
        key_columns=key_width,
    )


def score_lookups(
    lookups: Iterable[Columns], cost_fn: Callable[[np.ndarray], np.ndarray]
) -> Iterator[Columns]:
    """Yield document ids with their partial costs and token counts for one shard's lookups.

    ``cost_fn`` receives sorted, distinct trigrams. It returns integer costs, so totals do not
    depend on summation order.
    """
    for keys, doc_ids, counts in coalesce_batches(lookups, ENTRIES_AT_ONCE):
        unique_keys, key_idx = np.unique(keys, return_inverse=True)
        doc_idx, unique_doc_ids = pd.factorize(doc_ids, sort=True)
        costs, token_counts = np.zeros((2, len(unique_doc_ids)), np.int64)
        np.add.at(costs, doc_idx, cost_fn(unique_keys)[key_idx] * counts)
        np.add.at(token_counts, doc_idx, counts)
        yield unique_doc_ids, costs, token_counts


def compute_document_costs(lookups: DataFrame, score_fn: EntryProducer) -> DataFrame:
    """Apply ``score_fn`` to each partition and sum ``cost`` and ``n_tokens`` per ``doc_id``."""
    num_partitions = get_shuffle_partitions(lookups.sparkSession)

    def get_partition(doc_ids: np.ndarray) -> np.ndarray:
        return (
            splitmix64((doc_ids // DOCUMENTS_PER_GROUP).view(np.uint64))
            % num_partitions
        )

    def sum_by_document(batches: Batches) -> Iterator[OutputColumns]:
        for _, entries in entries_by_target(batches):
            yield from sum_batches_by_key(entries)

    partial_costs = repartition_by_target(
        build_shuffle_blocks(lookups, score_fn, get_partition, num_partitions)
    )
    return map_batches(
        partial_costs, sum_by_document, "doc_id long, cost long, n_tokens long"
    )


def score_in_passes(
    texts: DataFrame, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score all texts in sequential passes over disjoint subsets.

    Each pass is materialized and its shuffle files are freed before the next one starts.
    """
    pass_id = expr(
        f"pmod(xxhash64(doc_id DIV {DOCUMENTS_PER_GROUP}), {SCORING_PASSES})"
    )
    return union_all(
        materialize(score_fn(texts.where(pass_id == i))) for i in range(SCORING_PASSES)
    )
