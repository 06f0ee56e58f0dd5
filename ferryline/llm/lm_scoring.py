"""Text scoring with a trigram language model stored as Elias-Fano tries.

The model keeps every training trigram, so it grows with the corpus and is never collected to one
node. Each shard is built by one task and written to shared storage. For scoring, trigrams are
shuffled to tasks that memory-map and search the corresponding shard file.

Every training word has its own n-grams. Unigram costs of rare words come from a join with the
rare-word table rather than a broadcast, and the tries add the adjustment for context. When the
preceding word is split across shards, one trie supplies the bigram cost and another the trigram
adjustment. Costs are integers, so their sum exactly matches the result from a single trie.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    zeroifnull,
)

from ferryline.llm.arrays import (
    Columns,
    coalesce_batches,
    joined,
    list_array,
    lengths_to_offsets,
    row_sums,
    sum_by_key,
)
from ferryline.llm.blocks import ENTRIES_AT_ONCE, entries_by_target, iter_rows, unpack
from ferryline.llm.elias_fano import PackedIntegers
from ferryline.llm.kneser_ney import ContextTotal, Unigrams, estimate_orders
from ferryline.llm.ngram_trie import (
    COST_UNIT,
    NgramTrie,
    open_trie,
    quantise,
    write_trie,
)
from ferryline.llm.open_vocabulary import (
    OpenVocabulary,
    ShardIds,
    build_shard_ids,
    train_open_vocabulary_model,
    mask_first_word,
)
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    deduplicate_texts_by_id,
    map_batches,
    materialize,
)
from ferryline.llm.trigrams import (
    END,
    ID_BITS,
    RARE,
    START,
    TokenizerConfig,
    score_lookups,
    compute_document_costs,
    score_in_passes,
    build_lookups,
)
from ferryline.llm.words import TokenizedTexts
from ferryline.session import make_work_path
from ferryline.sources import files

TOKENIZATION = TokenizerConfig(fold_case=True)
# Additive smoothing for raw word counts, applied to every word and to one unknown word.
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class TrieModel:
    """A folder of tries storing ``n_ngrams`` in ``size_bytes``, plus the lookup data for scoring."""

    folder: str
    n_ngrams: int
    size_bytes: int
    vocabulary: Broadcast
    unigram_costs: Broadcast
    rare_words: DataFrame


def build_trie_model(
    docs: DataFrame,
    folder: str | None = None,
    broadcast_words: int = 1 << 18,
    tokens_per_shard: int = 1 << 20,
) -> TrieModel:
    """Train on the full ``text`` of every row, including duplicates, lowercasing ASCII letters.

    Tries are written to ``folder``, which must be empty and accessible to all executors. It
    defaults to a new folder in shared storage. With empty input, the end token and the unknown word
    are equally likely. ``broadcast_words`` and ``tokens_per_shard`` bound task memory and do not
    affect scores.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder or make_work_path(spark, "tries"))
    if files.glob(spark, f"{files.literal(folder)}/*"):
        raise FileExistsError(f"{folder} is not empty")
    count_model = train_open_vocabulary_model(
        docs, TOKENIZATION, broadcast_words, tokens_per_shard
    )
    build_tries = partial(
        _build_shard_tries,
        vocabulary=count_model.vocabulary,
        smoothing=count_model.smoothing,
        unigrams=count_model.unigrams,
        spread_totals=count_model.spread_totals,
        folder=folder,
    )
    shards = count_model.shards.select("target", "trigrams", "bigrams", "follows")
    shard_stats = materialize(
        map_batches(shards, build_tries, "n_ngrams long, size_bytes long")
    )
    n_ngrams, size_bytes = shard_stats.groupBy().sum().first()
    unigram_costs = quantise(count_model.smoothing.value.unigram_probabilities).astype(
        np.uint16
    )
    unigram_costs_bc = spark.sparkContext.broadcast(unigram_costs)
    compute_costs = partial(_compute_unigram_costs, unigrams=count_model.unigrams)
    rare_words = map_batches(
        count_model.word_counts, compute_costs, "word long, count long, cost long"
    )
    return TrieModel(
        folder,
        n_ngrams,
        size_bytes,
        count_model.vocabulary,
        unigram_costs_bc,
        rare_words,
    )


def score_texts(docs: DataFrame, model: TrieModel) -> DataFrame:
    """Return one row per ``doc_id``, with the log10 probability of its full text as ``score``.

    ``n_tokens`` counts the words plus an end token, so it is 1 for a null or blank text.
    ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the training corpus
    size. ``base_score`` is a baseline log10 probability from word counts alone.

    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the text that sorts first.
    Other columns are ignored. Empty input gives an empty result.
    """
    texts = deduplicate_texts_by_id(docs)
    vocabulary = model.vocabulary.value
    score_requests = partial(
        _score_shard_requests,
        folder=model.folder,
        vocabulary=model.vocabulary,
        unigram_costs=model.unigram_costs,
    )

    def compute_context_costs(pass_texts: DataFrame) -> DataFrame:
        # Any task can open any shard, so Spark is free to split a skewed shard's lookups.
        lookups = build_lookups(pass_texts, model.vocabulary).hint(
            "rebalance", "target"
        )
        return compute_document_costs(
            lookups.sortWithinPartitions("target"), score_requests
        ).drop("n_tokens")

    context_costs = score_in_passes(texts, compute_context_costs)

    train_tokens = int(vocabulary.counts[END:].sum())
    vocabulary_size = (
        len(vocabulary.words) + vocabulary.rare_words + bool(vocabulary.counts[END])
    )
    log_total_count = math.log10(train_tokens + PSEUDO_COUNT * (vocabulary_size + 1))
    return context_costs.join(_aggregate_word_stats(texts, model), "doc_id").select(
        "doc_id",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total_count).alias("base_score"),
        (expr("-cost - rare_cost") * COST_UNIT).alias("score"),
    )


def _aggregate_word_stats(texts: DataFrame, model: TrieModel) -> DataFrame:
    """Aggregate token counts, log training counts and rare-word unigram costs per document.

    Frequent words are looked up in the broadcast vocabulary, so only rare words are shuffled.
    """
    schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, rare array<long>"
    )
    word_stats = materialize(
        map_batches(texts, partial(_look_up_words, shared=model.vocabulary), schema)
    )
    unknown_cost = lit(int(model.unigram_costs.value[RARE]))
    rare_stats = (
        word_stats.select("doc_id", explode("rare").alias("word"))
        .join(model.rare_words, "word", "left")
        .groupBy("doc_id")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(zeroifnull("count") + PSEUDO_COUNT)).alias("rare_log_counts"),
            F.sum(coalesce("cost", unknown_cost)).alias("rare_cost"),
        )
    )
    frequent_stats = word_stats.select("doc_id", "n_tokens", "n_known", "log_counts")
    return (
        frequent_stats.join(rare_stats, "doc_id", "left")
        .fillna(0)
        .withColumn("n_known", expr("n_known + rare_known"))
        .withColumn("log_counts", expr("log_counts + rare_log_counts"))
    )


def _look_up_words(batches: Batches, shared: Broadcast) -> Iterator[OutputColumns]:
    vocabulary: OpenVocabulary = shared.value
    log_counts = np.log10(vocabulary.counts + PSEUDO_COUNT)
    log_counts[vocabulary.first_bucket :] = 0
    for batch in batches:
        words = TokenizedTexts(batch["text"])
        hashes = vocabulary.reading.hashes(words)
        ids = vocabulary.ids_of(hashes)
        is_rare = ids >= vocabulary.first_bucket
        rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
        yield (
            batch["doc_id"],
            words.counts + 1,
            words.counts - np.diff(rare_offsets) + bool(vocabulary.counts[END]),
            row_sums(log_counts[ids], words.offsets) + log_counts[END],
            list_array(hashes[is_rare], rare_offsets),
        )


def _compute_unigram_costs(
    batches: Batches, unigrams: Unigrams
) -> Iterator[OutputColumns]:
    for batch in batches:
        yield batch["word"], batch["count"], quantise(
            unigrams.of(batch["follows"].to_numpy())
        )


def _build_shard_tries(
    batches: Batches,
    vocabulary: Broadcast,
    smoothing: Broadcast,
    unigrams: Unigrams,
    spread_totals: dict[int, ContextTotal],
    folder: str,
) -> Iterator[OutputColumns]:
    split_words = vocabulary.value.spread_words
    for shard, *blocks in iter_rows(batches):
        trigrams, bigrams, (continuation_counts,) = (
            unpack(block) if block else np.zeros((n_columns, 0), np.int64)
            for block, n_columns in zip(blocks, (5, 4, 1))
        )
        context_total = (
            spread_totals.get(split_words[shard]) if shard < len(split_words) else None
        )
        if context_total:
            # Add a sentinel bigram that no text contains, so even an empty shard stores the backoff.
            sentinel = np.array(
                [[split_words[shard] << ID_BITS | START], [0], [0], [0]]
            )
            bigrams = joined([sentinel, bigrams])
        ids = build_shard_ids(vocabulary.value, trigrams, bigrams)
        rare_probs = unigrams.of(continuation_counts)
        trigrams = sum_by_key(ids.trigrams(*trigrams[:-1]), trigrams[-1])
        bigrams = sum_by_key(ids.bigrams(*bigrams[:-1]), bigrams[-1])
        unigram_probs = np.append(smoothing.value.unigram_probabilities, rare_probs)
        shard_smoothing = replace(smoothing.value, unigram_probabilities=unigram_probs)
        orders = estimate_orders(
            trigrams, bigrams, shard_smoothing, ids.bits, context_total
        )
        middle_bounds = np.array([ids.middles.start, ids.middles.stop], np.int64)
        extra_sections = (
            *ids.rare,
            middle_bounds,
            PackedIntegers.encode(quantise(rare_probs)),
        )
        content = NgramTrie.encode(*orders, ids.bits, extra_sections)
        write_trie(folder, shard, content)
        yield [sum(len(order.ngrams) for order in orders)], [len(content)]


def _score_shard_requests(
    batches: Batches, folder: str, vocabulary: Broadcast, unigram_costs: Broadcast
) -> Iterator[Columns]:
    for shard, lookups in entries_by_target(batches):
        trie = open_trie(folder, shard)
        *rare_words, middle_bounds, packed_costs = trie.appendix
        ids = ShardIds(vocabulary.value, tuple(rare_words), range(*middle_bounds))
        rare_costs = PackedIntegers(packed_costs.view("<u8"))[
            np.arange(len(rare_words[2]))
        ]
        shard_unigram_costs = np.append(unigram_costs.value, rare_costs)
        encoded_lookups = (
            (ids.trigrams(*keys), doc_ids, counts)
            for *keys, doc_ids, counts in coalesce_batches(
                lookups, ENTRIES_AT_ONCE // 16
            )
        )
        cost_fn = (
            _partial_costs
            if shard < len(vocabulary.value.spread_words)
            else _trigram_costs
        )
        yield from score_lookups(
            encoded_lookups,
            partial(cost_fn, trie=trie, ids=ids, alone=shard_unigram_costs),
        )


def _partial_costs(
    trigrams: np.ndarray, trie: NgramTrie, ids: ShardIds, alone: np.ndarray
) -> np.ndarray:
    """Return costs for a split word's shard: a bigram's cost, or a trigram's minus its bigram's."""
    bigrams = mask_first_word(trigrams, ids.bits)
    unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
    bigram_costs = _trigram_costs(unique_bigrams, trie, ids, alone)[inverse] * (
        trigrams != bigrams
    )
    return _trigram_costs(trigrams, trie, ids, alone) - bigram_costs


def _trigram_costs(
    trigrams: np.ndarray, trie: NgramTrie, ids: ShardIds, alone: np.ndarray
) -> np.ndarray:
    """Return each trigram's cost, minus the unigram cost (``alone``) of a rare last word.

    The rare-word join adds that unigram cost back.
    """
    last_ids = trigrams & (1 << ids.bits) - 1
    is_rare = (last_ids == RARE) | (last_ids >= ids.vocabulary.first_bucket)
    return trie.costs(trigrams, alone) - alone[last_ids] * is_rare
