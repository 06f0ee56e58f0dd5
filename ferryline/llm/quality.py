"""Quality filtering by perplexity under a Kneser-Ney model of trusted text, thresholded by language.

Every document's trigrams are joined to the model's counts shard by shard. The corpus can be far
larger than the trusted text, so the join is salted: each shard is replicated according to its
expected load, with ``lane`` as the salt.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log10,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ferryline.llm.arrays import Columns
from ferryline.llm.blocks import iter_rows, unpack
from ferryline.llm.kneser_ney import (
    NgramOrder,
    SmoothingParams,
    TrigramModel,
    estimate_shard,
    probabilities,
    train_trigram_model,
)
from ferryline.llm.tasks import (
    Batches,
    deduplicate_texts_by_id,
    materialize,
    deduplicate_by_id,
    get_shuffle_partitions,
)
from ferryline.llm.trigrams import (
    ID_MASK,
    RARE,
    SCORING_PASSES,
    TokenizerConfig,
    VocabularyOverflowError,
    score_lookups,
    compute_document_costs,
    score_in_passes,
    build_lookups,
)

TOKENIZATION = TokenizerConfig(fold_case=False, loop_words=8)
LOOKUPS_PER_LANE = 1 << 24

# Costs are negative log10 probabilities in these units.
_COST_UNIT = 1e-6


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    tolerance: float = 2.0,
    max_training_documents: int = 50_000,
    min_calibration_documents: int = 5,
) -> DataFrame:
    """Return ``lang``, ``n_tokens``, ``perplexity``, its ``limit`` and ``keep`` per ``doc_id``.

    ``trusted`` holds the ``doc_id`` of known-good documents. Three quarters of them, capped at
    ``max_training_documents``, are sampled by hash for training. The rest form the calibration set:
    a language's threshold is ``tolerance`` times the ``quantile`` of their perplexities. If a
    language has fewer than ``min_calibration_documents``, its threshold is raised to at least their
    median, scaled by the calibration spread pooled across all languages. If it has none, the median
    of its untrusted documents is used instead, which assumes that fewer than half of them are low
    quality. A null ``lang`` is treated as a separate language.

    The vocabulary contains every word that occurs more than once in the training sample; singletons
    represent unknown words. This also bounds the sample size: if the vocabulary overflows the id
    space (about two million), the sample is halved until it fits, and the excluded documents are
    used for calibration.

    A document is kept if it has at least one word and does not exceed the threshold, so identical
    texts are treated alike. Rows with a null ``doc_id`` are dropped, duplicate ids are resolved by
    keeping the text that sorts first, and other columns are ignored. Empty input gives empty output.
    """
    docs = deduplicate_by_id(
        docs.select("doc_id", "text", "lang"), "doc_id", ["text", "lang"]
    )
    trusted = materialize(
        docs.select("doc_id").join(trusted.select("doc_id"), "doc_id", "left_semi")
    )
    training_ids, model = _train_on_sample(docs, trusted, max_training_documents)

    calibration_flags = trusted.join(
        training_ids.withColumn("trains", lit(True)), "doc_id", "left"
    )
    calibration_flags = calibration_flags.selectExpr(
        "doc_id", "trains IS NULL AS calibrates"
    )
    scored = materialize(
        compute_perplexities(docs, model)
        .join(docs.select("doc_id", "lang"), "doc_id")
        .join(calibration_flags, "doc_id", "left")
    )
    thresholds = _calibrate_thresholds(
        scored, quantile, tolerance, min_calibration_documents
    )
    return scored.join(
        materialize(thresholds), expr("lang <=> language"), "left"
    ).selectExpr(
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        "limit",
        "n_tokens > 1 AND perplexity <= limit AS keep",
    )


def _train_on_sample(
    docs: DataFrame, trusted: DataFrame, most: int
) -> tuple[DataFrame, TrigramModel]:
    """Sample up to ``most`` trusted documents and return their ids and a model trained on them."""
    id_hash = xxhash64("doc_id")
    fraction = min(0.75, most / max(trusted.count(), 1))
    while True:
        candidates = trusted.filter(pmod(id_hash, 1 << 32) < int(fraction * (1 << 32)))
        sample = broadcast(
            materialize(candidates.orderBy(id_hash, "doc_id").limit(most))
        )
        try:
            return sample, train_trigram_model(
                docs.join(sample, "doc_id", "left_semi"), TOKENIZATION
            )
        except VocabularyOverflowError:
            fraction /= 2


def compute_perplexities(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return ``n_tokens`` (words plus the end token) and ``perplexity`` for each ``doc_id``.

    The rare words of the training text and one unknown word share the probability of ``RARE``.
    """
    texts = deduplicate_texts_by_id(docs)
    shards = materialize(model.shards)
    spark = docs.sparkSession
    n_shards = model.vocabulary.value.shards
    scale_factor = (
        texts.count() / max(int(model.vocabulary.value.counts[0]), 1) / SCORING_PASSES
    )
    replicas_for_load = expr(
        f"int(coalesce(tokens, 0) * {scale_factor / LOOKUPS_PER_LANE:e}) + 1"
    )
    n_replicas = greatest(
        replicas_for_load, lit(spark.sparkContext.defaultParallelism // n_shards)
    )
    salted_counts = shards.withColumn("lane", explode(sequence(lit(0), n_replicas - 1)))
    # Safe to broadcast: one row per shard, and the model's training data is bounded.
    replicas_by_shard = broadcast(
        materialize(shards.select("target", n_replicas.alias("lanes")))
    )
    rare_share = 1 / (model.vocabulary.value.rare_words + 1)
    score_requests = partial(
        _score_shard_requests, shared=model.smoothing, rare_share=rare_share
    )

    def score_pass(pass_texts: DataFrame) -> DataFrame:
        # Sort so that each replica's counts arrive once, followed by a stream of its lookups.
        joined = (
            build_lookups(pass_texts, model.vocabulary)
            .join(replicas_by_shard, "target")
            .withColumn("lane", spark_partition_id() % col("lanes"))
            .unionByName(salted_counts, allowMissingColumns=True)
            .select("target", "lane", "block", "trigrams", "bigrams")
            .repartitionById(
                get_shuffle_partitions(spark), col("lane") * n_shards + col("target")
            )
            .sortWithinPartitions("target", "lane", isnotnull("block"))
        )
        return compute_document_costs(joined, score_requests)

    return score_in_passes(texts, score_pass).select(
        "doc_id",
        "n_tokens",
        F.pow(10.0, expr("cost / n_tokens") * _COST_UNIT).alias("perplexity"),
    )


def _calibrate_thresholds(
    scored: DataFrame, quantile: float, tolerance: float, min_samples: int
) -> DataFrame:
    """Compute the ``limit`` per ``language``. ``calibrates`` is null for untrusted documents."""
    # Rounding limits the exact percentile to a few thousand distinct values at any row count.
    log_scores = scored.filter("n_tokens > 1").withColumn(
        "level", F.round(log10("perplexity"), 3)
    )
    language_stats = materialize(
        log_scores.groupBy(col("lang").alias("language")).agg(
            expr("count_if(calibrates) AS samples"),
            expr(f"percentile(level, {quantile}) FILTER (WHERE calibrates) AS high"),
            coalesce(
                expr("percentile(level, 0.5) FILTER (WHERE calibrates)"),
                expr("percentile(level, 0.5) FILTER (WHERE calibrates IS NULL)"),
                F.max("level"),
            ).alias("centre"),
        )
    )
    (spread,) = (
        log_scores.filter("calibrates")
        .join(language_stats.filter("samples > 1"), expr("lang <=> language"))
        .selectExpr(f"coalesce(percentile(round(level - centre, 4), {quantile}), 0)")
        .first()
    )
    language_threshold = tolerance * F.pow(10.0, coalesce("high", "centre"))
    pooled_threshold = when(
        col("samples") < min_samples, F.pow(10.0, col("centre") + spread)
    )
    return language_stats.select(
        "language", greatest(language_threshold, pooled_threshold).alias("limit")
    )


def _score_shard_requests(
    batches: Batches, shared: Broadcast, rare_share: float
) -> Iterator[Columns]:
    for _, rows in groupby(iter_rows(batches), itemgetter(0, 1)):
        *_, trigrams, bigrams = next(rows)
        orders = estimate_shard(trigrams, bigrams, shared.value)
        cost_fn = partial(
            _trigram_costs, orders=orders, smoothing=shared.value, rare_share=rare_share
        )
        yield from score_lookups((unpack(block) for _, _, block, *_ in rows), cost_fn)


def _trigram_costs(
    trigrams: np.ndarray,
    orders: list[NgramOrder],
    smoothing: SmoothingParams,
    rare_share: float,
) -> np.ndarray:
    probs = probabilities(trigrams, orders, smoothing)
    probs[trigrams & ID_MASK == RARE] *= rare_share
    return np.rint(-np.log10(probs) / _COST_UNIT).astype(np.int64)
