"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates the n-grams of labelled texts map-side, so only counts are shuffled.
The model is a single matrix of log probabilities, which is broadcast.
Prediction requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ferryline.llm.arrays import Columns, lengths_to_offsets, row_sums
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    map_batches,
    with_computed_columns,
)

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: each language's log prior and log likelihood per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int


def has_letter(text_col: str) -> Column:
    """Return whether the text column contains at least one Unicode letter."""
    return col(text_col).rlike(r"\p{L}")


def train_language_model(
    labelled_docs: DataFrame,
    max_ngram_length: int = 4,
    buckets: int = 1 << 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. If no rows qualify, the model has no languages. The matrix takes
    4 bytes per language and bucket (half a megabyte per language by default), regardless of corpus
    size. Each task needs twice that for its counts.
    """
    training_docs = labelled_docs.filter(col("lang").isNotNull() & has_letter("text"))
    doc_counts_by_language = dict(
        sorted(training_docs.groupBy("lang").count().collect())
    )
    languages = list(doc_counts_by_language)

    count_partition = partial(
        _count_ngrams, languages=languages, longest=max_ngram_length, buckets=buckets
    )
    partial_counts = map_batches(
        training_docs.select("lang", "text"), count_partition, "cell long, count long"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages), buckets), smoothing)
    counts.reshape(-1)[cell_counts["cell"].to_numpy()] += cell_counts[
        "count"
    ].to_numpy()

    doc_counts = np.array(list(doc_counts_by_language.values()))
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        max_ngram_length,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text`` only, and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Rows are classified independently, and
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    predict = partial(_predict, shared=docs.sparkSession.sparkContext.broadcast(model))
    text = when(has_letter("text"), col("text"))
    return with_computed_columns(
        docs, [text], predict, "lang_pred string, score double"
    )


def _ngram_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[Columns]:
    """Yield one sparse matrix per n-gram length, as hash bucket indices and per-text offsets."""
    padded = [
        f" {text.decode(errors='replace').lower()} " if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    lengths = np.array([len(text) for text in padded], np.int64)
    ends = np.cumsum(lengths)
    code_points = np.frombuffer(
        "".join([*padded, " " * longest]).encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(ends[-1], np.uint32)
    in_bounds = np.ones(ends[-1], bool)
    for char_offset in range(longest):
        hashes ^= hashes >> 15
        hashes += code_points[char_offset : char_offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        if char_offset:
            in_bounds[ends[lengths >= char_offset] - char_offset] = False
        bucket_ids = hashes[in_bounds].astype(np.int64) * buckets >> 32
        yield bucket_ids, lengths_to_offsets(np.maximum(lengths - char_offset, 0))


def _count_ngrams(
    batches: Batches, languages: list[str], longest: int, buckets: int
) -> Iterator[OutputColumns]:
    language_offsets = {
        language: index * buckets for index, language in enumerate(languages)
    }
    counts = np.zeros(len(languages) * buckets, np.int64)
    for batch in batches:
        row_starts = np.array(
            [language_offsets[language] for language in batch["lang"].to_pylist()]
        )
        for bucket_ids, offsets in _ngram_buckets(batch["text"], longest, buckets):
            np.add.at(counts, bucket_ids + np.repeat(row_starts, np.diff(offsets)), 1)
    cells = np.flatnonzero(counts)
    yield cells, counts[cells]


def _predict(texts: pa.Array, shared: Broadcast) -> OutputColumns:
    model: LanguageModel = shared.value
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    log_likelihoods = np.zeros((len(model.languages), len(texts)))
    buckets = model.log_likelihoods.shape[1]
    for bucket_ids, offsets in _ngram_buckets(texts, model.longest_ngram, buckets):
        for total, weights in zip(log_likelihoods, model.log_likelihoods):
            total += row_sums(weights[bucket_ids], offsets)
    # The n-grams of each length cover the full text, so average over lengths to count it only once.
    log_joint = model.log_priors[:, None] + log_likelihoods / model.longest_ngram
    probability = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
    language_indices = np.where(
        is_valid, log_joint.argmax(axis=0), len(model.languages)
    )
    return (
        pa.array([*model.languages, UNDETERMINED]).take(language_indices),
        probability * is_valid,
    )
