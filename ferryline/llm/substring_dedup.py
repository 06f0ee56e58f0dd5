"""Substring deduplication: remove passages that repeat earlier text, using seed-and-extend.

A *window* is ``min_words`` consecutive words. Its *anchor* is its n-gram of ``anchor_words`` words
with the minimum hash (winnowing), so equal windows have equal anchors, and adjacent windows
usually share one. A *seed* is one occurrence of an anchor, and represents the windows that
selected it.

1. Seeds are shuffled without their text. Most anchors occur once and are dropped. Periodic text
   has a seed in every period, so those seeds are extended locally against the previous period.
2. Each remaining seed is joined to its *source*, the earliest seed with the same anchor, and the
   match is extended word by word in both directions. Windows inside the match are duplicates.
3. A window that differs from the source can only equal another such window. These few become
   seeds themselves, which makes the result exact without comparing all seeds of an anchor.
4. Each document's overlapping matches are merged into maximal spans, which are then removed.

Words are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, expr, lag, lead, struct, when

from ferryline.llm.arrays import (
    Columns,
    binary_array,
    byte_slices,
    flatten,
    coalesce_batches,
    list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    map_batches,
    materialize,
    deduplicate_by_id,
    unused_column_name,
    with_computed_columns,
)
from ferryline.llm.words import TokenizedTexts, hash_ngrams

# Within each batch of this many seeds, at most one per anchor is sent to the anchor's partition.
SEEDS_PER_BATCH = 1 << 20

_SEED_SCHEMA = "doc_id long, start int, end int, has_earlier boolean, has_later boolean"
_DEDUP_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _WindowConfig:
    """Window and anchor lengths, in words."""

    window: int
    anchor: int


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove from ``text`` every word in a window that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Windows are taken from the input
    and compared without normalisation, ignoring whitespace between words. Each duplicate span is
    removed along with its trailing whitespace, and the rest of the text is unchanged.

    Adds ``n_words`` (the input word count), ``n_removed`` and ``repeats`` (the maximal duplicate
    spans as zero-based word ranges), replacing columns of those names. Null texts and texts shorter
    than a window are unchanged. Rows with a null ``doc_id`` are dropped, and for duplicate ids only
    the row whose text sorts first is kept. Empty input gives empty output.
    """
    lengths = _WindowConfig(min_words, min(anchor_words, min_words))
    if lengths.anchor < 1:
        raise ValueError("windows and anchors need at least one word")
    docs, spans_col = deduplicate_by_id(docs, "doc_id", ["text"]), unused_column_name(
        docs
    )
    texts = docs.select("doc_id", "text")
    # Seed partitioning depends on which rows each task saw, and must not change on recomputation.
    seeds = materialize(
        map_batches(
            texts,
            partial(_generate_seeds, lengths=lengths),
            f"anchor long, {_SEED_SCHEMA}",
        )
    )
    extended = _extend_seeds(
        texts, _find_shared_seeds(seeds.where("end IS NULL")), lengths
    )
    matches = extended.drop("words").unionByName(seeds.where("end IS NOT NULL"))
    doc_spans = matches.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias(spans_col)
    )
    joined = docs.join(materialize(doc_spans), "doc_id", "left")
    return with_computed_columns(
        joined, ["text", spans_col], _remove_matched_spans, _DEDUP_SCHEMA
    ).drop(spans_col)


def _find_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Collect each document's seed positions for repeated anchors, as ``sources`` and ``later``."""
    return materialize(
        _compare_across_tasks(seeds, "anchor")
        .where("has_earlier OR has_later")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            expr("collect_list(start) FILTER (WHERE NOT has_earlier) AS sources"),
            expr("collect_list(start) FILTER (WHERE has_earlier) AS later"),
        )
    )


def _extend_seeds(
    texts: DataFrame, shared: DataFrame, lengths: _WindowConfig
) -> DataFrame:
    """Return word ranges, from ``start`` to ``end``, that together cover all duplicate windows."""
    seeded_texts = texts.join(shared, "doc_id")
    schema = "anchor long, doc_id long, start int, before int, context binary"
    sources, later_seeds = (
        map_batches(
            seeded_texts, partial(_contexts, seeds=seed_col, lengths=lengths), schema
        )
        for seed_col in ("sources", "later")
    )
    sources = sources.selectExpr(
        "anchor", "before AS source_before", "context AS source_context"
    )
    # Each anchor has one source, so this join cannot fan out, and Spark splits skewed partitions.
    paired = later_seeds.join(sources, "anchor")
    extend = partial(_extend_seed_batches, lengths=lengths)
    extended = materialize(
        map_batches(paired, extend, f"anchor long, words long, {_SEED_SCHEMA}")
    )
    return _compare_across_tasks(extended, "anchor", "words").where("has_earlier")


def _compare_across_tasks(seeds: DataFrame, *key_cols: str) -> DataFrame:
    """Update the task-local ``has_earlier`` and ``has_later`` flags with seeds from all tasks.

    Seeds already known not to be first need no comparison, so they are salted by ``doc_id`` to
    avoid hot keys.
    """
    salt = when(col("has_earlier"), col("doc_id"))
    key_window = Window.partitionBy(*key_cols, salt).orderBy("doc_id", "start")
    return seeds.withColumns(
        {
            "has_earlier": col("has_earlier")
            | lag("start").over(key_window).isNotNull(),
            "has_later": col("has_later") | lead("start").over(key_window).isNotNull(),
        }
    )


def _compare_within_task(
    doc_ids: np.ndarray, starts: np.ndarray, *key_cols: np.ndarray
) -> Columns:
    """Flag whether each seed has an earlier and a later seed with the same key in this batch."""
    order = np.lexsort((starts, doc_ids))
    keys = pd.DataFrame({i: column[order] for i, column in enumerate(key_cols)})
    has_earlier, has_later = np.empty((2, len(order)), bool)
    has_earlier[order], has_later[order] = keys.duplicated(), keys.duplicated(
        keep="last"
    )
    return has_earlier, has_later


def _winnow(
    words: TokenizedTexts, hashes: np.ndarray, lengths: _WindowConfig
) -> Columns:
    """Return each seed's anchor hash, its start position, and the word range its windows cover."""
    anchors = hash_ngrams(hashes, lengths.anchor)
    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost on ties.
    minima = (anchors << 32) | np.arange(len(anchors), dtype=np.uint64)
    n_candidates = lengths.window - lengths.anchor + 1
    n_covered = 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    windows = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - lengths.window + 1, 0)
    )
    anchor_positions = (minima[windows] & 0xFFFFFFFF).view(np.int64)
    first = np.flatnonzero(run_starts(anchor_positions))
    last = np.append(first, len(anchor_positions))[1:] - 1
    seeds = anchor_positions[first]
    return (
        anchors[seeds].view(np.int64),
        seeds,
        windows[first],
        windows[last] + lengths.window,
    )


def _generate_seeds(
    batches: Batches, lengths: _WindowConfig
) -> Iterator[OutputColumns]:
    """Yield seeds with a null ``end``, and periodic repeats as already resolved matches."""

    def extract_seeds(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        hashes = words.hashes()
        anchors, seeds, span_starts, ends = _winnow(words, hashes, lengths)
        text_idx = np.searchsorted(words.offsets, seeds, side="right") - 1
        base_offsets = words.offsets[text_idx]
        prev_starts = span_starts - np.diff(seeds, prepend=0)
        is_periodic = ~run_starts(anchors, text_idx) & (prev_starts >= base_offsets)
        pos = span_starts[is_periodic]
        prev_pos = prev_starts[is_periodic]
        limits = (ends - span_starts)[is_periodic]
        is_periodic[is_periodic.nonzero()] = (
            _count_matching_words(hashes, hashes, pos, prev_pos, limits, 1) == limits
        )
        starts = np.where(is_periodic, span_starts, seeds) - base_offsets
        return (
            is_periodic,
            anchors,
            batch["doc_id"].to_numpy()[text_idx],
            starts,
            ends - base_offsets,
        )

    for is_periodic, anchors, doc_ids, starts, ends in coalesce_batches(
        map(extract_seeds, batches), SEEDS_PER_BATCH
    ):
        first = is_periodic & ~np.roll(is_periodic, 1)
        last = is_periodic & ~np.roll(is_periodic, -1)
        has_earlier = np.ones(first.sum(), bool)
        yield anchors[first], doc_ids[first], starts[first], ends[
            last
        ], has_earlier, ~has_earlier
        anchors, doc_ids, starts = (
            anchors[~is_periodic],
            doc_ids[~is_periodic],
            starts[~is_periodic],
        )
        duplicate_flags = _compare_within_task(doc_ids, starts, anchors)
        yield anchors, doc_ids, starts, pa.nulls(len(starts)), *duplicate_flags


def _contexts(
    batches: Batches, seeds: str, lengths: _WindowConfig
) -> Iterator[OutputColumns]:
    """Yield the text covered by the windows of each seed in the column named by ``seeds``.

    ``before`` is the number of words in that text that precede the anchor.
    """
    for batch in batches:
        batch = batch.filter(pc.greater(batch[seeds].value_lengths(), 0))
        words = TokenizedTexts(batch["text"])
        anchors, positions, span_starts, span_ends = _winnow(
            words, words.hashes(), lengths
        )
        starts, offsets = flatten(batch[seeds])
        text_idx = row_indices(np.diff(offsets))
        seed_idx = np.searchsorted(positions, words.offsets[text_idx] + starts)
        context = byte_slices(
            words.data,
            words.starts[span_starts[seed_idx]],
            words.ends[span_ends[seed_idx] - 1],
        )
        doc_ids = batch["doc_id"].to_numpy()[text_idx]
        yield anchors[seed_idx], doc_ids, starts, positions[seed_idx] - span_starts[
            seed_idx
        ], context


def _count_matching_words(
    hashes: np.ndarray,
    source_hashes: np.ndarray,
    pos: np.ndarray,
    source_pos: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words starting at ``pos`` and ``source_pos``, up to ``limits``."""
    match_lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        shift = step * match_lengths[active]
        active = active[
            hashes[pos[active] + shift] == source_hashes[source_pos[active] + shift]
        ]
        match_lengths[active] += 1
        active = active[match_lengths[active] < limits[active]]
    return match_lengths


def _extend_seed_batches(
    batches: Batches, lengths: _WindowConfig
) -> Iterator[OutputColumns]:
    """Yield each seed's match with its source if it spans a window, then each unmatched window."""
    for batch in batches:
        anchors, doc_ids, starts, before, source_before = (
            batch[name].to_numpy()
            for name in ("anchor", "doc_id", "start", "before", "source_before")
        )
        context = TokenizedTexts(batch["context"])
        source = TokenizedTexts(batch["source_context"])
        hashes = context.hashes()
        source_hashes = source.hashes()
        pos = context.offsets[:-1] + before
        source_pos = source.offsets[:-1] + source_before
        left_limits = np.minimum(before, source_before)
        right_limits = np.minimum(
            context.counts - before, source.counts - source_before
        )
        match_starts = starts - _count_matching_words(
            hashes, source_hashes, pos - 1, source_pos - 1, left_limits, -1
        )
        match_ends = starts + _count_matching_words(
            hashes, source_hashes, pos, source_pos, right_limits, 1
        )

        idx = np.flatnonzero(match_ends - match_starts >= lengths.window)
        has_earlier = np.ones(len(idx), bool)
        yield anchors[idx], 0 * idx, doc_ids[idx], match_starts[idx], match_ends[
            idx
        ], has_earlier, ~has_earlier

        window_counts = context.counts - lengths.window + 1
        idx = row_indices(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        window_starts = (starts - before)[idx] + window_offsets
        unmatched = (window_starts < match_starts[idx]) | (
            window_starts + lengths.window > match_ends[idx]
        )
        idx = idx[unmatched]
        window_offsets = window_offsets[unmatched]
        window_starts = window_starts[unmatched]
        window_hashes = hash_ngrams(hashes, lengths.window)[
            context.offsets[idx] + window_offsets
        ].view(np.int64)
        duplicate_flags = _compare_within_task(
            doc_ids[idx], window_starts, anchors[idx], window_hashes
        )
        yield anchors[idx], window_hashes, doc_ids[
            idx
        ], window_starts, window_starts + lengths.window, *duplicate_flags


def _merge_match_spans(words: TokenizedTexts, matches: pa.Array) -> Columns:
    """Merge matches into maximal spans, returning their text indices and batch-wide word ranges."""
    text_idx = row_indices(matches.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        words.offsets[text_idx] + field.to_numpy()
        for field in matches.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = run_starts(text_idx)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        text_idx[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


def _remove_matched_spans(texts: pa.Array, matches: pa.Array) -> OutputColumns:
    words = TokenizedTexts(texts)
    text_idx, starts, ends = _merge_match_spans(words, matches)
    span_offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))

    next_word_starts = np.append(words.starts, len(words.data))[ends]
    sizes = (
        np.minimum(next_word_starts, words.text_offsets[text_idx + 1])
        - words.starts[starts]
    )
    data = np.delete(words.data, concat_ranges(words.starts[starts], sizes))
    deduplicated = binary_array(
        data, words.text_offsets - lengths_to_offsets(row_sums(sizes, span_offsets))
    )
    repeats = pa.StructArray.from_arrays(
        [starts - words.offsets[text_idx], ends - words.offsets[text_idx]],
        ["start", "end"],
    )
    return (
        pc.if_else(texts.is_valid(), deduplicated.view(pa.string()), None),
        words.counts,
        row_sums(ends - starts, span_offsets),
        list_array(repeats, span_offsets),
    )
