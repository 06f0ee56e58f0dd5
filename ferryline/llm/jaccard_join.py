"""An exact Jaccard self-join on word shingles that uses set relations to skip work.

The method follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017). It uses prefix filtering: with shingles sorted by ascending frequency, a
set can only match sets that share a shingle in its prefix, so only prefixes are indexed.

- *Index-level skipping.* The later the first common shingle appears in a set, the smaller a
  matching set must be. Each posting list is sorted by that size bound and split into blocks, and a
  probe skips every block whose largest bound is below the probing set's size.
- *Answer-level skipping.* Similar sets are bundled. Only a bundle's pivot, its most representative
  set, is fully intersected with the candidates. The other overlaps are derived incrementally from
  the pivot's, using the few shingles added or removed.

Shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    desc,
    explode,
    mode,
    row_number,
    size,
    sort_array,
    struct,
)

from ferryline.llm.arrays import (
    Columns,
    binary_array,
    flatten,
    list_array,
    splitmix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from ferryline.llm.bundles import (
    assign_bundles,
    deduplicate_by_fingerprint,
    compare_bundles,
    grid_skew_join,
    with_component_ids,
)
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    deduplicate_texts_by_id,
    map_batches,
    materialize,
)
from ferryline.llm.words import TokenizedTexts, hash_ngrams

ENTRIES_PER_BLOCK = 32
# If a shingle occurs in more sets than this, its posting list is sorted in multiple partitions.
ENTRIES_PER_LIST_PART = 100_000
# Prefilter sample size, as a multiple of the number of shingles a set may not share with a match.
SCREENING_MARGIN = Fraction(8, 5)


def cluster_by_jaccard(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents, returning ``n_shingles``, ``component_id`` and ``n_links`` per ``doc_id``.

    A document's set contains the distinct n-grams of ``shingle_words`` words in its full ``text``,
    with A to Z lowercased. A shorter text is a single shingle, and a null or blank text has no
    shingles or links. Two documents are linked if their Jaccard similarity is at least
    ``threshold``, in exact arithmetic. ``component_id`` is the smallest id in the document's
    connected component, including its own.

    Rows with a null ``doc_id`` are dropped, duplicate ids keep the text that sorts first, and other
    columns are ignored. Empty input returns an empty result.
    """
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    if shingle_words < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    texts = deduplicate_texts_by_id(docs).withColumnRenamed("doc_id", "id")
    fingerprint_fn = partial(_fingerprint_shingle_sets, shingle_words=shingle_words)
    sets = materialize(
        map_batches(texts, fingerprint_fn, "id long, size long, fingerprint binary")
    )
    representatives = deduplicate_by_fingerprint(sets)

    distinct = texts.join(representatives, "id", "left_semi")
    candidates = distinct.join(
        _find_unmatchable_sets(distinct, sets, shingle_words, min_jaccard),
        "id",
        "left_anti",
    )
    shingle_fn = partial(_emit_shingle_sets, shingle_words=shingle_words)
    candidates = materialize(
        map_batches(candidates, shingle_fn, "id long, shingles array<long>")
    )

    members = assign_bundles(
        materialize(
            _sort_shingles_by_frequency(candidates, min_jaccard).join(
                representatives, "id"
            )
        )
    )
    links = compare_bundles(
        members.select("bundle", "id", "copies", "size", "shingles"),
        _find_candidate_bundles(members, min_jaccard),
        partial(_jaccard_matches, least=min_jaccard),
    )
    return with_component_ids(sets, representatives, links).selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def _find_unmatchable_sets(
    texts: DataFrame, sets: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return sets that cannot match because too many of their shingles occur in no other set.

    Counting only the shingles in one hash range is enough to rule out most sets. The rest go
    through the full join, so the sampled range affects cost but not correctness.
    """
    sample_rate = min(SCREENING_MARGIN * (1 - least), 1)
    sample_fn = partial(
        _sample_shingles,
        shingle_words=shingle_words,
        highest=int(sample_rate * (2**64 - 1)),
    )
    by_shingle = map_batches(texts, sample_fn, "id long, shingle long").groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("id").alias("id"), count("*").alias("holders")
    ).filter("holders = 1")
    singleton_counts = singletons.groupBy("id").count().join(sets, "id")
    return singleton_counts.filter(
        f"(size - count) * {least.denominator} < size * {least.numerator}"
    )


def _sort_shingles_by_frequency(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return each set's shared shingles, rarest first, with document frequencies as ``holders``.

    Sets with too few shared shingles are dropped. Each shingle is attributed to the smallest id
    that contains it, and a set's ``family`` is the mode of those ids.
    """
    postings = sets.select(
        "id", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("id").alias("first")
    )
    return (
        postings.join(materialize(doc_freqs.filter("holders > 1")), "shingle")
        .repartition("id")
        .groupBy("id", "size")
        .agg(
            sort_array(collect_list(struct("holders", "shingle"))).alias("shared"),
            mode("first", deterministic=True).alias("family"),
        )
        .filter(f"size(shared) * {least.denominator}L >= size * {least.numerator}L")
        .selectExpr(
            "id",
            "size",
            "family",
            "shared.shingle AS shingles",
            "shared.holders AS holders",
        )
    )


def _find_candidate_bundles(members: DataFrame, least: Fraction) -> DataFrame:
    """Return the bundle pairs that pass the prefix and positional filters.

    A position's ``reach`` is the largest set size that could still match using only the shingles
    from that position on. In a matching pair, each set's size is at most the other's ``reach`` at
    their first common shingle.
    """
    num, denom = least.numerator, least.denominator
    prefix = f"slice(shingles, 1, size(shingles) + 1 - (size * {num}L + {denom - 1}) div {denom})"
    entries = (
        members.selectExpr("*", f"posexplode({prefix}) AS (position, shingle)")
        .selectExpr(
            "shingle",
            "bundle",
            "size",
            f"(size(shingles) - position) * {num + denom}L div {num} - size AS reach",
            f"pmod(bundle, holders[position] div {ENTRIES_PER_LIST_PART} + 1) AS part",
        )
        .groupBy("shingle", "part", "bundle")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    entries = materialize(entries)
    posting_window = Window.partitionBy("shingle", "part").orderBy(
        desc("reach"), "bundle"
    )
    # Only the smaller set of a pair needs indexing, and it always satisfies reach >= size.
    blocks = (
        entries.filter("reach >= size")
        .withColumn(
            "block", ceil(row_number().over(posting_window) / ENTRIES_PER_BLOCK)
        )
        .groupBy("shingle", "part", "block")
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("best_reach"),
            collect_list(struct("bundle", "size", "reach")).alias("entries"),
        )
    )
    return (
        grid_skew_join(entries, materialize(blocks.drop("part", "block")), "shingle")
        .filter("best_reach >= size AND reach >= least_size")
        .selectExpr(
            "bundle",
            "explode(filter(entries, it -> it.reach >= size AND reach >= it.size).bundle) AS other",
        )
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Columns:
    """Return the sorted distinct shingles of each text, as values and offsets."""
    words = TokenizedTexts(texts)
    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    starts = lengths_to_offsets(words.counts + shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes(fold_case=True)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = hash_ngrams(padded, shingle_words)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    distinct_mask = run_starts(shingles, row_indices(counts))
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _fingerprint_shingle_sets(
    batches: Batches, shingle_words: int
) -> Iterator[OutputColumns]:
    for batch in batches:
        shingles, offsets = _shingle_sets(batch["text"], shingle_words)
        sums = np.column_stack(
            [row_sums(shingles, offsets), row_sums(splitmix64(shingles), offsets)]
        )
        fingerprints = binary_array(
            sums.view(np.uint8).reshape(-1), 16 * np.arange(len(offsets))
        )
        sizes = np.diff(offsets)
        yield batch["id"], sizes, pc.if_else(sizes > 0, fingerprints, None)


def _sample_shingles(
    batches: Batches, shingle_words: int, highest: int
) -> Iterator[OutputColumns]:
    for batch in batches:
        shingles, offsets = _shingle_sets(batch["text"], shingle_words)
        ids = np.repeat(batch["id"].to_numpy(), np.diff(offsets))
        is_sampled = shingles <= highest
        yield ids[is_sampled], shingles[is_sampled].view(np.int64)


def _emit_shingle_sets(batches: Batches, shingle_words: int) -> Iterator[OutputColumns]:
    for batch in batches:
        shingles, offsets = _shingle_sets(batch["text"], shingle_words)
        yield batch["id"], list_array(shingles.view(np.int64), offsets)


def _jaccard_matches(
    left: pa.StructArray, right: pa.StructArray, least: Fraction
) -> np.ndarray:
    overlaps = derive_overlaps(left.field("shingles"), right.field("shingles"))
    sizes = [side.field("size").to_numpy().astype(np.int64) for side in (left, right)]
    return (
        overlaps * least.denominator
        >= (np.add.outer(*sizes) - overlaps) * least.numerator
    )


def derive_overlaps(sets: pa.Array, candidates: pa.Array) -> np.ndarray:
    """Compute each set's intersection size with each candidate, incrementally from a pivot set."""
    (tokens, offsets), (candidate_tokens, candidate_offsets) = flatten(sets), flatten(
        candidates
    )
    vocab, codes = np.unique(
        np.concatenate([tokens, candidate_tokens]), return_inverse=True
    )
    tokens, candidate_tokens = codes[: len(tokens)], codes[len(tokens) :]
    incidence = np.zeros((len(vocab), len(candidates)), bool)
    incidence[candidate_tokens, row_indices(np.diff(candidate_offsets))] = True

    # The pivot is the medoid: the set with the smallest total symmetric difference from the others.
    token_weights = 2 * np.bincount(tokens, minlength=len(vocab)) - len(sets)
    members = np.split(tokens, offsets[1:-1])
    pivot = members[row_sums(token_weights[tokens], offsets).argmax()]
    pivot_overlaps = incidence[pivot].sum(axis=0)
    position_in_pivot = np.full(len(vocab), -1)
    position_in_pivot[pivot] = np.arange(len(pivot))

    overlaps = np.empty((len(sets), len(candidates)), np.int64)
    for row, member in enumerate(members):
        positions = position_in_pivot[member]
        added = member[positions < 0]
        removed = np.delete(pivot, positions[positions >= 0])
        overlaps[row] = (
            pivot_overlaps
            + incidence[added].sum(axis=0)
            - incidence[removed].sum(axis=0)
        )
    return overlaps
