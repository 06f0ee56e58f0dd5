"""Tests for hard negative mining against a brute-force reference that scores all pairs."""

import math

import numpy as np
import pytest

from ferryline.llm import hard_negatives, segment_bounds
from ferryline.llm.hard_negatives import (
    build_summary_index,
    quantise_labelled_vectors,
    mine_hard_negatives,
)
from ferryline.llm.segment_bounds import (
    Summarised,
    inner_product_bounds,
    filter_pairs,
    compute_segment_stats,
)
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import values

SCHEMA = "vec_id long, embedding array<double>, label int"


def plain(rows, anchor_stride, positives=5, negatives=10, band=(30, 90)):
    valid_vectors = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor_id, (anchor_vector, label) in valid_vectors.items():
        if anchor_id % anchor_stride:
            continue
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, candidate)),
                vec_id,
                candidate_label == label,
            )
            for vec_id, (candidate, candidate_label) in valid_vectors.items()
            if vec_id != anchor_id
        )
        for negated_score, positive_id, _ in [row for row in ranked if row[2]][
            :positives
        ]:
            in_band = [
                row
                for row in ranked
                if not row[2]
                and -band[0] * negated_score
                <= -100 * row[0]
                <= -band[1] * negated_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, row[1], -negated_score, -row[0])
                for rank, row in enumerate(in_band[:negatives], 1)
            ]
    return sorted(triplets)


def run_mining(spark, rows, anchor_stride, **options):
    vectors = quantise_labelled_vectors(
        add_conflicting_columns(table(spark, SCHEMA, rows), "components", "rank")
    )
    anchors = vectors.filter(f"vec_id % {anchor_stride} = 0")
    return values(mine_hard_negatives(build_summary_index(vectors), anchors, **options))


def make_clustered_vectors(count, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.choice(4, count, p=[0.6, 0.2, 0.19, 0.01])
    vectors = 0.1 * (
        rng.normal(size=(4, dimensions))[labels]
        + 2 * rng.normal(size=(count, dimensions))
    )
    return list(zip(range(count), vectors.tolist(), labels.tolist()))


def make_summarised(matrix):
    return Summarised.of(matrix, compute_segment_stats(matrix))


@pytest.mark.parametrize("magnitude", [3, 1000, 2**62])
def test_bounds_contain_exact_score_and_tighten_at_each_level(magnitude):
    left, right = np.random.default_rng(1).integers(-magnitude, magnitude, (2, 40, 48))
    right[:10], right[10:20], right[20] = left[:10], -left[:10], magnitude - 1
    pairs = np.nonzero(np.ones((40, 40)))
    exact_scores = (left.astype(object) @ right.astype(object).T)[pairs]
    widths = []
    for level in range(len(segment_bounds.SEGMENT_LENGTHS)):
        lower, upper = inner_product_bounds(
            make_summarised(left), make_summarised(right), pairs, level
        )
        assert ((lower <= exact_scores) & (exact_scores <= upper)).all()
        widths.append((upper - lower).mean())
    assert widths == sorted(widths, reverse=True)


def test_filter_prunes_most_pairs_without_false_negatives():
    left, right = np.random.default_rng(2).normal(0, 32, (2, 300, 64)).astype(np.int64)
    exact_scores = left @ right.T
    all_pairs = np.nonzero(np.ones((300, 300)))
    min_scores = np.full(300, 27_000)
    max_scores = np.full(300, 30_000)
    is_candidate = np.zeros((300, 300), bool)
    is_candidate[
        filter_pairs(
            make_summarised(left),
            make_summarised(right),
            all_pairs,
            min_scores,
            max_scores,
        )
    ] = True
    in_band = (exact_scores >= 27_000) & (exact_scores <= 30_000)
    assert in_band.any() and is_candidate[in_band].all() and is_candidate.mean() < 0.2


def test_matches_brute_force_with_single_and_multiple_cells(spark, monkeypatch):
    rows = make_clustered_vectors(900, 40)
    expected = plain(rows, 20)
    assert len(expected) > 2000 and run_mining(spark, rows, 20) == expected
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_TILE", 2000)
    monkeypatch.setattr(hard_negatives, "ANCHOR_COMPONENTS_PER_CELL", 1000)
    monkeypatch.setattr(hard_negatives, "INDEX_BYTES_PER_CELL", 60_000)
    options = {"positives": 2, "negatives": 3, "band": (0, 100)}
    assert run_mining(spark, rows, 20, **options) == plain(rows, 20, **options)


def test_handles_ties_duplicates_and_band_boundaries(spark):
    levels = np.random.default_rng(3).choice([0, 29, 30, 60, 90, 91, 100, -100], 700)
    rows = [(699 - n, [level / 256], n % 3) for n, level in enumerate(levels.tolist())]
    assert run_mining(spark, rows, 25) == plain(rows, 25)
    boundary_rows = [
        (n, [level / 256], int(n > 1))
        for n, level in enumerate([1, 100, 29, 30, 90, 91])
    ]
    assert run_mining(spark, boundary_rows, 100) == [
        (0, 1, 1, 4, 100, 90),
        (0, 1, 2, 3, 100, 30),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_clustered_vectors(60, 5),
        (100, None, 0),
        (101, [1.0, None], 0),
        (102, [math.nan], 1),
        (103, [-math.inf], 1),
        (104, [9.0] * 5, None),
        (None, [9.0] * 5, 0),
        (110, [], 0),
        (120, [0.0] * 5, 1),
        (130, [0.1] * 3000, 2),
        (131, [0.07] * 2999, 1),
        (132, [0.1] * 3000, 2),
        (140, [0.3], 99),
        (141, [1e12, 0.2], 0),
        (142, [5e11, 0.2], 1),
    ]
    assert run_mining(spark, rows + rows[:9], 10) == plain(rows, 10)
    assert run_mining(spark, [], 10) == run_mining(spark, rows[1:9], 10) == []


def test_raises_on_int64_overflow_or_invalid_band(spark):
    with pytest.raises(Exception, match="does not fit a long"):
        run_mining(spark, [(0, [1e30], 0)], 1)
    with pytest.raises(Exception, match="OverflowError"):
        run_mining(spark, [(0, [1e9], 0), (1, [1e9], 0)], 1)
    with pytest.raises(ValueError, match="band"):
        run_mining(spark, [], 1, band=(90, 30))
