"""Test bit-sliced arithmetic and top-k search against a brute-force integer reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferryline.llm import bit_slices, top_k_search
from ferryline.llm.top_k_search import build_index, quantise_vectors, search_top_k
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import values

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def search_brute_force(vectors, query_ids, k):
    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in sorted(query_ids):
        hits = sorted(
            (-sum(a * b for a, b in zip(quantised[query_id], vector)), vec_id)
            for vec_id, vector in quantised.items()
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(hits[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.integers(1, 150),
    st.integers(1, 20),
    st.sampled_from([1, 3, 11, 62]),
    st.integers(1, 12),
)
def test_top_rows_by_weighted_sum_match_full_sort(
    num_rows, num_attributes, num_bits, k
):
    rng = np.random.default_rng(num_rows)
    matrix = rng.integers(0, 1 << num_bits, (num_rows, num_attributes), np.uint64)
    weights = rng.integers(-(1 << num_bits), 1 << num_bits, (4, num_attributes))
    eligible_mask = rng.random((4, num_rows)) < 0.8
    lookup_tables = bit_slices.subset_sums(bit_slices.slice_attributes(matrix))
    sums = bit_slices.weighted_sums(lookup_tables, weights)
    top_k_mask = bit_slices.top_rows(sums, bit_slices.to_bitmaps(eligible_mask), k)
    for query, scores in enumerate(weights.astype(object) @ matrix.T.astype(object)):
        expected = sorted(np.flatnonzero(eligible_mask[query]), key=(-scores).item)[:k]
        assert np.flatnonzero(top_k_mask[query]).tolist() == sorted(expected)


@pytest.mark.parametrize("grain", [1 / 1024, 1 / 2])
def test_search_is_exact_across_cells_and_with_ties(spark, monkeypatch, grain):
    monkeypatch.setattr(top_k_search, "COMPONENTS_PER_SEGMENT", 700)
    monkeypatch.setattr(top_k_search, "QUERY_COMPONENTS_PER_CELL", 100)
    rng = np.random.default_rng(1)
    matrix = np.round(rng.normal(0, 0.3, (900, 7)) / grain) * grain + 1e-5
    vectors = dict(zip(range(-300, 600), matrix.tolist()))
    quantised_df = quantise_vectors(table(spark, VECTORS_SCHEMA, vectors.items()))
    index_df = build_index(quantised_df)
    assert index_df.count() > 8
    hits_df = search_top_k(index_df, quantised_df.filter("vec_id % 25 = 0"))
    assert values(hits_df) == list(
        search_brute_force(vectors, range(-300, 600, 25), 10)
    )


def test_handles_edge_case_vectors_empty_inputs_and_invalid_k(spark):
    valid_vectors = {
        1: [0.5, -0.25],
        2: [0.0, 0.0],
        3: [],
        4: [1.0] * 300,
        5: [2e6, -1e-9],
        6: [0.5, -0.25],
    }
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [9.0]),
        (1, [7.0]),
        (1, valid_vectors[1]),
    ]
    quantised_df = quantise_vectors(
        add_conflicting_columns(
            table(spark, VECTORS_SCHEMA, rows), "components", "rank", "block"
        )
    )
    index_df = build_index(quantised_df)
    assert values(search_top_k(index_df, quantised_df)) == list(
        search_brute_force(valid_vectors, valid_vectors, 10)
    )
    assert search_top_k(index_df, quantised_df.limit(0)).isEmpty()
    assert search_top_k(build_index(quantised_df.limit(0)), quantised_df).isEmpty()
    with pytest.raises(ValueError):
        search_top_k(index_df, quantised_df, 0)


def test_search_supports_large_components_and_raises_on_long_overflow(spark):
    def search(*vectors):
        quantised_df = quantise_vectors(
            table(spark, VECTORS_SCHEMA, enumerate(vectors), 1)
        )
        return values(
            search_top_k(build_index(quantised_df), quantised_df.filter("vec_id = 0"))
        )

    large_vectors = [[0.0, 1.0], [5e15, 2.0], [-(2.0**53), 1.5], [1.0, 1.0]]
    assert search(*large_vectors) == list(
        search_brute_force(dict(enumerate(large_vectors)), [0], 10)
    )
    with pytest.raises(Exception, match="does not fit a long"):
        search([1.0], [1e300])
    with pytest.raises(Exception, match="OverflowError"):
        search([1e9], [1e9])
