"""Tests for tokenization, shuffle blocks, batch processing and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list

from ferryline.llm import blocks
from ferryline.llm.components import connected_components, local_components
from ferryline.llm.tasks import map_batches, deduplicate_by_id, with_computed_columns
from ferryline.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, components, documents, table, words_of
from tests.support import index_rows_by_key, values

TEXTS = st.lists(st.none() | st.text("aAbZ\x00é \t\n ", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_word_hashes_match_iff_words_are_equal(texts, fold_case):
    texts += EDGE_CASE_TEXTS
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts]).slice(1))
    expected = [words_of(text, fold_case) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    pairs = set(
        zip(tokenized.hashes(fold_case).tolist(), sum(expected, []), strict=True)
    )
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_long_word_hashes_are_order_sensitive():
    words = TokenizedTexts(
        pa.array(["12345678AAAAAAAABBBBBBBB 12345678BBBBBBBBAAAAAAAA"])
    )
    assert len(set(words.hashes())) == 2


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2), min_size=1))
def test_pack_unpack_round_trips_any_int64(entries):
    columns = np.array(sorted(entries)).T
    assert np.array_equal(blocks.unpack(blocks.pack(*columns)), columns)


def test_sum_by_key_accumulates_across_batches(monkeypatch):
    monkeypatch.setattr(blocks, "ENTRIES_AT_ONCE", 3)
    batches = [(np.array([0, key]), np.array([1, 10])) for key in range(5)]
    ((keys, sums),) = blocks.sum_batches_by_key(batches)
    assert (keys.tolist(), sums.tolist()) == ([0, 1, 2, 3, 4], [15, 10, 10, 10, 10])
    partial_sums = [
        sums.tolist() for _, sums in blocks.sum_batches_by_key(batches, most=4)
    ]
    assert partial_sums == [[14, 10, 10, 10], [1, 10]]


def test_shuffle_limits_blocks_per_target(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_OUT", 2)
    batches = [(np.arange(70), np.ones(70, np.int64))]
    blocks_df = blocks.build_shuffle_blocks(
        spark.range(0, 10, 1, 10), lambda _: batches, lambda keys: keys % 7, 7
    )
    for target, target_blocks in values(
        blocks_df.groupBy("target").agg(collect_list("block"))
    ):
        ((keys, sums),) = blocks.sum_batches_by_key(map(blocks.unpack, target_blocks))
        assert len(target_blocks) <= 2
        assert (keys.tolist(), sums.tolist()) == (list(range(target, 70, 7)), [10] * 10)


def test_map_batches_limits_batch_size_without_splitting_rows(spark):
    docs = documents(spark, ["x" * 100] * 50 + ["y" * 5000], partitions=1)
    sizes = map_batches(
        docs, lambda batches: ([[len(batch)]] for batch in batches), "rows int", 1000
    )
    assert sum(values(sizes)) == 51
    assert max(values(sizes)) <= 10


def test_computed_columns_overwrite_same_name_and_preserve_others(spark):
    df = spark.range(3).selectExpr("id", "'old' AS DOUBLED", "map(1, id) AS `_.work`")
    doubled = with_computed_columns(
        df, ["id"], lambda ids: [ids.to_numpy() * 2], "doubled long"
    )
    assert [tuple(row) for row in doubled.collect()] == [
        (n, 2 * n, {1: n}) for n in range(3)
    ]


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [
        (1, "b", 1),
        (1, "a", 2),
        (1, "a", 2),
        (None, "c", 3),
        (2, None, 4),
        (2, "d", 5),
    ]
    deduplicated = deduplicate_by_id(
        table(spark, "id int, text string, extra int", rows), "id", ["text"]
    )
    assert values(deduplicated) == [(1, "a", 2), (2, None, 4)]


@pytest.mark.parametrize("shape", ["path", "random", "none"])
def test_connected_components_match_reference(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(120), 120)
    edges = {
        "path": list(zip(nodes, nodes[1:])),
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(70)] * 2,
        "none": [],
    }[shape]
    expected = components(nodes, edges)
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(enumerate(local_components(120, src, dst))) == expected
    shifted = table(spark, "a long, b long", edges).select(col("a") - 60, col("b") - 60)
    assert index_rows_by_key(connected_components(shifted), "id", "component_id") == {
        node - 60: root - 60 for node, root in expected.items() if node != root
    }


def test_long_chain_is_one_component(spark):
    result = connected_components(spark.range(30_000).selectExpr("id", "id + 1"))
    assert values(result.groupBy("component_id").count()) == [(0, 30_000)]
