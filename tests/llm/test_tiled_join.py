"""Tests for the skew join that splits hot keys into tiles, and the similarity joins built on it."""

import random

import numpy as np
from pyspark.sql.functions import spark_partition_id

from ferryline.llm import bundles, jaccard_join
from ferryline.llm.bundles import grid_skew_join
from ferryline.llm.embedding_dedup import cluster_embeddings
from ferryline.llm.jaccard_join import cluster_by_jaccard
from ferryline.llm.tasks import get_shuffle_partitions
from tests.llm.corpus import documents, generate_text, table
from tests.support import values


def test_hot_key_pairs_are_balanced_across_all_partitions(spark):
    probe_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "7L AS shingle", "id AS bundle"
    )
    pairs_df = grid_skew_join(
        probe_df, probe_df.withColumnRenamed("bundle", "other"), "shingle"
    )
    counts_df = (
        pairs_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 3000**2
    assert len(partition_sizes) == get_shuffle_partitions(spark) > 1
    assert max(partition_sizes) < 1.75 * sum(partition_sizes) / len(partition_sizes)


def test_grid_skew_join_matches_inner_join(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(bundles, "TILE_SIDE", 3)
    counts_by_key = {
        1: (20, 11),
        2: (10, 1),
        3: (1, 10),
        4: (2, 2),
        5: (9, 0),
        6: (0, 9),
        None: (8, 8),
    }
    probe_df, index_df = (
        table(
            spark,
            f"key long, {column_name} long",
            [
                (key, i // 2)
                for key, counts in counts_by_key.items()
                for i in range(counts[side])
            ],
        )
        for side, column_name in enumerate(["bundle", "other"])
    )
    assert values(grid_skew_join(probe_df, index_df, "key")) == values(
        probe_df.join(index_df, "key")
    )
    assert grid_skew_join(probe_df.limit(0), index_df, "key").isEmpty()


def test_finds_all_near_duplicate_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(bundles, "MEMBERS_PER_BUNDLE", 3)
    monkeypatch.setattr(bundles, "TILE_SIDE", 2)
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_BLOCK", 2)
    expected = [(i, 39, 0) for i in range(40)]

    shared_prefix = generate_text(random.Random(1), 120)
    docs_df = documents(spark, [f"{shared_prefix} end{i}" for i in range(40)])
    assert (
        values(cluster_by_jaccard(docs_df), "doc_id", "n_links", "component_id")
        == expected
    )

    similar_vectors = 1 + np.random.default_rng(1).normal(scale=0.01, size=(40, 64))
    embeddings_df = table(
        spark, "vec_id long, embedding array<double>", enumerate(similar_vectors)
    )
    assert (
        values(cluster_embeddings(embeddings_df), "vec_id", "n_links", "component_id")
        == expected
    )
