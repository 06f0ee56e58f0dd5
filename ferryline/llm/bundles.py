"""Shared similarity join utilities that find all links without materializing a row per pair.

Exact duplicates are first reduced to one *representative*. Similar representatives form a
*family*, which is split into *bundles* of bounded size. A join generates candidate bundle pairs,
and a task compares two bundles at a time, emitting only each member's link count and local
component. Each pair of representatives belongs to one bundle pair, so no link is counted twice.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ferryline.frames import checkpoint_with_metrics
from ferryline.llm.arrays import Columns, coalesce_batches
from ferryline.llm.components import connected_components, local_components
from ferryline.llm.tasks import (
    Batches,
    map_batches,
    materialize,
    get_shuffle_partitions,
)

# Each family is hash-partitioned into enough bundles to meet both limits on average.
MEMBERS_PER_BUNDLE = 256
VALUES_PER_BUNDLE = 1 << 16
# Approximate number of rows from each join side in one grid tile of a skewed key.
TILE_SIDE = 256

# Takes the members of two bundles and returns a matrix marking the linked pairs.
Comparator = Callable[[pa.StructArray, pa.StructArray], np.ndarray]


def deduplicate_by_fingerprint(items: DataFrame) -> DataFrame:
    """Return the minimum ``id`` and row count (``copies``) for each non-null ``fingerprint``."""
    grouped = items.dropna(subset="fingerprint").groupBy("fingerprint")
    return materialize(grouped.agg(F.min("id").alias("id"), count("*").alias("copies")))


def assign_bundles(members: DataFrame) -> DataFrame:
    """Assign a ``bundle`` to materialized rows of ``id``, ``family`` and ``size`` (value count)."""
    load_factor = greatest(
        count("*") / MEMBERS_PER_BUNDLE, F.sum("size") / VALUES_PER_BUNDLE
    )
    large_families = (
        members.groupBy("family")
        .agg(ceil(load_factor).alias("bundles"))
        .filter("bundles > 1")
    )
    bundle_id = xxhash64("family", pmod(xxhash64("id"), "bundles"))
    with_bundle_counts = members.join(materialize(large_families), "family", "left")
    return materialize(
        with_bundle_counts.withColumn("bundle", bundle_id).drop("family", "bundles")
    )


def grid_skew_join(probes: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized DataFrames on a ``key`` that may be skewed on both sides.

    For each skewed key, probes are salted across the rows of a grid and index entries across its
    columns. Tiles are joined independently, so each pair is produced once and no single task
    produces them all.
    """
    all_keys = probes.selectExpr(key, "1 AS probe").union(
        index.selectExpr(key, "0 AS probe")
    )
    grid_sizes = all_keys.groupBy(key).agg(
        ceil(F.sum("probe") / TILE_SIDE).alias("grid_rows"),
        ceil(F.sum(1 - col("probe")) / TILE_SIDE).alias("grid_columns"),
    )
    skewed_keys = checkpoint_with_metrics(
        grid_sizes.filter("greatest(grid_rows, grid_columns) > 1")
    )
    if not skewed_keys.rows:
        return probes.join(index, key)
    join_keys = [key, "grid_rows", "grid_columns"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(skewed_keys.side, key, "left")
            .withColumn(
                salt_col, pmod(xxhash64(*df.columns), greatest(salt_col, lit(1)))
            )
            .withColumn(
                replica_col,
                expr(f"explode(sequence(0, greatest({replica_col}, 1) - 1))"),
            )
            # Tiles are small but produce many pairs, so Spark must not coalesce these partitions.
            .repartition(get_shuffle_partitions(df.sparkSession), *join_keys)
        )

    salted_probes = salt_and_replicate(probes, "grid_rows", "grid_columns")
    return salted_probes.join(
        salt_and_replicate(index, "grid_columns", "grid_rows"), join_keys
    ).drop(*join_keys[1:])


def compare_bundles(
    members: DataFrame, candidates: DataFrame, compare: Comparator
) -> DataFrame:
    """Return ``id``, ``root`` and ``links`` for each linked representative in each bundle pair.

    ``members`` has ``bundle``, ``id``, ``copies`` and any columns that ``compare`` needs.
    ``candidates`` has two columns of bundle IDs; pairs may be in either order and may repeat.
    """
    member = struct([column for column in members.columns if column != "bundle"])
    bundles = materialize(members.groupBy("bundle").agg(collect_list(member)))
    raw_pairs = candidates.toDF("one", "other")
    pairs = raw_pairs.selectExpr(
        "least(one, other) AS first", "greatest(one, other) AS second"
    )
    pairs = materialize(pairs.distinct())
    self_pairs = pairs.filter("first = second").join(
        bundles.toDF("first", "left"), "first"
    )
    cross_pairs = (
        pairs.filter("first != second")
        .join(bundles.toDF("first", "left"), "first")
        .join(bundles.toDF("second", "right"), "second")
    )
    # Comparisons are expensive for their input size, so Spark must not coalesce these partitions.
    all_pairs = cross_pairs.unionByName(
        self_pairs, allowMissingColumns=True
    ).repartition(get_shuffle_partitions(members.sparkSession), "first", "second")
    summarize = partial(_compare_bundle_batches, compare=compare)
    return materialize(
        map_batches(
            all_pairs.select("left", "right"),
            summarize,
            "id long, root long, links long",
        )
    )


def with_component_ids(
    items: DataFrame, representatives: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to each item. Exact duplicates count as linked.

    Items with a null fingerprint become singleton components.
    """
    link_counts = link_summaries.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(link_summaries.select("id", "root"))
    groups = (
        representatives.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "fingerprint",
            "coalesce(component_id, id) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    fingerprinted = items.join(materialize(groups), "fingerprint")
    singletons = items.filter("fingerprint IS NULL").selectExpr(
        "*", "id AS component_id", "0L AS n_links"
    )
    return fingerprinted.unionByName(singletons).drop("fingerprint")


def _compare_bundle_batches(batches: Batches, compare: Comparator) -> Iterator[Columns]:
    summaries = (
        _compare_bundle_pair(left.values, right.values, compare)
        for batch in batches
        for left, right in zip(batch["left"], batch["right"])
    )
    return coalesce_batches(summaries, 1 << 16)


def _compare_bundle_pair(
    left: pa.StructArray, right: pa.StructArray | None, compare: Comparator
) -> Columns:
    """Compare two bundles, or compare ``left`` with itself if ``right`` is None."""
    sides = [left] if right is None else [left, right]
    ids, copies = (
        np.concatenate([side.field(name).to_numpy() for side in sides])
        for name in ("id", "copies")
    )
    adjacency = compare(left, sides[-1])
    src, dst = np.nonzero(np.triu(adjacency, 1) if right is None else adjacency)
    dst += len(ids) - len(sides[-1])
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])

    sorted_ids, rank = np.unique(ids, return_inverse=True)
    roots = sorted_ids[local_components(len(ids), rank[src], rank[dst])[rank]]
    return ids[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]
