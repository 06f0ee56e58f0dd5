"""Connected components for distributed edge DataFrames and small in-memory graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.llm.tasks import materialize
from ferryline.session import make_work_path
from ferryline.sources import files


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` to ``component_id``, the smallest ID in its component.

    ``edges`` has two ID columns. In each iteration, a node's parent is its smallest neighbour with
    a lower ID. Pointer jumping attaches nodes to their grandparents, and their other edges hook the
    parents together, halving path lengths. Edges are grouped only by their larger endpoint, after
    partial aggregation. The joins match one parent per node, and Spark splits skewed partitions.
    """
    edges = _materialize_canonical_edges(edges.toDF("one", "other"))
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        low_parents = parents.toDF("low", "above_low")
        edges_with_parents = materialize(
            edges.join(parents, "high").join(low_parents, "low", "left")
        )
        if edges_with_parents.filter(
            "low != parent OR above_low IS NOT NULL"
        ).isEmpty():
            return parents.toDF("id", "component_id")
        edges = _materialize_canonical_edges(
            edges_with_parents.selectExpr(
                "if(low = parent, high, parent) AS one",
                "coalesce(above_low, low) AS other",
            )
        )


def _materialize_canonical_edges(edges: DataFrame) -> DataFrame:
    """Write distinct ``high``-to-``low`` edges, without self-loops, to Parquet and read them back.

    A checkpoint would retain Spark's size estimate, whose digit count triples with each iteration.
    """
    canonical = edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    path = make_work_path(edges.sparkSession, "edges")
    canonical.filter("high != low").distinct().write.parquet(path)
    return edges.sparkSession.read.schema(canonical.schema).parquet(files.literal(path))


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots
