"""Exact top-k search by inner product, on a bit-sliced index of quantised vectors.

The index is a table of *segments*, each holding the bit slices of a bounded number of rows, and is
built without a shuffle. A search is partitioned as a grid: each cell pairs a bounded block of
queries with a bounded shard of the index, and emits only the top ``k`` rows per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length, row_number, size

from ferryline.llm.arrays import Columns, joined, concat_ranges
from ferryline.llm.bit_slices import (
    slice_attributes,
    subset_sums,
    to_bitmaps,
    top_rows,
    weighted_sums,
)
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    map_batches,
    materialize,
    deduplicate_by_id,
    get_shuffle_partitions,
)
from ferryline.llm.vectors import (
    is_within_bound,
    as_matrix,
    split_by_vector_length,
    inner_products,
    quantised,
)

COMPONENTS_PER_SEGMENT = 1 << 19
QUERY_COMPONENTS_PER_CELL = 1 << 21
INDEX_BYTES_PER_CELL = 32 << 20
# Query batches are sized so that one bit slice holds up to this many 64-bit words.
WORDS_PER_SLICE = 1 << 13

_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``components``, the element-wise ``floor(scale * embedding)``.

    Null vectors and vectors with null or non-finite components are dropped. A component that
    overflows a long raises an error. Rows with a null ``vec_id`` are dropped, duplicate ids keep
    the smallest vector, and other columns are ignored.
    """
    deduped_df = deduplicate_by_id(
        vectors.select("vec_id", "embedding"), "vec_id", ["embedding"]
    )
    valid_df = deduped_df.filter(is_within_bound("embedding", math.inf))
    return valid_df.select("vec_id", quantised("embedding", scale).alias("components"))


def build_index(vectors: DataFrame) -> DataFrame:
    """Build segments of ``vec_ids``, per-dimension minima (``least``) and bit-sliced residuals."""
    schema = "vec_ids array<long>, least array<long>, slices binary"
    return materialize(
        map_batches(vectors, _segments, schema, 8 * COMPONENTS_PER_SEGMENT)
    )


def search_top_k(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return each quantised query's top hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the integer inner product, with shorter vectors zero-padded; a score that overflows
    a long raises an error. Ranks start at 1 and ties go to the smaller ``vec_id``. The row with the
    query's own id is excluded. With fewer than ``k`` candidates, all of them (if any) are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(queries)
    num_partitions = get_shuffle_partitions(index.sparkSession)
    num_components = queries.agg(F.sum(size("components") + 1)).first()[0] or 1
    num_segments, index_bytes = index.agg(
        count("*"), F.sum(octet_length("slices"))
    ).first()
    num_blocks = math.ceil(num_components / QUERY_COMPONENTS_PER_CELL)
    num_shards = max(
        math.ceil((index_bytes or 1) / INDEX_BYTES_PER_CELL),
        min(num_segments, num_partitions // num_blocks),
    )

    cell_keys = ["block", "share"]
    query_cells = queries.selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_shards - 1})) AS share",
    )
    index_cells = index.selectExpr(
        "*",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
        f"pmod(xxhash64(vec_ids[0]), {num_shards}) AS share",
    )

    def search(cell_queries: pa.Table, cell_segments: pa.Table) -> pa.Table:
        return _search_cell(cell_queries, cell_segments, k)

    # Cells are compute-heavy for their size, so Spark must not coalesce these partitions.
    query_cells, index_cells = (
        df.repartition(num_partitions, *cell_keys).groupBy(cell_keys)
        for df in (query_cells, index_cells)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        query_cells.cogroup(index_cells)
        .applyInArrow(search, _HITS_SCHEMA)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _segments(batches: Batches) -> Iterator[OutputColumns]:
    for batch in batches:
        for rows in split_by_vector_length(batch.sort_by("vec_id"), "components"):
            values = as_matrix(rows["components"], np.int64)
            values = values if values.size else np.zeros((len(rows), 1), np.int64)
            min_values = values.min(axis=0)
            slices = slice_attributes((values - min_values).view(np.uint64))
            yield [rows["vec_id"].to_numpy()], [min_values], [slices.tobytes()]


class _IndexSegment:
    """One index row, deserialised for searching."""

    def __init__(
        self, vec_ids: pa.ListScalar, least: pa.ListScalar, slices: pa.BinaryScalar
    ):
        self._vec_ids = vec_ids.values.to_numpy()
        self._least = least.values.to_numpy()
        num_dims = len(self._least)
        num_words = math.ceil(len(self._vec_ids) / 64)
        self.queries_at_once = max(
            min(WORDS_PER_SLICE // num_words, COMPONENTS_PER_SEGMENT // num_dims), 1
        )
        self._slices = np.frombuffer(slices.as_py(), "<u8").reshape(
            -1, num_dims, num_words
        )
        self._tables = subset_sums(self._slices)

    def search(self, query_ids: np.ndarray, components: pa.Array, k: int) -> Columns:
        """Return the query id, vector id and score of each query's top ``k`` in this segment."""
        num_dims = len(self._least)
        weights = as_matrix(pc.list_slice(components, 0, num_dims), np.int64, num_dims)
        eligible = to_bitmaps(query_ids[:, None] != self._vec_ids)
        query_idx, row_idx = np.nonzero(
            top_rows(weighted_sums(self._tables, weights), eligible, k)
        )
        scores = inner_products(weights[query_idx], self._values(row_idx)).astype(
            np.int64
        )
        return query_ids[query_idx], self._vec_ids[row_idx], scores

    def _values(self, rows: np.ndarray) -> np.ndarray:
        """Reconstruct the given rows' components from the bit slices."""
        values = np.tile(self._least, (len(rows), 1))
        for bit, bitmaps in enumerate(self._slices.view(np.int64)):
            values += (bitmaps[:, rows >> 6] >> (rows & 63) & 1).T << bit
        return values


def _keep_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> Columns:
    order = np.lexsort((vec_ids, ~scores, query_ids))
    top_idx = order[concat_ranges(0, np.unique(query_ids, return_counts=True)[1]) < k]
    return query_ids[top_idx], vec_ids[top_idx], scores[top_idx]


def _search_cell(queries: pa.Table, segments: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    components = queries["components"].combine_chunks()
    top_hits = tuple(np.zeros((3, 0), np.int64))
    for segment_row in zip(segments["vec_ids"], segments["least"], segments["slices"]):
        segment = _IndexSegment(*segment_row)
        batch_size = segment.queries_at_once
        hits = [
            segment.search(
                query_ids[i : i + batch_size], components[i : i + batch_size], k
            )
            for i in range(0, len(query_ids), batch_size)
        ]
        top_hits = _keep_top_k(*joined([top_hits, *hits]), k)
    return pa.table(list(top_hits), ["query_id", "vec_id", "score"])
