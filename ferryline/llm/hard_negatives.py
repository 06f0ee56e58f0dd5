"""Exact hard negative mining for contrastive training, pruned with per-segment statistics.

An anchor's *positives* are the top-scoring rows with the same label. Its *negatives* for a positive
are the top-scoring rows with other labels in a band below that positive's score: similar enough to
be informative, but not so similar that they are probably mislabelled.

The index is a table of *tiles* (batches of rows with their segment statistics) and is built without
a shuffle. Both searches are top-k queries over score ranges, or *windows*. Each search is
partitioned as a grid: a cell pairs a bounded block of anchors with a bounded shard of tiles,
regardless of label, so label skew cannot overload one task. Only pairs whose score bounds overlap a
window are scored.
"""

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
)

from ferryline.llm.arrays import Columns, flatten, joined, concat_ranges
from ferryline.llm.segment_bounds import (
    Summarised,
    filter_pairs,
    padded_width,
    compute_segment_stats,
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

COMPONENTS_PER_TILE = 1 << 17
ANCHOR_COMPONENTS_PER_CELL = 1 << 20
INDEX_BYTES_PER_CELL = 32 << 20
# Pruning improves as a cell scans more rows, so don't shard below this just to use idle tasks.
MIN_TILES_PER_CELL = 4
# Start with a small batch to raise the windows' lower bounds, then grow the batch size.
INITIAL_ROWS = 128
PAIRS_PER_BATCH = 1 << 16

_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = "anchor_id long, place int, vec_id long, score long"


def quantise_labelled_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id``, ``label`` as a string, and ``floor(scale * embedding)`` as ``components``.

    Rows are dropped if the id, label or vector is null, or a component is null or non-finite. A
    component that overflows a long raises an error. Duplicate ids keep the row that sorts first by
    vector and label, and other columns are ignored.
    """
    order_cols = ["embedding", "label"]
    deduplicated = deduplicate_by_id(
        rows.select("vec_id", *order_cols), "vec_id", order_cols
    )
    return deduplicated.filter(
        isnotnull("label") & is_within_bound("embedding", math.inf)
    ).select(
        "vec_id",
        col("label").cast("string"),
        quantised("embedding", scale).alias("components"),
    )


def build_summary_index(vectors: DataFrame) -> DataFrame:
    """Tile ``quantise_labelled_vectors`` output, with each vector segment's mean and deviation."""
    schema = "vec_ids array<long>, labels array<string>, width int, values binary, summaries binary"
    return materialize(
        map_batches(vectors, _build_tiles, schema, 8 * COMPONENTS_PER_TILE)
    )


def mine_hard_negatives(
    index: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Return training triplets for ``anchors`` from ``quantise_labelled_vectors``, indexed or not.

    For each of an anchor's top ``positives`` other rows with the same label, find the top
    ``negatives`` rows with other labels that score within ``band``, an inclusive range in percent
    of the positive's score. The output columns are ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are integer inner products, with the shorter vector zero-padded. Rows are ranked by
    descending score, then ascending id, so duplicate vectors get no special handling. A positive
    with no negatives produces no rows, which is always the case if its score is below zero. A
    positive whose score overflows a long raises an error. The result is empty if ``anchors`` or
    ``index`` is empty.
    """
    if min(positives, negatives) < 1 or not 0 <= band[0] < band[1] <= 100:
        raise ValueError(
            "ask for one row of each kind at least, in a band within 0 to 100 percent"
        )
    anchors = materialize(anchors.withColumnRenamed("vec_id", "anchor_id"))
    unbounded = {
        "least": array(lit(_INT64_INFO.min)),
        "most": array(lit(_INT64_INFO.max)),
    }
    positive_hits = materialize(
        _search(
            index, anchors.withColumns(unbounded), positives, same_label=True
        ).selectExpr(
            "anchor_id",
            "rank - 1 AS place",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )

    def scale_positive_score(percent: int) -> Column:
        return col("positive_score").cast("decimal(19, 0)") * lit(
            Decimal(percent) / 100
        )

    window = struct(
        "place",
        ceil(scale_positive_score(band[0])).cast("long").alias("least"),
        floor(scale_positive_score(band[1])).cast("long").alias("most"),
    )
    windows = positive_hits.groupBy("anchor_id").agg(
        sort_array(collect_list(window)).alias("all")
    )
    banded_anchors = anchors.join(
        windows.select("anchor_id", "all.least", "all.most"), "anchor_id"
    )
    negative_hits = _search(
        index, materialize(banded_anchors), negatives, same_label=False
    )
    return negative_hits.join(positive_hits, ["anchor_id", "place"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _search(
    index: DataFrame, anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Rank the top ``k`` rows in each score window, from ``least[place]`` to ``most[place]``."""
    num_partitions = get_shuffle_partitions(index.sparkSession)
    (num_components,) = anchors.agg(F.sum(size("components") + padded_width(0))).first()
    num_tiles, index_bytes = index.selectExpr(
        "count(*)",
        "sum(octet_length(values) + octet_length(summaries) + 16L * size(labels))",
    ).first()
    min_shards = math.ceil((index_bytes or 1) / INDEX_BYTES_PER_CELL)
    num_shards = max(min_shards, min(num_tiles // MIN_TILES_PER_CELL, num_partitions))
    num_blocks = math.ceil((num_components or 1) / ANCHOR_COMPONENTS_PER_CELL)
    queries = anchors.selectExpr(
        "*",
        f"pmod(xxhash64(anchor_id), {num_blocks}) AS block",
        f"explode(sequence(0L, {num_shards - 1})) AS share",
    )
    tiles = index.selectExpr(
        "*",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
        f"pmod(xxhash64(vec_ids[0]), {num_shards}) AS share",
    )

    def search(cell_anchors: pa.Table, cell_tiles: pa.Table) -> pa.Table:
        return _search_cell(cell_anchors, cell_tiles, k, same_label)

    # Cells are compute-heavy for their size, so Spark must not coalesce these partitions.
    keys = ["block", "share"]
    queries, tiles = (
        df.repartition(num_partitions, *keys).groupBy(keys) for df in (queries, tiles)
    )
    rank_window = Window.partitionBy("anchor_id", "place").orderBy(
        desc("score"), "vec_id"
    )
    hits = queries.cogroup(tiles).applyInArrow(search, _HITS_SCHEMA)
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    return as_matrix(vectors, np.int64, padded_width(len(vectors[0])))


def _build_tiles(batches: Batches) -> Iterator[OutputColumns]:
    for batch in batches:
        for rows in split_by_vector_length(batch.sort_by("vec_id"), "components"):
            values = _to_padded_matrix(rows["components"])
            dtype = np.min_scalar_type(min(values.min(), ~values.max())).newbyteorder(
                "<"
            )
            yield (
                [rows["vec_id"].to_numpy()],
                [rows["label"].to_pylist()],
                [values.shape[1]],
                [values.astype(dtype).tobytes()],
                [compute_segment_stats(values).tobytes()],
            )


class _Tile:
    """One decoded row of the index, with ``vec_ids`` in ascending order."""

    def __init__(self, tiles: pa.Table, row: int):
        self.vec_ids = tiles["vec_ids"][row].values.to_numpy()
        self.labels = tiles["labels"][row]
        self.width, values, summaries = (
            tiles[name][row].as_py() for name in ("width", "values", "summaries")
        )
        n_rows = len(self.vec_ids)
        self.vectors = Summarised.of(
            np.frombuffer(values, f"<i{len(values) // n_rows // self.width}").reshape(
                n_rows, -1
            ),
            np.frombuffer(summaries, "<f4").reshape(n_rows, -1),
        )


class _SearchState:
    """The running top-k rows per score window, for anchors of the same vector length."""

    def __init__(self, anchors: pa.RecordBatch, k: int, same_label: bool):
        self._k = k
        self._same_label = same_label
        self._rows_seen = 0
        self._ids = anchors["anchor_id"].to_numpy()
        self._labels = anchors["label"]
        self._label_codes = pc.index_in(self._labels, self._labels).to_numpy()
        values = _to_padded_matrix(anchors["components"])
        self._vectors = Summarised.of(values, compute_segment_stats(values))
        self._least, self._offsets = flatten(anchors["least"])
        self._most, _ = flatten(anchors["most"])
        self._best = tuple(np.zeros((3, 0), np.int64))

    def visit(self, tile: _Tile) -> None:
        """Scan a tile and merge its hits into the running top-k."""
        codes = pc.index_in(tile.labels.values, self._labels).fill_null(-1).to_numpy()
        offset = 0
        while offset < len(codes):
            rows = slice(
                offset, min(offset + max(self._rows_seen, INITIAL_ROWS), len(codes))
            )
            min_scores, step = (
                self._floors(tile.vec_ids[offset]),
                PAIRS_PER_BATCH // len(codes[rows]) + 1,
            )
            hits = [
                self._hits(
                    slice(start, start + step), tile, rows, codes[rows], min_scores
                )
                for start in range(0, len(self._ids), step)
            ]
            self._best = _keep_top_k(*joined([self._best, *hits]), self._k)
            self._rows_seen += rows.stop - offset
            offset = rows.stop

    def result(self) -> Columns:
        """Return the anchor id, window position, vector id and score of each top-k hit."""
        windows, vec_ids, scores = self._best
        anchor_idx = np.searchsorted(self._offsets, windows, "right") - 1
        return (
            self._ids[anchor_idx],
            windows - self._offsets[anchor_idx],
            vec_ids,
            scores,
        )

    def _floors(self, min_id: int) -> np.ndarray:
        """Return the minimum score needed to enter each window's top-k, for ids >= ``min_id``."""
        is_kth = _rank_within_windows(self._best[0]) == self._k - 1
        windows, vec_ids, scores = (column[is_kth] for column in self._best)
        min_scores = self._least.copy()
        min_scores[windows] = scores + ((vec_ids < min_id) & (scores < _INT64_INFO.max))
        return min_scores

    def _hits(
        self,
        anchors: slice,
        tile: _Tile,
        rows: slice,
        codes: np.ndarray,
        min_scores: np.ndarray,
    ) -> Columns:
        """Return the window, id and score of the top-k hits for the given anchors and tile rows."""
        vec_ids = tile.vec_ids[rows]
        width = min(tile.width, self._vectors.values.shape[1])
        queries = self._vectors.part(anchors, width)
        candidates = tile.vectors.part(rows, width)
        offsets = self._offsets[anchors.start : anchors.stop + 1]
        lower = np.minimum.reduceat(min_scores[: offsets[-1]], offsets[:-1])
        upper = np.maximum.reduceat(self._most[: offsets[-1]], offsets[:-1])
        # Treat the int64 limits as unbounded, so that an overflowing score is not missed.
        lower = np.where(
            lower == _INT64_INFO.min, -np.inf, np.nextafter(lower, -np.inf)
        )
        upper = np.where(upper == _INT64_INFO.max, np.inf, np.nextafter(upper, np.inf))
        eligible = (self._label_codes[anchors, None] == codes) == self._same_label
        eligible &= self._ids[anchors, None] != vec_ids

        anchor_idx, row = filter_pairs(
            queries, candidates, np.nonzero(eligible), lower, upper
        )
        scores = _exact_scores(queries.values, candidates.values, anchor_idx, row)
        in_range = (scores >= lower[anchor_idx]) & (scores <= upper[anchor_idx])
        anchor_idx = anchor_idx[in_range]
        row = row[in_range]
        scores = scores[in_range].astype(np.int64)
        counts = np.diff(offsets)[anchor_idx]
        windows = concat_ranges(offsets[anchor_idx], counts)
        hit_ids = np.repeat(vec_ids[row], counts)
        scores = np.repeat(scores, counts)
        in_window = (scores >= min_scores[windows]) & (scores <= self._most[windows])
        return _keep_top_k(
            windows[in_window], hit_ids[in_window], scores[in_window], self._k
        )


def _exact_scores(
    queries: np.ndarray, candidates: np.ndarray, anchor_idx: np.ndarray, row: np.ndarray
) -> np.ndarray:
    num_chunks = len(anchor_idx) * queries.shape[1] // COMPONENTS_PER_TILE + 1
    chunks = zip(
        np.array_split(anchor_idx, num_chunks), np.array_split(row, num_chunks)
    )
    return np.concatenate(
        [inner_products(queries[i], candidates[j]) for i, j in chunks]
    )


def _rank_within_windows(windows: np.ndarray) -> np.ndarray:
    return np.arange(len(windows)) - np.searchsorted(windows, windows)


def _keep_top_k(
    windows: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> Columns:
    order = np.lexsort((vec_ids, ~scores, windows))
    top_k_idx = order[_rank_within_windows(windows[order]) < k]
    return windows[top_k_idx], vec_ids[top_k_idx], scores[top_k_idx]


def _search_cell(
    anchors: pa.Table, tiles: pa.Table, k: int, same_label: bool
) -> pa.Table:
    searches = [
        _SearchState(anchor_group, k, same_label)
        for batch in anchors.combine_chunks().to_batches()
        for anchor_group in split_by_vector_length(batch, "components")
    ]
    for row in range(len(tiles) if searches else 0):
        tile = _Tile(tiles, row)
        for search in searches:
            search.visit(tile)
    ids, positions, vec_ids, scores = joined(
        [np.zeros((4, 0), np.int64), *(search.result() for search in searches)]
    )
    return pa.table(
        {
            "anchor_id": ids,
            "place": positions.astype(np.int32),
            "vec_id": vec_ids,
            "score": scores,
        }
    )
