"""Token alignment between two tokenizers, per text and across a corpus.

Alignments are needed to distil a model into one with a different vocabulary, or to transfer labels
or embeddings. Tokenizer A is byte-level and B is a SentencePiece model. A *group* is a minimal
span of text that starts and ends on token boundaries of both, and a *link* is a pair of tokens,
one from A and one from B, whose byte ranges overlap.

Texts are encoded once, into a table in the shared directory. Aligning that table needs no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ferryline.llm.arrays import (
    binary_array,
    count_keys,
    coalesce_batches,
    list_array,
    lengths_to_offsets,
    row_sums,
    run_starts,
    text_bytes,
)
from ferryline.llm.blocks import ENTRIES_AT_ONCE, sum_batches_by_key
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    deduplicate_texts_by_id,
    map_batches,
    materialize,
    get_or_build_cached,
)
from ferryline.llm.token_intervals import Alignment, Tokens, id_labels
from ferryline.llm.token_spelling import (
    PieceEncoder,
    byte_level_encoder,
    byte_level_spellings,
    piece_spellings,
)
from ferryline.operators.filters import union_all
from ferryline.session import make_work_path
from ferryline.sources import files

# Number of id pair counts per broadcast, at 17 bytes each.
PAIRS_PER_BROADCAST = 1 << 22
# Bytes of ids per alignment batch, sized so that processing stays within the CPU cache.
ALIGNMENT_BATCH_BYTES = 1 << 17

_ID_BITS = 32
_ENCODERS = (byte_level_encoder, PieceEncoder)

AlignmentBatches = Iterator[tuple[pa.Array, Alignment]]


@dataclass(frozen=True)
class Encodings:
    """Packed token ids per ``doc_id`` (``rows``) and the bytes of each token (``spellings``)."""

    rows: DataFrame
    spellings: Broadcast


def encode_with_both_tokenizers(
    docs: DataFrame, byte_level_model: bytes, piece_model: bytes
) -> Encodings:
    """Encode each full ``text``, prefixed with a space, using both serialised tokenizers.

    No special tokens are added, and their strings are treated as plain text. A text gets no tokens
    if it is null or empty, or if either encoding fails to round-trip byte for byte; such texts have
    zeros and empty values in all of this module's results. Rows with a null ``doc_id`` are dropped,
    duplicate ids keep the text that sorts first, and other columns are ignored. Empty input gives
    empty output.
    """
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast((byte_level_model, piece_model))
    spellings = spark.sparkContext.broadcast(
        (byte_level_spellings(byte_level_model), piece_spellings(piece_model))
    )
    encode = partial(_encode, models=models, spellings=spellings)
    encoded_df = map_batches(
        deduplicate_texts_by_id(docs), encode, "doc_id long, ids_a binary, ids_b binary"
    )
    path = make_work_path(spark, "encodings")
    encoded_df.write.parquet(path, compression="zstd")
    return Encodings(
        spark.read.schema(encoded_df.schema).parquet(files.literal(path)), spellings
    )


def align_tokens(encodings: Encodings) -> DataFrame:
    """Return ``ids_a``, ``ids_b``, ``groups`` and ``links`` for each ``doc_id``.

    A group covers the bytes from ``start`` to ``end``, counting the leading space. It has ``n_a``
    tokens starting at index ``first_a`` and ``n_b`` starting at ``first_b``. A link holds the
    indices ``a`` and ``b`` of its tokens.
    """

    def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
        return list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
        )

    def build_columns(aligned: AlignmentBatches) -> Iterator[OutputColumns]:
        for doc_ids, alignment in aligned:
            n_groups = np.diff(alignment.group_offsets)
            n_links = np.diff(alignment.link_offsets)
            text_start = np.repeat(
                alignment.group_starts[alignment.group_offsets[:-1]], n_groups
            )
            yield (
                doc_ids,
                list_array(alignment.a.ids, alignment.a.offsets),
                list_array(alignment.b.ids, alignment.b.offsets),
                build_struct_lists(
                    alignment.group_offsets,
                    start=alignment.group_starts[:-1] - text_start,
                    end=alignment.group_starts[1:] - text_start,
                    first_a=alignment.first_a[:-1]
                    - np.repeat(alignment.a.offsets[:-1], n_groups),
                    n_a=np.diff(alignment.first_a),
                    first_b=alignment.first_b[:-1]
                    - np.repeat(alignment.b.offsets[:-1], n_groups),
                    n_b=np.diff(alignment.first_b),
                ),
                build_struct_lists(
                    alignment.link_offsets,
                    a=alignment.link_a - np.repeat(alignment.a.offsets[:-1], n_links),
                    b=alignment.link_b - np.repeat(alignment.b.offsets[:-1], n_links),
                ),
            )

    schema = """doc_id long, ids_a array<int>, ids_b array<int>,
        groups array<struct<start: int, end: int, first_a: int, n_a: int, first_b: int, n_b: int>>,
        links array<struct<a: int, b: int>>"""
    return _map_alignments(encodings, build_columns, schema)


def describe_groups(encodings: Encodings) -> DataFrame:
    """Return ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and a ``groups`` string per ``doc_id``.

    The string lists each group's A ids and B ids separated by a pipe, e.g. ``a1,a2|b1;a3|b2,b3``.
    """
    max_vocab_size = max(map(len, encodings.spellings.value))

    def describe_batches(aligned: AlignmentBatches) -> Iterator[OutputColumns]:
        labels = id_labels(max_vocab_size)
        for doc_ids, alignment in aligned:
            offsets = (
                alignment.a.offsets,
                alignment.b.offsets,
                alignment.group_offsets,
                alignment.link_offsets,
            )
            yield doc_ids, *map(np.diff, offsets), alignment.notation(labels)

    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
    )
    return _map_alignments(encodings, describe_batches, schema)


def count_links(encodings: Encodings) -> DataFrame:
    """Count the ``links`` for each linked (``id_a``, ``id_b``) pair in the corpus.

    ``is_best`` marks the most frequent pairs for each ``id_b``, including ties. Those pairs map
    B's vocabulary onto A's.
    """

    def count_pairs(aligned: AlignmentBatches) -> Iterator[OutputColumns]:
        pairs = coalesce_batches(
            ((_pack_linked_pairs(alignment),) for _, alignment in aligned),
            4 * ENTRIES_AT_ONCE,
        )
        for keys, links in sum_batches_by_key(
            (count_keys(*batch) for batch in pairs), ENTRIES_AT_ONCE
        ):
            yield keys & (1 << _ID_BITS) - 1, keys >> _ID_BITS, links

    partial_counts = _map_alignments(
        encodings, count_pairs, "id_a int, id_b int, links long"
    )
    totals = partial_counts.groupBy("id_a", "id_b").agg(F.sum("links").alias("links"))
    # Each window partition has at most one row per id in A's vocabulary.
    max_links = F.max("links").over(Window.partitionBy("id_b"))
    return materialize(totals.withColumn("is_best", col("links") == max_links))


def compute_link_support(encodings: Encodings, counts: DataFrame) -> DataFrame:
    """Score each document's links against the ``count_links`` output for this or another corpus.

    ``n_best`` counts the links that are best pairs, and ``count_sum`` sums the pair counts of all
    links, using 0 for unseen pairs. The counts are broadcast in size-bounded chunks, one per pass.
    """
    sc = counts.sparkSession.sparkContext
    partial_results = []
    for min_id, max_id in _id_ranges(counts):
        chunk = counts.where(col("id_b").between(min_id, max_id))
        columns = chunk.select("id_a", "id_b", "links", "is_best").toArrow().columns
        id_a, id_b, links, is_best = (column.to_numpy() for column in columns)
        broadcast_counts = sc.broadcast((_pack_id_pairs(id_a, id_b), links, is_best))
        look_up_counts = partial(_look_up_link_counts, shared=broadcast_counts)
        partial_results.append(
            materialize(
                _map_alignments(
                    encodings, look_up_counts, "doc_id long, n_best long, total long"
                )
            )
        )
        broadcast_counts.unpersist()
    return (
        union_all(partial_results)
        .groupBy("doc_id")
        .agg(F.sum("n_best").alias("n_best"), F.sum("total").alias("count_sum"))
    )


def _id_ranges(counts: DataFrame) -> list[tuple[int, int]]:
    """Split B's ids into inclusive ranges for broadcasting.

    Each range has fewer than ``PAIRS_PER_BROADCAST`` pairs, not counting those of its last id.
    """
    counts_by_id = counts.groupBy("id_b").count().toArrow().sort_by("id_b")
    ids, pair_counts = (column.to_numpy() for column in counts_by_id)
    is_start = run_starts(lengths_to_offsets(pair_counts)[:-1] // PAIRS_PER_BROADCAST)
    return list(zip(ids[is_start].tolist(), ids[np.roll(is_start, -1)].tolist())) or [
        (0, 0)
    ]


def _look_up_link_counts(
    aligned: AlignmentBatches, shared: Broadcast
) -> Iterator[OutputColumns]:
    pairs, *pair_stats = shared.value
    # Missing pairs get index -1, which selects the appended zero.
    index, (links, is_best) = pd.Index(pairs), (
        np.append(column, 0) for column in pair_stats
    )
    for doc_ids, alignment in aligned:
        positions = index.get_indexer(_pack_linked_pairs(alignment))
        yield doc_ids, *(
            row_sums(column[positions], alignment.link_offsets)
            for column in (is_best, links)
        )


def _pack_id_pairs(ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
    return ids_b.astype(np.int64) << _ID_BITS | ids_a


def _pack_linked_pairs(alignment: Alignment) -> np.ndarray:
    return _pack_id_pairs(
        alignment.a.ids[alignment.link_a], alignment.b.ids[alignment.link_b]
    )


def _smallest_id_dtype(spellings: pa.Array) -> np.dtype:
    """Return the smallest little-endian dtype that can hold every id in the vocabulary."""
    return np.min_scalar_type(len(spellings) - 1).newbyteorder("<")


def _encode(
    batches: Batches, models: Broadcast, spellings: Broadcast
) -> Iterator[OutputColumns]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        is_valid = np.diff(offsets) > 0
        prefixed_data = np.insert(data, offsets[:-1], ord(" "))
        texts = binary_array(prefixed_data, offsets + np.arange(len(offsets)))
        encoded = [
            get_or_build_cached(*spec).encode(texts)
            for spec in zip(_ENCODERS, models.value)
        ]
        for (ids, id_offsets), token_bytes in zip(encoded, spellings.value):
            decoded, byte_offsets = text_bytes(token_bytes.take(ids))
            round_trips = pc.equal(
                binary_array(decoded, byte_offsets[id_offsets]), texts
            )
            is_valid &= round_trips.to_numpy(zero_copy_only=False)
        packed = (
            binary_array(ids.astype(dtype).view(np.uint8), id_offsets * dtype.itemsize)
            for (ids, id_offsets), dtype in zip(
                encoded, map(_smallest_id_dtype, spellings.value)
            )
        )
        yield batch["doc_id"], *(pc.if_else(is_valid, column, b"") for column in packed)


def _map_alignments(
    encodings: Encodings,
    func: Callable[[AlignmentBatches], Iterable[OutputColumns]],
    schema: str,
) -> DataFrame:
    spellings = encodings.spellings

    def align(batches: Batches) -> AlignmentBatches:
        dtypes = list(map(_smallest_id_dtype, spellings.value))
        lengths = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in spellings.value
        ]
        for batch in batches:
            tokens = map(
                _unpack_tokens,
                batch.select(["ids_a", "ids_b"]).columns,
                dtypes,
                lengths,
            )
            yield batch["doc_id"], Alignment(*tokens)

    return map_batches(
        encodings.rows,
        lambda batches: func(align(batches)),
        schema,
        ALIGNMENT_BATCH_BYTES,
    )


def _unpack_tokens(packed: pa.Array, kind: np.dtype, lengths: np.ndarray) -> Tokens:
    data, offsets = text_bytes(packed)
    ids = data.view(kind)
    return Tokens(ids, offsets // kind.itemsize, lengths[ids])
