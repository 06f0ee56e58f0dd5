"""Helpers to validate and quantise embedding columns and convert batches to matrices."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    forall,
    format_string,
    lit,
    raise_error,
    transform,
    when,
)

from ferryline.llm.arrays import flatten


def is_within_bound(vector: Column | str, bound: float) -> Column:
    """Check that a vector is non-null and every component is a number with ``abs(x) < bound``."""
    return coalesce(forall(vector, lambda x: F.abs(x) < bound), lit(False))


def quantised(vector: Column | str, scale: int) -> Column:
    """Quantise each finite component to ``floor(x * scale)``, raising if it overflows a long."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        overflow_error = raise_error(
            format_string(f"%s times {scale} does not fit a long", component)
        )
        return when(in_range, floor(scaled)).otherwise(overflow_error)

    return transform(vector, quantise)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise inner products, using Python integers if int64 could overflow."""
    max_abs = (
        max(int(side.max(initial=0)), -int(side.min(initial=0)))
        for side in (left, right)
    )
    if math.prod(max_abs) * left.shape[1] < 2**63:
        return np.einsum("ij,ij->i", left, right, dtype=np.int64)
    return (left.astype(object) * right.astype(object)).sum(axis=1)


def split_by_vector_length(
    batch: pa.RecordBatch, column: str
) -> Iterator[pa.RecordBatch]:
    """Split a batch into sub-batches of equal-length vectors."""
    lengths = batch[column].value_lengths().to_numpy()
    return (batch.filter(lengths == length) for length in np.unique(lengths))


def as_matrix(vectors: pa.Array, dtype: type, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``width`` (default: the maximum length)."""
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    width = lengths.max(initial=0) if width is None else width
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
