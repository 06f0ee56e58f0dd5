"""Utilities for checkpointing intermediate DataFrames and collecting size metrics."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ferryline.session import get_shared_folder

# Spark compares its broadcast threshold to compressed file sizes; sizes here are uncompressed.
COMPRESSION_RATIO = 6
MAX_BROADCAST_BYTES = 512 << 20
BYTES_PER_FILE = 64 << 20


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its row count, estimated memory size and other ``totals``."""

    frame: DataFrame
    rows: int
    size_bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.size_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    @property
    def side(self) -> DataFrame:
        """The DataFrame as the right side of a join: broadcast if it fits, otherwise shuffled."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame

    def packed(self) -> DataFrame:
        """Coalesce partitions so that output files are close to ``BYTES_PER_FILE``."""
        return self.frame.coalesce(self.size_bytes // BYTES_PER_FILE + 1)

    def narrowed(self, *columns: str, where: str = "true") -> "Measured":
        """Filter rows and select columns, keeping the original size metrics as upper bounds."""
        return replace(self, frame=self.frame.where(where).select(*columns))

    def few(self, *columns: str, where: str) -> "Measured":
        """Like ``narrowed``, but re-measure the subset if the original is too big to broadcast."""
        subset = self.narrowed(*columns, where=where)
        return (
            subset if subset.fits_broadcast else checkpoint_with_metrics(subset.frame)
        )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast limit in uncompressed bytes; negative if broadcasts are disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.match(r"(-?\d+)\s*([kmgtp]?)", setting).groups()
    threshold = int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return min(threshold * COMPRESSION_RATIO, MAX_BROADCAST_BYTES)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_metrics(frame: DataFrame, **aggregates: str) -> Measured:
    """Checkpoint ``frame``, computing its size and the given SQL aggregates in the same pass."""
    row_size_sql = " + ".join(
        _estimated_size_sql(f"`{column.name}`", column.dataType)
        for column in frame.schema
    )
    aggregates |= {
        "row_count": "count(*)",
        "size_bytes": f"coalesce(sum({row_size_sql}), 0)",
    }
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation,
            *(F.expr(f"{expr} AS `{name}`") for name, expr in aggregates.items()),
        )
    )
    metrics = observation.get
    return Measured(
        checkpointed, metrics.pop("row_count"), metrics.pop("size_bytes"), metrics
    )


def _estimated_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _estimated_size_sql(f"{expr}.`{f.name}`", f.dataType)
                    for f in data_type
                ),
            ]
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return f"8L + coalesce(octet_length(string({expr})) + 8L * size({expr}), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    return "8"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
