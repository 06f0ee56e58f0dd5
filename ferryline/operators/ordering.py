"""Row numbers and running aggregates that scale to groups of any size.

A plain window function processes a whole group in one task. Here rows are range-partitioned, each
partition is processed independently, and only its totals are carried across partition boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from ferryline.frames import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over either the preceding or the following rows in a group."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc

    def frame(self, group_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window frame for this aggregate's direction, excluding the current row."""
        window = Window.partitionBy(*group_cols).orderBy(*map(self.direction, order))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum over preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Define a running minimum over following rows, which is null for the last row."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, ordering each group ascending with nulls first."""
    partition_cols = [*group_cols, "_slice"]
    # Range bounds are sampled, so checkpoint to keep the partitions stable across both reads.
    partitioned = checkpoint(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(partition_cols).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_cols = {
        f"_carried_{name}": agg.aggregate(name).over(agg.frame(group_cols, ["_slice"]))
        for name, agg in aggregates.items()
    }
    # Only groups spanning a partition boundary carry values over: at most two rows per partition.
    carryover = (
        partition_totals.withColumns(carry_cols)
        .dropna(how="all", subset=list(carry_cols))
        .select(struct(partition_cols).alias("_part"), *carry_cols)
    )
    result_cols = {
        name: agg.combine(
            agg.aggregate(agg.value).over(agg.frame(partition_cols, order)),
            col(f"_carried_{name}"),
        )
        for name, agg in aggregates.items()
    }
    return (
        partitioned.join(
            broadcast(carryover), struct(partition_cols) == col("_part"), "left"
        )
        .withColumns(result_cols)
        .drop("_slice", "_part", *carry_cols)
    )


def with_row_numbers(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    row_number_col: str,
) -> DataFrame:
    """Add a one-based row number within each group as ``row_number_col``."""
    numbered = with_running_aggregates(
        rows, group_cols, order, **{row_number_col: sum_before(lit(1))}
    )
    return numbered.withColumn(row_number_col, col(row_number_col) + 1)


def first_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group with their row numbers."""
    # Up to this threshold, Spark applies the group limit within each task before the shuffle.
    if n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*group_cols).orderBy(*order)
        numbered = rows.withColumn(row_number_col, row_number().over(window))
    else:
        numbered = with_row_numbers(rows, group_cols, order, row_number_col)
    return numbered.filter(col(row_number_col) <= n).withColumn(
        row_number_col, col(row_number_col).cast("int")
    )


def deduplicate_by_rank(
    rows: DataFrame,
    key: Sequence[str],
    rank: Column,
    *aggregates: Column,
    choose: Callable[[Column, Column], Column] = min_by,
) -> DataFrame:
    """Keep each key's row with the minimum rank (maximum with ``max_by``), adding ``aggregates``.

    Partial aggregation means that each task shuffles only one row per key.
    """
    non_key_struct = struct([column for column in rows.columns if column not in key])
    deduplicated = rows.groupBy(*key).agg(
        choose(non_key_struct, rank).alias("_best"), *aggregates
    )
    return deduplicated.select("*", "_best.*").drop("_best")
