"""Row filters shared across jobs."""

from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def given(**filters: object) -> Column:
    """Build a predicate requiring each column to equal its value. None values are ignored."""
    predicates = (
        col(column) == value for column, value in filters.items() if value is not None
    )
    return reduce(and_, predicates, lit(True))


def apply_optional_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Apply column equality filters, skipping those whose value is None."""
    return df.filter(given(**filters))


def filter_to_window(changes: DataFrame) -> DataFrame:
    """Keep changes in ``(window_start, window_end]``. Rows with a null timestamp are dropped."""
    return changes.filter("changed_at > window_start AND changed_at <= window_end")


def drop_excluded_blobs(blobs: DataFrame, excluded_ids: Collection[str]) -> DataFrame:
    """Drop excluded blobs so that they are not picked up as changes or as parents."""
    if not excluded_ids:
        return blobs
    return blobs.filter(
        ~col("stream_id").isin([stream_id.upper() for stream_id in excluded_ids])
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
