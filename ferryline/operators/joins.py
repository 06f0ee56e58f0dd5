"""Null-safe and skew-safe joins for rows without blob contents.

Each join broadcasts its right side only if its measured size is small enough, and otherwise falls
back to an equivalent non-broadcast join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc, expr

from ferryline.frames import Measured, checkpoint, checkpoint_with_metrics

# Keys with more rows than this are salted. Any key outside the top 2,000 has under 0.05% of rows.
ROWS_PER_SALT = 50_000
MAX_SALTED_KEYS = 2_000
# Sampling fraction for hot key detection. It affects only partitioning, not the join result.
CENSUS_SHARE = 0.01


def null_safe_semi_join(rows: DataFrame, keys: Measured) -> DataFrame:
    """Return rows that match ``keys`` on all its columns, using null-safe equality."""
    return rows.join(*_prepare_null_safe_join(keys.side), "left_semi")


def null_safe_anti_join(
    rows: DataFrame, held: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``held``, using null-safe equality."""
    return rows.join(*_prepare_null_safe_join(held.select(*key)), "left_anti")


def skew_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a table that is unique on ``on``, by broadcasting or salting.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    on, right = list(on), checkpoint_with_metrics(table)
    if right.fits_broadcast:
        return rows.join(broadcast(right.frame), on, how)
    hot_keys = broadcast(_find_hot_keys(rows, on))
    # Rows with a null join key never match, so they can take any salt.
    row_hash = f"xxhash64({', '.join(rows.columns)})"
    has_null_key = " OR ".join(f"{column} IS NULL" for column in on)
    salt = expr(
        f"if({has_null_key}, {row_hash}, pmod({row_hash}, coalesce(_salts, 1)))"
    )
    all_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
    salted_left = (
        rows.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_right = (
        right.frame.join(hot_keys, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(rows: DataFrame, on: list[str]) -> DataFrame:
    """Estimate which keys are too large for one task and how many ``_salts`` each needs."""
    num_salts = ceil(count("*") / (ROWS_PER_SALT * CENSUS_SHARE)).alias("_salts")
    salts_per_key = (
        rows.select(on).sample(CENSUS_SHARE, seed=0).groupBy(on).agg(num_salts)
    )
    return checkpoint(
        salts_per_key.filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )


def _prepare_null_safe_join(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return ``keys`` with prefixed column names, and the matching null-safe join condition."""
    aliased_keys = keys.toDF(*(f"_key_{column}" for column in keys.columns))
    return aliased_keys, expr(
        " AND ".join(f"{column} <=> _key_{column}" for column in keys.columns)
    )
