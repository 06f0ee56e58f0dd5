"""Generic key-based merges, each returning the full merged table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from ferryline.operators.joins import null_safe_anti_join


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str] | None = None,
    on_update: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Insert new keys and update matched ones, adding an ``action`` of insert, update or keep.

    ``key`` lists columns or SQL expressions, compared null-safely; ``incoming`` must be unique on
    it. Matched rows take ``update_cols`` (all incoming columns by default), including nulls, and
    the ``on_update`` values. Columns missing from ``incoming`` are null on inserted rows.
    """
    update_cols = incoming.columns if update_cols is None else update_cols
    merge_key = struct(
        [expr(key_expr).alias(f"part_{i}") for i, key_expr in enumerate(key)]
    )
    old = existing.select(merge_key.alias("identity"), struct("*").alias("old"))
    new = incoming.select(merge_key.alias("identity"), struct("*").alias("new"))
    is_insert = isnull("old")
    is_unchanged = isnull("new")

    def merge_column(column: str) -> Column:
        old_value = col(f"old.{column}")
        new_value = col(f"new.{column}") if column in incoming.columns else lit(None)
        updated_value = (on_update or {}).get(
            column, new_value if column in update_cols else old_value
        )
        return (
            when(is_insert, new_value)
            .when(is_unchanged, old_value)
            .otherwise(updated_value)
            .alias(column)
        )

    action = when(is_insert, "insert").when(is_unchanged, "keep").otherwise("update")
    return old.join(new, "identity", "full").select(
        *map(merge_column, existing.columns), action.alias("action")
    )


def insert_missing(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append incoming rows with new keys, leaving existing rows unchanged."""
    return existing.unionByName(
        null_safe_anti_join(incoming, existing, key), allowMissingColumns=True
    )
