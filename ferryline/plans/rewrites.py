"""Row-level updates to large tables that rewrite only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ferryline.errors import WriteValidationError
from ferryline.frames import Measured, checkpoint_with_metrics
from ferryline.operators.contents import (
    ADDRESS,
    AddressRanges,
    compress_addresses,
    without,
)
from ferryline.operators.joins import null_safe_semi_join
from ferryline.session import run_concurrently
from ferryline.sources.layout import Written
from ferryline.sources.warehouse import STORED_IN, Draft


def list_storage_folders(located_df: DataFrame) -> list[str]:
    """Return the distinct storage folders that contain the given rows."""
    return [folder for (folder,) in located_df.select(STORED_IN).distinct().collect()]


def replace_where(
    draft: Draft, name: str, condition: Column, rows: DataFrame | AddressRanges = ()
) -> Written:
    """Delete the rows matching ``condition`` and append ``rows``."""
    folders = draft.base.paths(name) and list_storage_folders(
        draft.base.located(name).filter(condition)
    )
    if not folders:
        return draft.append(name, rows)
    retained_df = (
        draft.base.only(**{name: folders})
        .read(name)
        .filter(~condition.eqNullSafe(True))
    )
    return draft.rewrite(name, folders, retained_df, rows)


def replace_keys(
    draft: Draft, name: str, keys: Measured, rows: DataFrame | AddressRanges = ()
) -> Written:
    """Delete the rows matching ``keys`` and append ``rows``.

    Only partitions that can contain the keys are scanned, and deletes do not shuffle blob content.

    Raises:
        WriteValidationError: If the rewrite retains an unexpected number of existing rows.
    """
    if not (keys.rows and draft.base.paths(name)):
        return draft.append(name, rows)
    existing_df = draft.base.located(name, near=keys.frame).select(
        *keys.frame.columns, ADDRESS, STORED_IN
    )
    deleted = checkpoint_with_metrics(
        null_safe_semi_join(existing_df, keys).select(ADDRESS, STORED_IN),
        folders=f"collect_set({STORED_IN})",
    )
    if not (folders := deleted.totals["folders"]):
        return draft.append(name, rows)
    affected_df = draft.base.only(**{name: folders}).located(name)
    retained = without(
        affected_df, compress_addresses(affected_df, deleted.narrowed(ADDRESS))
    )
    written, count_before = run_concurrently(
        draft.base.spark,
        lambda: draft.rewrite(name, folders, retained, rows),
        affected_df.count,
    )
    if written.spared != count_before - deleted.rows:
        raise WriteValidationError(
            f"{name} kept {written.spared} rows instead of {count_before - deleted.rows}"
        )
    return written


def upsert_rows(
    draft: Draft, name: str, rows: DataFrame, key: Sequence[str]
) -> Written:
    """Upsert ``rows`` by ``key``. Intended for rows without blob content."""
    updates = checkpoint_with_metrics(rows)
    return replace_keys(draft, name, updates.narrowed(*key), updates.packed())
