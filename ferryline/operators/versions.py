"""Consumer-side version resolution and merge planning for delivered blobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from ferryline.frames import checkpoint
from ferryline.functions.content import content_digest
from ferryline.functions.times import is_later
from ferryline.operators.contents import ADDRESS
from ferryline.operators.filters import union_all
from ferryline.operators.joins import skew_safe_join
from ferryline.operators.ordering import (
    with_running_aggregates,
    deduplicate_by_rank,
    max_before,
    min_after,
    sum_before,
)
from ferryline.schemas import (
    BLOB_KEY,
    BLOB_KEY_ID_FIRST,
    VERSION_KEY_ID_FIRST,
    RUN_TABLE_KEY,
    STAGED_BLOB_KEY,
    VERSION_KEY,
)

ARRIVAL_ORDER = ["received_at", "run_id"]
VERSION_ARRIVAL_KEY = [*VERSION_KEY, *ARRIVAL_ORDER]


def version_rank() -> Column:
    """Return a sort key that orders versions newest first, nulls last, then by earliest arrival.

    On a tie, a pre-existing target row with no arrival time sorts before any delivered row.
    """
    age = "TIMESTAMP_NTZ '1970-01-01' - modified_on"
    return expr(f"(modified_on IS NULL, {age}, received_at, run_id)")


def newest(df: DataFrame, *aggs: Column) -> DataFrame:
    """Return the latest row per table and blob, i.e. the one with the lowest ``version_rank``."""
    return deduplicate_by_rank(df, BLOB_KEY_ID_FIRST, version_rank(), *aggs)


def deduplicate_by_arrival(
    staged: DataFrame, key: Sequence[str] = BLOB_KEY_ID_FIRST
) -> DataFrame:
    """Return the earliest received row for each key."""
    return deduplicate_by_rank(staged, key, struct(ARRIVAL_ORDER))


def deduplicate_deltas(staged: DataFrame) -> DataFrame:
    """Return the latest row for each blob, with the number of ``deliveries`` containing the blob.

    All input columns are shuffled, so exclude the contents and fetch them by address afterwards.
    """
    return newest(staged.distinct(), count("*").alias("deliveries"))


def _join_target(
    incoming: DataFrame, target: DataFrame, *target_exprs: str
) -> DataFrame:
    """Left join the target, adding ``held`` and the SQL ``target_exprs`` (null if unmatched)."""
    existing = target.selectExpr(*BLOB_KEY, "true AS held", *target_exprs)
    return incoming.join(existing, BLOB_KEY_ID_FIRST, "left")


def plan_latest_wins(
    target: DataFrame, staged: DataFrame, any_order: bool = False
) -> DataFrame:
    """Plan an insert, update or skip for each staged blob's latest version, keeping its address.

    Only a strictly newer version triggers an update. With ``any_order``, so does an equal version
    received before the target's, which makes the result independent of merge order.
    """
    target_exprs = ["modified_on AS held_version", "(received_at, run_id) AS came"]
    should_update = is_later("modified_on", "held_version")
    if any_order:
        should_update |= expr(
            "modified_on <=> held_version AND (received_at, run_id) < came"
        )
    action = (
        when(isnull("held"), "insert").when(should_update, "update").otherwise("skip")
    )
    joined = _join_target(
        newest(staged.select(*VERSION_ARRIVAL_KEY, ADDRESS)), target, *target_exprs
    )
    return joined.select(*STAGED_BLOB_KEY, ADDRESS, action.alias("action"))


def plan_insert_missing(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Plan an insert for each staged blob's first arrival, or a skip if the target has the blob."""
    joined = _join_target(
        deduplicate_by_arrival(staged.select(*BLOB_KEY, *ARRIVAL_ORDER, ADDRESS)),
        target,
    )
    return joined.selectExpr(
        *STAGED_BLOB_KEY, ADDRESS, "if(held, 'skip', 'insert') AS action"
    )


def plan_overwrite(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Plan an upsert for each staged blob's last arrival, with the target row's creation time."""
    arrivals = staged.select(*BLOB_KEY, *ARRIVAL_ORDER, ADDRESS)
    latest = deduplicate_by_rank(
        arrivals, BLOB_KEY_ID_FIRST, struct(ARRIVAL_ORDER), choose=max_by
    )
    return _join_target(latest, target, "creation_time AS first_created").selectExpr(
        *STAGED_BLOB_KEY,
        ADDRESS,
        "if(held, 'update', 'insert') AS action",
        "first_created",
    )


def count_actions(actions: DataFrame) -> DataFrame:
    """Count each delivery's rows, in total and by ``action``."""
    return actions.groupBy(RUN_TABLE_KEY).agg(
        expr("count(*) AS staged_rows"),
        expr("count_if(action = 'insert') AS inserted"),
        expr("count_if(action = 'update') AS updated"),
        expr("count_if(action = 'skip') AS skipped"),
    )


def audit_deliveries(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the rows each delivery would insert, update and skip if merged in arrival order."""
    history = union_all(
        [target.select(VERSION_KEY), staged.select(VERSION_ARRIVAL_KEY).distinct()]
    )
    replayed = with_running_aggregates(
        history,
        BLOB_KEY_ID_FIRST,
        ARRIVAL_ORDER,
        earlier=sum_before(lit(1)),
        best=max_before("modified_on"),
    )
    action = (
        when(col("earlier") == 0, "insert")
        .when(is_later("modified_on", "best"), "update")
        .otherwise("skip")
    )
    return count_actions(
        replayed.filter("run_id IS NOT NULL").withColumn("action", action)
    )


def reconcile(merged: DataFrame, staged: DataFrame, sixteenths: int = 2) -> DataFrame:
    """Check that each table contains every staged blob at its latest staged version or newer.

    Names and contents are compared on a deterministic sample of ``sixteenths`` / 16 of the ids.
    """
    in_sample = expr(
        f"CAST(conv(left(md5(stream_id), 1), 16, 10) AS INT) < {sixteenths}"
    )
    sample = when(in_sample, struct("name", content_digest()))
    expected = newest(staged.select(*VERSION_ARRIVAL_KEY, sample.alias("sample")))
    actual = merged.withColumn("held_sample", sample).selectExpr(
        *BLOB_KEY, "true AS held", "modified_on AS held_version", "held_sample"
    )
    is_comparable = "held AND sample IS NOT NULL AND modified_on <=> held_version"
    return (
        expected.join(actual, BLOB_KEY_ID_FIRST, "full")
        .groupBy("table_name")
        .agg(
            expr("count(run_id) AS expected_rows"),
            expr("count(held) AS target_rows"),
            expr("count_if(held IS NULL) AS missing"),
            count_if(col("held") & is_later("modified_on", "held_version")).alias(
                "stale"
            ),
            expr(f"count_if({is_comparable}) AS sampled"),
            expr(
                f"count_if({is_comparable} AND NOT sample <=> held_sample) AS mismatched"
            ),
        )
        .withColumn("passed", expr("missing + stale + mismatched = 0"))
    )


def unmerged_rows(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each delivery's arrival time, row count and number of rows still to be merged."""
    existing = target.selectExpr(
        *BLOB_KEY, "true AS held", "modified_on AS held_version"
    )
    existing = existing.join(
        staged.select(BLOB_KEY_ID_FIRST).distinct(), BLOB_KEY_ID_FIRST, "left_semi"
    )
    is_unmerged = isnull("held") | is_later("modified_on", "held_version")
    return (
        skew_safe_join(
            staged.select(VERSION_ARRIVAL_KEY).distinct(), existing, BLOB_KEY_ID_FIRST
        )
        .groupBy(RUN_TABLE_KEY)
        .agg(
            expr("max(received_at) AS received_at"),
            expr("count(*) AS staged_rows"),
            count_if(is_unmerged).alias("unmerged_rows"),
        )
    )


def version_history(staged: DataFrame) -> DataFrame:
    """Number each blob's versions and add their first run, delivery count and superseded time."""
    delivered = staged.select(*VERSION_ARRIVAL_KEY, content_digest()).distinct()
    versions = delivered.groupBy(VERSION_KEY_ID_FIRST).agg(
        expr("min((received_at, run_id)).run_id AS first_run_id"),
        expr("count(*) AS deliveries"),
        expr("min(content_digest) <> max(content_digest) AS contents_differ"),
    )
    aggs = {"older": sum_before(lit(1)), "superseded_on": min_after("modified_on")}
    return with_running_aggregates(
        versions, BLOB_KEY_ID_FIRST, ["modified_on"], **aggs
    ).selectExpr(
        *BLOB_KEY,
        "CAST(older + 1 AS INT) AS version_number",
        "modified_on",
        "superseded_on",
        "first_run_id",
        "deliveries",
        "contents_differ",
    )


def get_names_after_merge(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the name and folder each blob would have after a latest-wins merge."""
    path_cols = ["parent_path_locator", "name"]
    versions = union_all(
        [
            target.select(*VERSION_KEY, *path_cols),
            staged.select(*VERSION_ARRIVAL_KEY, *path_cols),
        ]
    )
    return newest(versions).select(*BLOB_KEY, *path_cols)


def find_name_conflicts(df: DataFrame) -> DataFrame:
    """Find blobs with duplicate names (case-insensitive) within the same folder."""
    name_key = ["plain_name", "folder", "table_name"]
    normalized = checkpoint(df.filter("name IS NOT NULL")).selectExpr(
        "*", "coalesce(parent_path_locator, '') AS folder", "lower(name) AS plain_name"
    )
    duplicates = (
        normalized.groupBy(name_key)
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return skew_safe_join(normalized, duplicates, name_key, "inner").select(
        *df.columns, "group_size"
    )
