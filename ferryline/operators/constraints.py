"""Constraints on new rows in a tenant's file table. Any violation rejects the whole batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, format_string, lit

from ferryline.functions.paths import ancestor_paths
from ferryline.operators.error_rules import ErrorClassifier
from ferryline.operators.filters import union_all
from ferryline.operators.hierarchy import PARENT, PATH, orphans, get_parent_paths
from ferryline.operators.joins import skew_safe_join
from ferryline.operators.ordering import (
    with_running_aggregates,
    deduplicate_by_rank,
    sum_before,
)
from ferryline.operators.versions import find_name_conflicts
from ferryline.schemas import (
    BLOB_KEY,
    BLOB_KEY_ID_FIRST,
    TABLE_BATCH_KEY,
    TABLE_STEP_KEY,
)


@dataclass(frozen=True)
class Constraint:
    """A table constraint and the error reported when it is violated.

    ``offenders`` takes the incoming rows and the target, and returns the keys of violating rows.
    The two ``%s`` placeholders in ``message`` are the row's ``stream_id`` and ``table_name``.
    """

    error_number: int
    message: str
    offenders: Callable[[DataFrame, DataFrame], DataFrame]


def _find_orphan_keys(incoming: DataFrame, target: DataFrame) -> DataFrame:
    return orphans(incoming, target, ["table_name"])


def _find_duplicate_name_keys(incoming: DataFrame, target: DataFrame) -> DataFrame:
    columns = [*BLOB_KEY, PARENT, "name"]
    folder = expr(f"coalesce({PARENT}, '') AS folder")
    join_keys = ["folder", "table_name"]
    folders = incoming.select(folder, "table_name").distinct()
    siblings = skew_safe_join(
        target.select(*columns, folder), folders, join_keys, "left_semi"
    )
    unchanged_siblings = siblings.select(columns).join(
        incoming, BLOB_KEY_ID_FIRST, "left_anti"
    )
    return find_name_conflicts(unchanged_siblings.unionByName(incoming.select(columns)))


PARENT_FOREIGN_KEY = Constraint(
    547, "Folder of '%s' is absent from '%s'.", _find_orphan_keys
)
UNIQUE_NAME = Constraint(
    2627, "Name of '%s' is already stored in '%s'.", _find_duplicate_name_keys
)


def find_rejected_batches(
    batched_rows: DataFrame,
    target: DataFrame,
    constraints: Sequence[Constraint],
    classifier: ErrorClassifier,
) -> DataFrame:
    """Return one classified error per batch with a violation, prioritizing fatal errors."""
    violations = union_all(
        constraint.offenders(batched_rows, target).select(
            *BLOB_KEY,
            lit(constraint.error_number).alias("error_number"),
            format_string(constraint.message, "stream_id", "table_name").alias(
                "error_message"
            ),
        )
        for constraint in constraints
    )
    errors = classifier.classify(
        violations.join(
            batched_rows.select(*TABLE_BATCH_KEY, "stream_id"), BLOB_KEY_ID_FIRST
        )
    )
    most_severe_errors = deduplicate_by_rank(
        errors, TABLE_BATCH_KEY, expr("(NOT is_fatal, error_number, stream_id)")
    )
    return most_severe_errors.withColumnRenamed("stream_id", "source_key")


def mark_withheld(batched_rows: DataFrame, rejected_batches: DataFrame) -> DataFrame:
    """Add a ``withheld`` flag that is true for rows in rejected batches and their descendants."""
    flagged_rows = batched_rows.join(
        rejected_batches.selectExpr(*TABLE_BATCH_KEY, "true AS refused"),
        TABLE_BATCH_KEY,
        "left",
    )
    ancestors = get_parent_paths(batched_rows, ["table_name"]).withColumn(
        PATH, explode(ancestor_paths(PARENT))
    )
    rejected_paths = flagged_rows.filter("refused").select("table_name", PATH)
    blocked_parents = skew_safe_join(
        ancestors, rejected_paths, [PATH, "table_name"], "left_semi"
    )
    blocked_parents = blocked_parents.selectExpr(
        "table_name", PARENT, "true AS cut_off"
    ).distinct()
    return skew_safe_join(
        flagged_rows, blocked_parents, [PARENT, "table_name"]
    ).selectExpr(*batched_rows.columns, "coalesce(refused, cut_off, false) AS withheld")


def build_incomplete_step_logs(
    flagged_rows: DataFrame, rejected_batches: DataFrame
) -> DataFrame:
    """Build a progress log row for every batch of each step that has withheld rows."""
    batches = (
        flagged_rows.groupBy(TABLE_BATCH_KEY)
        .agg(expr("count_if(NOT withheld) AS stored"))
        .join(
            flagged_rows.filter("withheld").select(TABLE_STEP_KEY).distinct(),
            TABLE_STEP_KEY,
            "left_semi",
        )
        .join(
            rejected_batches.select(*TABLE_BATCH_KEY, "error_message"),
            TABLE_BATCH_KEY,
            "left",
        )
    )
    running_totals = with_running_aggregates(
        batches, TABLE_STEP_KEY, ["batch_number"], before=sum_before("stored")
    )
    return running_totals.selectExpr(
        *TABLE_BATCH_KEY,
        "if(error_message IS NULL, 'InProgress', 'Error') AS status",
        "stored AS rows_processed",
        "before + stored AS total_rows_processed",
        "error_message",
    )
