"""Select the blobs an extract copies to each table and assign them to copy steps.

Selection uses only keys and paths. Each row keeps its blob's address so that the contents can be
fetched last.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, isnull, lit, when

from ferryline.frames import checkpoint, checkpoint_with_metrics
from ferryline.functions.times import is_later
from ferryline.operators.contents import ADDRESS
from ferryline.operators.filters import union_all
from ferryline.operators.hierarchy import PARENT, PATH, with_ancestor_chain
from ferryline.schemas import (
    BLOB_KEY,
    BLOB_KEY_ID_FIRST,
    CHILDREN_STEP,
    PARENTS_STEP,
    ROOTS_STEP,
)

# Takes the eligible rows and the source blobs; returns rows with a table_name and a stream_id.
Selector = Callable[[DataFrame, DataFrame], DataFrame]


def _select_locations(blobs: DataFrame) -> DataFrame:
    """Select each blob's key and hierarchy paths, plus its file address if available."""
    return blobs.select(
        "stream_id", "source_table", PATH, PARENT, *{ADDRESS} & set(blobs.columns)
    )


def find_eligible_blobs(changes: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return one row per table and changed blob with its paths, latest change time and min unit."""
    changed = changes.groupBy(*BLOB_KEY_ID_FIRST, "source_table").agg(
        expr("max(changed_at) AS modified_on"),
        expr("min(business_unit) AS business_unit"),
    )
    matched = _select_locations(blobs).join(
        checkpoint_with_metrics(changed).side, ["stream_id", "source_table"]
    )
    return matched.withColumn("distance", lit(0))


def eligible_roots(eligible: DataFrame, _blobs: DataFrame) -> DataFrame:
    """Select changed blobs that have no parent (the default for step 1)."""
    return eligible.filter(f"{PARENT} IS NULL")


def eligible_children(eligible: DataFrame, _blobs: DataFrame) -> DataFrame:
    """Select changed blobs that have a parent (the default for step 3)."""
    return eligible.filter(f"{PARENT} IS NOT NULL")


def direct_parents(rows: DataFrame, blobs: DataFrame) -> DataFrame:
    """Select the direct parent folders of ``rows``, regardless of owner (the default for step 2).

    Each folder includes the count and minimum business unit of its children in ``rows``. The
    result can be passed back in to select the next level up.
    """
    folders = _get_required_folders(rows).withColumnRenamed(PARENT, PATH)
    return _select_locations(blobs).join(
        checkpoint_with_metrics(folders).side, [PATH, "source_table"]
    )


def all_ancestors(rows: DataFrame, blobs: DataFrame) -> DataFrame:
    """Select every ancestor folder with its ``distance``. Use as step 2 to avoid orphans."""
    chains = with_ancestor_chain(
        _get_required_folders(rows), blobs, ["source_table"], ["stream_id", ADDRESS]
    )
    return chains.select(
        "table_name", "business_unit", "distance", inline("chain")
    ).selectExpr(*BLOB_KEY, ADDRESS, "business_unit", "distance + height AS distance")


def _get_required_folders(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(f"{PARENT} IS NOT NULL")
        .groupBy(PARENT, "table_name", "source_table")
        .agg(
            expr("min(business_unit) AS business_unit"),
            expr("count(*) AS eligible_children"),
            expr("min(distance) + 1 AS distance"),
        )
    )


@dataclass(frozen=True)
class Steps:
    """Row selectors for the copy steps. All can be overridden, and step 2 also per table."""

    roots: Selector = eligible_roots
    parents: Selector = direct_parents
    children: Selector = eligible_children
    parents_by_table: Mapping[str, Selector] = field(default_factory=dict)

    @property
    def follow_changes(self) -> bool:
        """Whether the selectors are known to return rows only for tables with changed blobs."""
        uses_defaults = (self.roots, self.children) == (
            eligible_roots,
            eligible_children,
        )
        parent_selectors = [self.parents, *self.parents_by_table.values()]
        return uses_defaults and all(
            fn in (direct_parents, all_ancestors) for fn in parent_selectors
        )

    def candidates(self, eligible: DataFrame, blobs: DataFrame) -> DataFrame:
        """Return the candidate rows for each step. A blob can appear in several steps."""
        eligible = checkpoint(eligible)
        table_col = col("table_name")
        without_override = eligible.filter(~table_col.isin(list(self.parents_by_table)))
        selections = [
            (ROOTS_STEP, self.roots(eligible, blobs)),
            (PARENTS_STEP, self.parents(without_override, blobs)),
            (CHILDREN_STEP, self.children(eligible, blobs)),
        ]
        for name, selector in self.parents_by_table.items():
            selections.append(
                (PARENTS_STEP, selector(eligible.filter(table_col == name), blobs))
            )
        if (self.roots, self.children) != (eligible_roots, eligible_children):
            # Preserve a changed folder's change time even if it is only selected as a parent.
            selections.append((None, eligible))
        return union_all(
            _as_step_candidates(step, rows, blobs) for step, rows in selections
        )


def _as_step_candidates(
    step: int | None, rows: DataFrame, blobs: DataFrame
) -> DataFrame:
    if ADDRESS not in rows.columns:
        rows = rows.join(blobs.select("stream_id", ADDRESS), "stream_id")
    candidate_columns = (*BLOB_KEY, ADDRESS, "modified_on", "business_unit", "distance")
    columns = [column for column in candidate_columns if column in rows.columns]
    return rows.select(*columns, lit(step).cast("int").alias("step"))


def skip_finished_steps(candidates: DataFrame, finished_steps: DataFrame) -> DataFrame:
    """Null out ``step`` for finished (table_name, step) pairs so later steps can copy the blobs."""
    done_flags = finished_steps.withColumn("done", lit(True))
    flagged = candidates.join(done_flags, ["table_name", "step"], "left")
    return flagged.withColumn("step", expr("if(done, NULL, step)")).drop("done")


def deduplicate_by_lowest_step(candidates: DataFrame) -> DataFrame:
    """Return one row per table and blob, assigned to the earliest step that selects it."""
    return (
        candidates.groupBy(BLOB_KEY_ID_FIRST)
        .agg(
            expr("min(step) AS step"),
            expr(f"min({ADDRESS}) AS {ADDRESS}"),
            expr("max(modified_on) AS modified_on"),
            expr("min(distance) AS distance"),
            expr(
                f"min(business_unit) FILTER (WHERE step = {PARENTS_STEP}) AS business_unit"
            ),
        )
        .filter("step IS NOT NULL")
    )


def plan_upserts(
    selected: DataFrame, target: DataFrame, refresh_configs: DataFrame | None
) -> DataFrame:
    """Drop rows already in the target and set ``action`` to insert or update on the rest.

    If ``refresh_configs`` is given, keep newer versions for tables with ``include_updates`` set.
    """
    if refresh_configs is None:
        missing = selected.join(target.select(BLOB_KEY), BLOB_KEY_ID_FIRST, "left_anti")
        return missing.withColumn("action", lit("insert"))
    existing = target.selectExpr(
        *BLOB_KEY, "true AS held", "modified_on AS held_version"
    )
    should_update = col("include_updates") & is_later("modified_on", "held_version")
    return (
        selected.join(existing, BLOB_KEY_ID_FIRST, "left")
        .join(refresh_configs.select("table_name", "include_updates"), "table_name")
        .withColumn(
            "action", when(isnull("held"), "insert").when(should_update, "update")
        )
        .filter("action IS NOT NULL")
        .drop("held", "held_version", "include_updates")
    )


def with_tenant_and_source(selected: DataFrame, tables: DataFrame) -> DataFrame:
    """Filter the selected rows to ``tables`` and add ``tenant`` and ``source_table``."""
    table_lookup = tables.selectExpr(
        "table_name", "source_table", "target_database AS tenant"
    )
    return selected.join(table_lookup, "table_name")
