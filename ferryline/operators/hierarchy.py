"""Folder hierarchy operators: parents, ancestors, orphans and totals at any depth, without loops.

A blob's path encodes all its ancestors, so a single join resolves them. Children are first
deduplicated by parent path, so even a very large folder contributes only one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
)

from ferryline.frames import checkpoint
from ferryline.functions.content import size_bytes
from ferryline.functions.paths import depth, ancestor_paths
from ferryline.operators.joins import skew_safe_join
from ferryline.operators.ordering import deduplicate_by_rank, with_row_numbers
from ferryline.schemas import RUN_TABLE_KEY, STAGED_BLOB_KEY

PATH = "path_locator"
PARENT = "parent_path_locator"
MAX_NAME_BYTES = 255


def get_parent_paths(rows: DataFrame, tree_key: Sequence[str]) -> DataFrame:
    """Return the distinct non-null parent paths in each tree, as identified by ``tree_key``."""
    return rows.filter(f"{PARENT} IS NOT NULL").select(PARENT, *tree_key).distinct()


def key_as_parents(
    rows: DataFrame, tree_key: Sequence[str], *columns: str
) -> DataFrame:
    """Alias each row's path as the parent path so that its children can join to it."""
    return rows.selectExpr(*tree_key, f"{PATH} AS {PARENT}", *columns)


def with_parent(blobs: DataFrame) -> DataFrame:
    """Add ``parent_id`` and ``parent_name`` to source blobs, or nulls if no parent is found."""
    tree_key = ["source_table"]
    join_key = [PARENT, "source_table"]
    parents = key_as_parents(
        blobs, tree_key, "stream_id AS parent_id", "name AS parent_name"
    )
    return skew_safe_join(
        blobs,
        parents.join(get_parent_paths(blobs, tree_key), join_key, "left_semi"),
        join_key,
    )


def with_ancestor_chain(
    df: DataFrame,
    nodes: DataFrame,
    tree_key: Sequence[str],
    node_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``chain``, an array of each row's ancestors, nearest first. Input rows must be distinct.

    A chain ends at a root or just below a missing folder. Rows whose direct parent is missing are
    dropped. Each element has a zero-based ``height``, ``is_root`` and the ancestor's ``node_cols``.
    """
    df, join_key = checkpoint(df), [PATH, *tree_key]
    exploded = df.select("*", posexplode(ancestor_paths(PARENT)).alias("height", PATH))
    folders = nodes.selectExpr(*join_key, f"{PARENT} IS NULL AS is_root", *node_cols)
    ancestors = skew_safe_join(
        exploded,
        folders.join(exploded.select(join_key).distinct(), join_key, "left_semi"),
        join_key,
        "inner",
    )
    # The collected array is bounded by path depth: at most one element per path segment.
    chains = ancestors.groupBy(df.columns).agg(
        sort_array(collect_list(struct("height", "is_root", *node_cols))).alias("chain")
    )
    contiguous_chain = "filter(chain, (link, index) -> link.height = index)"
    chain_length = (
        "coalesce(nullif(array_position(chain.is_root, true), 0), size(chain))"
    )
    return (
        chains.filter("chain[0].height = 0")
        .withColumn("chain", expr(contiguous_chain))
        .withColumn("chain", expr(f"slice(chain, 1, CAST({chain_length} AS INT))"))
    )


def readable_paths(blobs: DataFrame) -> DataFrame:
    """Return each blob's full path as shown in a file share, and the topmost blob on that path."""
    tree_key = ["source_table"]
    folder_paths = with_ancestor_chain(
        get_parent_paths(blobs, tree_key), blobs, tree_key, ["stream_id", "name"]
    ).selectExpr(
        *tree_key,
        PARENT,
        "array_join(reverse(chain.name), '/', '') AS folder_path",
        "size(chain) AS folders",
        "try_element_at(chain, -1).stream_id AS top_folder",
        "try_element_at(chain, -1).is_root AS reaches_root",
    )
    blob_names = blobs.select("stream_id", "name", *tree_key, PARENT)
    return skew_safe_join(blob_names, folder_paths, [PARENT, *tree_key]).selectExpr(
        "stream_id",
        "concat_ws('/', folder_path, coalesce(name, '')) AS full_path",
        "coalesce(folders, 0) + 1 AS chain_length",
        "coalesce(top_folder, stream_id) AS top_id",
        f"coalesce(reaches_root, {PARENT} IS NULL) AS is_rooted",
    )


def with_relative_paths(target: DataFrame) -> DataFrame:
    """Add ``relative_path``, the path in the table's file share, to target blobs without contents.

    Blobs whose parent folder is missing go at the top level. A blob is ``renamed`` to its id if its
    name is not a valid file name or collides, case-insensitively, with a sibling's name or id.
    """
    tree_key = ["table_name"]
    parent_key = [PARENT, "table_name"]
    folders = key_as_parents(
        target.filter("is_directory"), tree_key, "true AS has_folder"
    ).distinct()
    folder = expr(f"if(has_folder, {PARENT}, '')")
    with_folder = checkpoint(
        skew_safe_join(target, folders, parent_key).withColumn("folder", folder)
    )
    collision_key = ["label", "folder", "table_name"]
    labels = with_folder.withColumn(
        "label", expr("explode(array_distinct(array(lower(name), lower(stream_id))))")
    )
    collisions = (
        labels.dropna(subset="label").groupBy(collision_key).count().filter("count > 1")
    )
    is_valid_name = (
        f"name NOT IN ('', '.', '..') AND octet_length(name) <= {MAX_NAME_BYTES}"
        " AND NOT contains(name, '/') AND NOT contains(name, chr(0)) AND count IS NULL"
    )
    resolved = skew_safe_join(
        with_folder.withColumn("label", lower("name")), collisions, collision_key
    )
    resolved = resolved.withColumn("renamed", expr(f"({is_valid_name}) IS NOT TRUE"))
    resolved = checkpoint(
        resolved.selectExpr(
            *target.columns, "renamed", "if(renamed, stream_id, name) AS taken"
        )
    )

    nodes = deduplicate_by_rank(
        resolved.filter("is_directory"), [PATH, *tree_key], col("stream_id")
    )
    folder_paths = with_ancestor_chain(
        get_parent_paths(resolved, tree_key), nodes, tree_key, ["taken"]
    ).selectExpr(*parent_key, "array_join(reverse(chain.taken), '/') AS folder_path")
    return skew_safe_join(resolved, folder_paths, parent_key).selectExpr(
        *target.columns,
        "renamed",
        "concat_ws('/', folder_path, taken) AS relative_path",
    )


def folder_totals(blobs: DataFrame) -> DataFrame:
    """Compute the file count, folder count, total bytes and depth of each folder's subtree."""
    child_totals = (
        blobs.filter(f"{PARENT} IS NOT NULL")
        .groupBy("source_table", PARENT)
        .agg(
            expr("count_if(NOT is_directory) AS file_count"),
            expr("count_if(is_directory) AS folder_count"),
            F.sum(size_bytes()).alias("total_bytes"),
        )
    )
    sum_cols = ["file_count", "folder_count", "total_bytes"]
    subtree_totals = (
        with_ancestor_chain(child_totals, blobs, ["source_table"], ["stream_id"])
        .select(inline("chain"), *sum_cols)
        .groupBy("stream_id")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            expr("max(height) + 1 AS levels_below"),
        )
    )
    folders = blobs.filter("is_directory").select("stream_id", "source_table")
    return folders.join(subtree_totals, "stream_id", "left").fillna(0)


def load_order(staged: DataFrame) -> DataFrame:
    """Number staged rows per run and table so that every folder precedes its contents."""
    rows = staged.select(*STAGED_BLOB_KEY, depth().alias("depth"), "step").distinct()
    return with_row_numbers(
        rows, RUN_TABLE_KEY, ["depth", "step", "stream_id"], "load_position"
    )


def orphans(
    rows: DataFrame, target: DataFrame, delivery: Sequence[str] = RUN_TABLE_KEY
) -> DataFrame:
    """Find rows whose parent is in neither their delivery nor the target, with sibling counts."""
    table_key = ["table_name"]
    table_parent_key = [PARENT, "table_name"]
    delivery_parent_key = [PARENT, *delivery]
    rows = checkpoint(rows.select("stream_id", PATH, *delivery_parent_key).distinct())
    parents_not_in_target = get_parent_paths(rows, table_key).join(
        key_as_parents(target, table_key), table_parent_key, "left_anti"
    )
    candidates = checkpoint(
        skew_safe_join(
            rows.drop(PATH), parents_not_in_target, table_parent_key, "left_semi"
        )
    )
    missing_parents = (
        candidates.groupBy(delivery_parent_key)
        .agg(count("*").alias("siblings"))
        .join(
            key_as_parents(rows, delivery).distinct(), delivery_parent_key, "left_anti"
        )
    )
    orphan_rows = skew_safe_join(
        candidates, missing_parents, delivery_parent_key, "inner"
    )
    return orphan_rows.select(*delivery, "stream_id", PARENT, "siblings")


def load_waves(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Assign each staged row a load ``wave``, or flag it as permanently ``blocked``.

    Roots and rows whose parent is in the target are wave 1, their staged children wave 2, etc.
    """
    table_key = ["table_name"]
    join_key = [PARENT, "table_name"]
    existing_parents = get_parent_paths(staged, table_key).join(
        key_as_parents(target, table_key), join_key, "left_semi"
    )
    staged_paths = staged.select(*STAGED_BLOB_KEY, PATH, PARENT).distinct()
    flagged = skew_safe_join(
        staged_paths, existing_parents.withColumn("held", lit(True)), join_key
    )
    # A row whose parent is already in the target has no dependency, so treat it as a root.
    rows = checkpoint(
        flagged.withColumn(PARENT, expr(f"if(held, NULL, {PARENT})")).drop("held")
    )
    nodes = rows.groupBy(PATH, *RUN_TABLE_KEY).agg(
        expr(f"if(bool_or({PARENT} IS NULL), NULL, max({PARENT})) AS {PARENT}")
    )
    waves = (
        with_ancestor_chain(get_parent_paths(rows, RUN_TABLE_KEY), nodes, RUN_TABLE_KEY)
        .filter("try_element_at(chain, -1).is_root")
        .selectExpr(*RUN_TABLE_KEY, PARENT, "size(chain) + 1 AS later_wave")
    )
    return (
        skew_safe_join(rows, waves, [PARENT, *RUN_TABLE_KEY])
        .selectExpr(*STAGED_BLOB_KEY, f"if({PARENT} IS NULL, 1, later_wave) AS wave")
        .withColumn("blocked", isnull("wave"))
    )
