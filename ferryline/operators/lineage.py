"""Trace target blobs back to the runs whose windows covered their change times.

A Full run's window covers nearly every blob in its table, so a segment tree replaces a range join.
Window bounds divide each table's timeline into numbered *slots*. A window's slot range decomposes
into a few aligned *segments* (the ``stretch`` column) with power-of-two sizes, and a slot belongs
to one segment of each size. Windows are aggregated by segment, and each slot sums its segments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ferryline.frames import checkpoint
from ferryline.operators.filters import union_all
from ferryline.operators.joins import skew_safe_join
from ferryline.operators.ordering import with_running_aggregates, sum_before
from ferryline.schemas import CHILDREN_STEP, VERSION_KEY

_SEGMENT_KEY = ["table_name", "level", "stretch"]


def trace_versions(target: DataFrame, steps: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the completed windows covering each target blob version and find the first to finish."""
    bounds = steps.filter(
        f"step_number = {CHILDREN_STEP} AND status = 'Completed' AND window_start < window_end"
    ).selectExpr(
        "table_name",
        "(batch_completed_at, run_id, batch_number) AS finish",
        "explode(array(window_start, window_end)) AS modified_on",
    )
    # On equal timestamps versions sort before bounds, making starts exclusive and ends inclusive.
    timeline = union_all([target.select(VERSION_KEY), bounds])
    order = ["modified_on", "finish", "stream_id"]
    is_bound = expr("int(finish IS NOT NULL)")
    with_slots = checkpoint(
        with_running_aggregates(
            timeline, ["table_name"], order, slot=sum_before(is_bound)
        )
    )
    versions = with_slots.filter("finish IS NULL").drop("finish")

    slots = versions.select("table_name", "slot").filter("slot > 0").distinct()
    slot_segments = slots.selectExpr(
        "*", "explode(sequence(0, int(log2(slot)) + 1)) AS level"
    )
    slot_segments = slot_segments.withColumn("stretch", expr("shiftright(slot, level)"))
    slot_coverage = (
        skew_safe_join(
            slot_segments,
            _aggregate_by_segment(with_slots.filter("finish IS NOT NULL")),
            _SEGMENT_KEY,
            "inner",
        )
        .groupBy("table_name", "slot")
        .agg(F.sum("windows").alias("windows"), F.min("finish").alias("finish"))
        .select("table_name", "slot", "windows", "finish.*")
    )
    coverage_with_runs = skew_safe_join(
        slot_coverage, runs.select("run_id", "run_type", "requested_by"), ["run_id"]
    )
    return skew_safe_join(
        versions, coverage_with_runs, ["table_name", "slot"]
    ).selectExpr(
        *VERSION_KEY,
        "zeroifnull(windows) AS covering_windows",
        "run_id AS first_run_id",
        "batch_completed_at AS finished_at",
        "run_type",
        "requested_by",
    )


def _aggregate_by_segment(bounds: DataFrame) -> DataFrame:
    """Compute the window count and earliest finish for each segment of ``2 ** level`` slots."""
    return (
        bounds.groupBy("table_name", "finish")
        .agg(F.min("slot").alias("after"), F.max("slot").alias("through"))
        .selectExpr(
            "*", "explode(sequence(0, int(log2(through - after)) + 1)) AS level"
        )
        .selectExpr(
            "*",
            "shiftright(after, level) + 1 AS low",
            "shiftright(through + 1, level) - 1 AS high",
        )
        .filter("low <= high")
        # Keep only unpaired boundary segments; the rest merge pairwise into the next level.
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 0, high, NULL))) AS stretch",
        )
        .filter("stretch IS NOT NULL")
        .groupBy(_SEGMENT_KEY)
        .agg(count("*").alias("windows"), F.min("finish").alias("finish"))
    )
