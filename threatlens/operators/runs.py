"""Gaps-and-islands operators for sessionizing events and finding consecutive integer ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.times import MICROS_PER_SECOND, micros_between

CHUNK_BITS = 16


def number_runs(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, break_at_gap: bool
) -> DataFrame:
    """Add a 1-based ``run_no`` per key to non-overlapping spans from ``first_at`` to ``last_at``.

    A gap longer than ``gap_seconds`` starts a new run; ``break_at_gap`` makes the threshold inclusive.
    Callers pre-aggregate events to one span per key and time bucket of ``gap_seconds``, since a run
    cannot break within such a bucket. The window then holds one row per bucket rather than per
    event, even for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    gap = micros_between(F.lag("last_at").over(window), "first_at")
    threshold = gap_seconds * MICROS_PER_SECOND
    return (
        spans.withColumn(
            "_is_break", gap >= threshold if break_at_gap else gap > threshold
        )
        .withColumn("run_no", F.count_if("_is_break").over(window) + 1)
        .drop("_is_break")
    )


def consecutive_ranges(df: DataFrame, column: str) -> DataFrame:
    """Collapse distinct integers below 2**32 into maximal consecutive ranges from ``first`` to ``last``.

    Ranges are first found within chunks of 65,536 integers. Only ranges touching a chunk boundary can
    extend into another chunk, so the final merge group holds at most 131,072 of them.
    """
    chunk_size = 2**CHUNK_BITS
    unit_ranges = df.selectExpr(f"`{column}` AS first", f"`{column}` AS last")
    chunk_ranges = _merge_adjacent_ranges(
        unit_ranges.withColumn("_group", F.shiftright("first", CHUNK_BITS))
    )
    merge_group = F.expr(
        f"if(first % {chunk_size} = 0 OR (last + 1) % {chunk_size} = 0, -1, first)"
    )
    return _merge_adjacent_ranges(chunk_ranges.withColumn("_group", merge_group))


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    # Adjacent ranges have the same number of missing integers before them.
    window = Window.partitionBy("_group").orderBy("first")
    n_missing = F.col("last") - F.sum(F.expr("last - first + 1")).over(window)
    return (
        ranges.withColumn("_n_missing", n_missing)
        .groupBy("_group", "_n_missing")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("first", "last")
    )
