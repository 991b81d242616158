"""Approximate traffic statistics from mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.times import floor_time

# 2**14 registers: at most about 16 kB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14

# Quantile estimates have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Tracking this many items keeps a frequent value's count error below 0.05% of the total row count.
MAX_TRACKED_ITEMS = 6_000
MERGE_GROUPS = 512


def build_source_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of source IPs per server and minute."""
    # Hash the IP first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("source_ip"), HLL_PRECISION)
    return (
        events.dropna(subset=["source_ip", "destination_ip"])
        .groupBy("destination_ip", floor_time("received_at", 60).alias("minute"))
        .agg(
            F.count("*").alias("n_requests"),
            F.min("received_at").alias("first_seen"),
            sketch.alias("sketch"),
        )
    )


def estimate_distinct_sources(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct source IPs per server at the ``minute``, ``hour`` and ``all`` grains."""
    return (
        sketches.withColumns(
            {"hour": floor_time("minute", 3600), "all": F.expr("timestamp(NULL)")}
        )
        .unpivot(
            ["destination_ip", "n_requests", "first_seen", "sketch"],
            ["minute", "hour", "all"],
            "grain",
            "period",
        )
        .groupBy("destination_ip", "grain", "period")
        .agg(
            F.coalesce("period", F.min("first_seen")).alias("period_start"),
            F.sum("n_requests").alias("n_requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_sources"),
        )
        .drop("period")
    )


def estimate_service_quantiles(
    events: DataFrame,
    metrics: Sequence[str] = ("latency_ms", "response_size"),
    period_seconds: int = 300,
) -> DataFrame:
    """Estimate percentiles of each metric per server and period."""
    summary_exprs = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(metric).alias("n_values"),
            F.percentile_approx(
                metric, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for metric in metrics
    )
    return (
        events.groupBy(
            "destination_ip",
            floor_time("received_at", period_seconds).alias("period_start"),
        )
        .agg(F.array(*summary_exprs).alias("summaries"))
        .select("destination_ip", "period_start", F.inline("summaries"))
        .filter("n_values > 0")
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = ("source_ip", "url_path", "user_agent"),
    min_share: float = 0.0045,
) -> DataFrame:
    """Return the values whose estimated share of a field's non-null values is at least ``min_share``.

    Each task keeps one frequent-items sketch per field, regardless of cardinality. The sketches
    are merged in two stages so that no single task receives a sketch from every partition.
    """
    merge_group = F.pmod(F.spark_partition_id(), MERGE_GROUPS).alias("group")
    sketch_exprs = (
        f"approx_top_k_accumulate({name}, {MAX_TRACKED_ITEMS}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in fields
    )
    count_exprs = (f"count({name}) AS n_{name}" for name in fields)
    partial_sketches = (
        events.select(merge_group, *fields)
        .groupBy("group")
        .agg(*map(F.expr, (*sketch_exprs, *count_exprs)))
    )

    top_k = 2 * math.ceil(1 / min_share)
    summary_exprs = (
        f"struct('{name}' AS field_name, sum(n_{name}) AS n_total,"
        f" approx_top_k_estimate(approx_top_k_combine({name}, {MAX_TRACKED_ITEMS}), {top_k}) AS top)"
        for name in fields
    )
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.array(*map(F.expr, summary_exprs)).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "field_name",
            F.inline("top").alias("field_value", "approx_count"),
            "n_total",
        )
        .filter(F.col("approx_count") >= F.col("n_total") * min_share)
    )
