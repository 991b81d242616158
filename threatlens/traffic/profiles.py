"""Summaries of scored traffic by source IP, subnet and route."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.detection.scoring import filter_blockable_threats
from threatlens.functions.addresses import format_cidr, ipv4_number, network_size
from threatlens.functions.requests import route_of, total_bytes
from threatlens.functions.times import floor_time
from threatlens.operators.keyed import null_safe_join
from threatlens.operators.quantiles import exact_quantiles
from threatlens.sources.workspace import materialize


def build_source_profiles(scored_events: DataFrame) -> DataFrame:
    """Summarize traffic and threat history per source IP. ``top_path`` is the IP's most requested path."""
    events_with_ip = scored_events.filter(F.isnotnull("source_ip"))
    totals = events_with_ip.groupBy("source_ip").agg(
        F.count("*").alias("n_requests"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.sum("is_error").alias("n_errors"),
        total_bytes().alias("total_bytes"),
        F.count_distinct("user_agent").alias("n_agents"),
        F.sum("is_threat").alias("n_threats"),
        F.max("ml_score").alias("max_score"),
    )
    path_stats = (
        events_with_ip.filter(F.isnotnull("url_path"))
        .groupBy("source_ip", "url_path")
        .count()
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("n_paths"),
            F.expr("min(struct(-count, url_path)).url_path").alias("top_path"),
        )
    )
    return totals.join(path_stats, "source_ip", "left").selectExpr(
        "source_ip",
        "n_requests",
        "first_seen",
        "last_seen",
        "n_errors",
        "total_bytes",
        "coalesce(n_paths, 0) AS n_paths",
        "n_agents",
        "top_path",
        "n_threats",
        "max_score",
    )


def build_endpoint_report(scored_events: DataFrame) -> DataFrame:
    """Aggregate requests, errors, threats, bytes and exact latency percentiles per HTTP method and route."""
    keys = ["http_method", "route"]
    events_with_route = scored_events.withColumn("route", route_of())
    totals = events_with_route.groupBy(*keys).agg(
        F.count("*").alias("n_requests"),
        F.sum("is_error").alias("n_errors"),
        F.sum("is_threat").alias("n_threats"),
        F.expr("count(DISTINCT if(is_threat = 1, source_ip, NULL))").alias(
            "n_threat_sources"
        ),
        total_bytes().alias("total_bytes"),
    )
    latency_percentiles = exact_quantiles(
        events_with_route,
        keys,
        "latency_ms",
        {"p50_latency_ms": 50, "p99_latency_ms": 99},
    )
    return null_safe_join(totals, latency_percentiles, keys, "left")


def rank_top_threat_sources(
    scored_events: DataFrame, top_n: int = 10, period_seconds: int = 300
) -> DataFrame:
    """Return the ``top_n`` source IPs by threat count in each period, breaking ties by highest score.

    Spark also applies the rank limit before the shuffle, so no single task receives all of a period's IPs.
    """
    threat_counts = materialize(
        filter_blockable_threats(scored_events)
        .groupBy(
            floor_time("received_at", period_seconds).alias("period_start"), "source_ip"
        )
        .agg(F.count("*").alias("n_threats"), F.max("ml_score").alias("max_score"))
    )
    period_totals = threat_counts.groupBy("period_start").agg(
        F.sum("n_threats").alias("n_in_period")
    )
    rank_window = Window.partitionBy("period_start").orderBy(
        F.desc("n_threats"), F.desc("max_score"), "source_ip"
    )
    return (
        threat_counts.withColumn("offender_rank", F.row_number().over(rank_window))
        .filter(F.col("offender_rank") <= top_n)
        .join(period_totals, "period_start")
        .selectExpr(
            "period_start",
            "offender_rank",
            "source_ip",
            "n_threats",
            "max_score",
            "n_threats / n_in_period AS share_of_threats",
        )
    )


def aggregate_by_subnet(
    scored_events: DataFrame, prefix_lengths: Sequence[int] = (24, 16, 8, 0)
) -> DataFrame:
    """Aggregate traffic and threats per IPv4 subnet. Pre-aggregating by source IP avoids distinct counts."""
    source_stats = (
        scored_events.groupBy("source_ip")
        .agg(F.count("*").alias("n_requests"), F.sum("is_threat").alias("n_threats"))
        .withColumn("address", ipv4_number("source_ip"))
    )
    subnet_structs = (
        F.struct(
            F.lit(length).alias("prefix_length"),
            (F.col("address") - F.col("address") % network_size(F.lit(length))).alias(
                "first_address"
            ),
        )
        for length in prefix_lengths
    )
    return (
        source_stats.select(
            "n_requests", "n_threats", F.inline(F.array(*subnet_structs))
        )
        .filter(F.isnotnull("first_address"))
        .groupBy("first_address", "prefix_length")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.count("*").alias("n_sources"),
            F.sum("n_threats").alias("n_threats"),
            F.count_if(F.col("n_threats") > 0).alias("n_flagged_sources"),
            (F.sum("n_threats") / F.sum("n_requests")).alias("threat_rate"),
        )
        .select(format_cidr("first_address", "prefix_length").alias("cidr"), "*")
        .drop("first_address")
    )
