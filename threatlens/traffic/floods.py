"""Detect volumetric attacks from per-server request rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.times import add_seconds, floor_time
from threatlens.operators.lookback import rolling_aggregates
from threatlens.operators.runs import number_runs
from threatlens.sources.workspace import materialize


def detect_traffic_spikes(
    events: DataFrame,
    bucket_seconds: int = 10,
    n_buckets: int = 30,
    min_requests: int = 10,
    spike_factor: int = 2,
) -> DataFrame:
    """Flag spikes by comparing each server's requests per bucket with its mean over the previous ``n_buckets``.

    Empty buckets count as zero. The baseline is null until the data covers the full lookback period.
    """
    lookback_seconds = bucket_seconds * n_buckets
    counts = (
        events.filter(F.isnotnull("destination_ip"))
        .groupBy(
            "destination_ip",
            floor_time("received_at", bucket_seconds).alias("bucket_start"),
        )
        .agg(F.count("*").alias("n_requests"))
    )
    first_bucket = events.agg(floor_time(F.min("received_at"), bucket_seconds)).scalar()
    has_history = F.col("bucket_start") >= add_seconds(first_bucket, lookback_seconds)
    n_requests = F.col("n_requests")
    n_prior_requests = F.coalesce("n_before", F.lit(0))
    agg_specs = {"n_before": ("sum", "n_requests")}
    return rolling_aggregates(
        counts,
        ["destination_ip"],
        "bucket_start",
        lookback_seconds,
        agg_specs,
        closed="start",
    ).select(
        *counts.columns,
        F.when(has_history, n_prior_requests / n_buckets).alias("baseline"),
        (
            has_history
            & (n_requests >= min_requests)
            & (n_requests * n_buckets > n_prior_requests * spike_factor)
        ).alias("is_spike"),
    )


def detect_coordinated_attacks(
    scored_events: DataFrame,
    bucket_seconds: int = 10,
    min_threats: int = 3,
    min_sources: int = 2,
    min_threat_rate: float = 0.25,
) -> DataFrame:
    """Return one incident per run of consecutive buckets in which multiple source IPs attack the same server."""
    bucket_keys = ["destination_ip", "first_at"]
    attacker_counts = materialize(
        scored_events.filter(F.isnotnull("destination_ip"))
        .groupBy(
            "destination_ip",
            floor_time("received_at", bucket_seconds).alias("first_at"),
            F.expr("if(is_threat = 1, source_ip, NULL)").alias("attacker"),
        )
        .agg(F.count("*").alias("n_requests"), F.sum("is_threat").alias("n_threats"))
    )
    n_threats = F.col("n_in_bucket")
    attack_buckets = (
        attacker_counts.groupBy(*bucket_keys)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_threats").alias("n_in_bucket"),
            F.count("attacker").alias("n_sources"),
        )
        .filter(
            (n_threats >= min_threats)
            & (F.col("n_sources") >= min_sources)
            & (n_threats >= F.col("n_requests") * min_threat_rate)
        )
        .select(
            *bucket_keys,
            add_seconds("first_at", bucket_seconds).alias("last_at"),
            "n_in_bucket",
        )
    )
    return (
        attacker_counts.join(
            number_runs(attack_buckets, ["destination_ip"], 0, break_at_gap=False),
            bucket_keys,
        )
        .groupBy("destination_ip", "run_no")
        .agg(
            F.min("first_at").alias("wave_start"),
            F.max("last_at").alias("wave_end"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_threats").alias("n_threats"),
            F.count_distinct("attacker").alias("n_sources"),
            F.max("n_in_bucket").alias("peak_threats"),
        )
        .drop("run_no")
    )
