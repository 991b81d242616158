"""Detect brute-force login attempts and potentially compromised logins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.requests import UNAUTHORIZED, is_login
from threatlens.functions.times import floor_time
from threatlens.operators.lookback import rolling_aggregates
from threatlens.operators.runs import number_runs


def brute_force_bursts(
    events: DataFrame, max_gap_seconds: int = 30, min_failures: int = 5
) -> DataFrame:
    """Sessionize each source IP's failed logins into bursts with no gap longer than ``max_gap_seconds``."""
    failures = events.filter(
        is_login()
        & (F.col("response_status") == UNAUTHORIZED)
        & F.isnotnull("source_ip")
    )
    failures = failures.withColumn("slot", floor_time("received_at", max_gap_seconds))
    failure_stats = failures.groupBy(
        "source_ip", "slot", "user_agent", "destination_ip"
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("n"),
    )
    bucket_spans = failure_stats.groupBy("source_ip", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    runs = number_runs(
        bucket_spans, ["source_ip"], max_gap_seconds, break_at_gap=False
    ).select("source_ip", "slot", "run_no")
    return (
        failure_stats.join(runs, ["source_ip", "slot"])
        .groupBy("source_ip", "run_no")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            F.sum("n").alias("n_failures"),
            F.count_distinct("user_agent").alias("n_agents"),
            F.count_distinct("destination_ip").alias("n_servers"),
        )
        .filter(F.col("n_failures") >= min_failures)
        .drop("run_no")
    )


def detect_logins_after_failures(
    events: DataFrame, lookback_seconds: int = 300, min_failures: int = 5
) -> DataFrame:
    """Return successful logins whose source IP had at least ``min_failures`` failures in the lookback window.

    Adds ``n_failures``, ``first_failure_at`` and ``last_failure_at``.
    """
    keys = ["source_ip", "received_at"]
    is_failure = F.col("response_status") == UNAUTHORIZED
    is_success = F.col("response_status").between(200, 399)
    logins = events.filter(
        is_login() & F.isnotnull("source_ip") & (is_failure | is_success)
    )
    stats_by_timestamp = logins.groupBy(*keys).agg(
        F.sum(F.when(is_failure, 1)).alias("n_failed"),
        F.max(F.when(is_failure, F.col("received_at"))).alias("failed_at"),
        F.bool_or(is_success).alias("has_success"),
    )
    agg_specs = {
        "n_failures": ("sum", "n_failed"),
        "first_failure_at": ("min", "failed_at"),
        "last_failure_at": ("max", "failed_at"),
    }
    rolling_stats = rolling_aggregates(
        stats_by_timestamp,
        ["source_ip"],
        "received_at",
        lookback_seconds,
        agg_specs,
        closed="start",
    )
    suspicious_logins = rolling_stats.filter(
        F.col("has_success") & (F.col("n_failures") >= min_failures)
    )
    return logins.filter(is_success).join(
        suspicious_logins.select(*keys, *agg_specs), keys
    )
