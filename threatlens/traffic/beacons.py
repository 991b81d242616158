"""Beaconing detection: find clients that request a path at regular intervals, such as bots and scheduled jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.functions.times import floor_time, millis_between

CLIENT_KEY_COLUMNS = ("source_ip", "destination_ip", "base_path")

_BUCKET_SECONDS = 300


def detect_periodic_clients(
    scored_events: DataFrame,
    min_intervals: int = 5,
    min_period_ms: int = 1_000,
    tolerance_percent: int = 10,
    min_regular_percent: int = 75,
) -> DataFrame:
    """Return each (source IP, server, path) whose request intervals are mostly near their median, ``period_ms``.

    Requests with the same timestamp add no interval. The median is computed from a histogram of intervals.
    A client's intervals sum to at most the log's time span, so a year of data has at most about 250,000 distinct values.
    """
    client_window = Window.partitionBy(*CLIENT_KEY_COLUMNS)
    reaches_median = 2 * F.sum("n_gaps").over(client_window.orderBy("gap")) >= F.sum(
        "n_gaps"
    ).over(client_window)
    is_regular = 100 * F.abs(
        F.col("gap") - F.col("period_ms")
    ) <= tolerance_percent * F.col("period_ms")
    return (
        _count_request_intervals(scored_events)
        .withColumn("late_gap", F.when(reaches_median, F.col("gap")))
        .withColumn("period_ms", F.min("late_gap").over(client_window))
        .groupBy(*CLIENT_KEY_COLUMNS, "period_ms")
        .agg(
            F.sum("n_gaps").alias("n_gaps"),
            F.sum(F.when(is_regular, F.col("n_gaps"))).alias("n_steady"),
            F.min("first_at").alias("first_seen"),
            F.max("last_at").alias("last_seen"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_threats").alias("n_threats"),
        )
        .filter(
            (F.col("n_gaps") >= min_intervals) & (F.col("period_ms") >= min_period_ms)
        )
        .filter(100 * F.col("n_steady") >= min_regular_percent * F.col("n_gaps"))
    )


def _count_request_intervals(scored_events: DataFrame) -> DataFrame:
    """Count occurrences of each interval (``gap``) per client, along with the requests and threats that end it.

    Intervals are computed within time buckets to avoid skew from high-volume clients. Each bucket's first timestamp
    keeps its own row, with the bucket's ``first_at`` and ``last_at``, and is measured against the previous bucket.
    """
    bucket_window = Window.partitionBy(*CLIENT_KEY_COLUMNS, "slot")
    is_first_in_bucket = F.isnull("gap")
    cross_bucket_gap = millis_between(
        F.lag("last_at").over(
            Window.partitionBy(*CLIENT_KEY_COLUMNS).orderBy("first_at")
        ),
        "first_at",
    )
    return (
        scored_events.withColumn("base_path", F.substring_index("url_path", "?", 1))
        .dropna(subset=CLIENT_KEY_COLUMNS)
        .groupBy(*CLIENT_KEY_COLUMNS, "received_at")
        .agg(F.count("*").alias("n_requests"), F.sum("is_threat").alias("n_threats"))
        .withColumn("slot", floor_time("received_at", _BUCKET_SECONDS))
        .withColumn(
            "gap",
            millis_between(
                F.lag("received_at").over(bucket_window.orderBy("received_at")),
                "received_at",
            ),
        )
        .withColumn("first_at", F.when(is_first_in_bucket, F.col("received_at")))
        .withColumn(
            "last_at",
            F.when(is_first_in_bucket, F.max("received_at").over(bucket_window)),
        )
        .groupBy(*CLIENT_KEY_COLUMNS, "gap", "first_at", "last_at")
        .agg(
            F.count("*").alias("n_gaps"),
            *(F.sum(name).alias(name) for name in ("n_requests", "n_threats")),
        )
        .withColumn("gap", F.coalesce("gap", cross_bucket_gap))
        .withColumn("n_gaps", F.when(F.isnotnull("gap"), F.col("n_gaps")))
    )
