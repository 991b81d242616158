"""Main streaming application: window statistics and threat blocking over a single message stream."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.blocklist.store import BlockStore
from threatlens.defaults import BLOCK_TTL_SECONDS, THREAT_THRESHOLD
from threatlens.functions.codec import threat_from_json
from threatlens.sources.commits import CommitFolder
from threatlens.sources.models import load_forest
from threatlens.sources.topics import Topic
from threatlens.streaming.detector import Detector
from threatlens.streaming.runner import (
    Run,
    await_queries,
    console_sink,
    with_processing_time,
    start_queries,
)
from threatlens.streaming.windows import WindowUpdatesTable, build_window_stats_stream


@dataclass(frozen=True)
class MonitorSettings:
    """Monitor configuration. Statistics are written to the console if ``stats_location`` is not set.

    With ``wall_clock``, windows and block TTLs use processing time instead of the broker's
    ingestion time.
    """

    topic: Topic
    model_location: str
    store_location: str
    run: Run
    stats_location: str | None = None
    audit_location: str | None = None
    model_name: str | None = None
    threshold: float = THREAT_THRESHOLD
    ttl_seconds: int = BLOCK_TTL_SECONDS
    wall_clock: bool = False
    forget_expired: bool = False


def start_monitor(
    spark: SparkSession, settings: MonitorSettings
) -> list[StreamingQuery]:
    """Load the model and start the statistics and detection queries, each with its own checkpoint."""
    detector = Detector(
        load_forest(spark, settings.model_location, settings.model_name),
        BlockStore(spark, settings.store_location, settings.ttl_seconds),
        audit=(
            CommitFolder(spark, settings.audit_location)
            if settings.audit_location
            else None
        ),
        threshold=settings.threshold,
        forget_expired=settings.forget_expired,
    )
    messages = settings.topic.subscribe(spark, settings.run.checkpoint)
    if settings.wall_clock:
        messages = with_processing_time(messages)

    stats_sink = (
        WindowUpdatesTable(spark, settings.stats_location).follow
        if settings.stats_location
        else console_sink
    )
    return start_queries(
        partial(
            stats_sink,
            build_window_stats_stream(messages),
            settings.run.branch("statistics"),
        ),
        partial(detector.start, messages, settings.run.branch("detection")),
    )


def run_monitor(spark: SparkSession, settings: MonitorSettings) -> None:
    """Run both queries concurrently. If either fails, stop both and raise the error."""
    await_queries(*start_monitor(spark, settings))


def monitor_summary(
    spark: SparkSession, settings: MonitorSettings, as_of: Column | datetime
) -> DataFrame:
    """Return the peak stored window statistics and the block status for each source IP."""
    traffic_stats = (
        WindowUpdatesTable(spark, settings.stats_location)
        .read()
        .filter(F.isnotnull("source_ip"))
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("n_windows"),
            F.max("avg_response_size").alias("peak_avg_response_size"),
            F.max("max_latency_ms").alias("max_latency_ms"),
        )
    )
    blocks = threat_from_json(
        BlockStore(spark, settings.store_location).read(), ["source_ip", "ml_score"]
    )
    return traffic_stats.join(blocks, "source_ip", "left").select(
        *traffic_stats.columns,
        F.col("written_at").alias("flagged_at"),
        "ml_score",
        F.coalesce(F.col("expires_at") > as_of, F.lit(False)).alias("is_blocked"),
    )
