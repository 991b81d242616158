"""Jobs that replay the captured topic through a streaming pipeline and return its persisted output."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.blocklist.store import BlockStore
from threatlens.defaults import LIVE_MODEL
from threatlens.functions.codec import threat_from_json
from threatlens.functions.times import add_seconds, get_max_timestamp
from threatlens.learning.training import train_threat_model
from threatlens.plans import inputs
from threatlens.schemas import MESSAGE_POSITION, THREAT_FIELDS, WRITE_ORDER
from threatlens.sources.commits import CommitFolder
from threatlens.sources.models import load_forest
from threatlens.sources.replay import Replay
from threatlens.sources.tables import table_path
from threatlens.sources.topics import FolderTopic
from threatlens.sources.workspace import new_folder
from threatlens.streaming import windows
from threatlens.streaming.block_changes import BlockChangeFeed
from threatlens.streaming.dedup import Deduplicator
from threatlens.streaming.detector import Detector, VerdictLog
from threatlens.streaming.firewall_feed import FirewallFeed
from threatlens.streaming.monitor import (
    MonitorSettings,
    monitor_summary,
    run_monitor,
    start_monitor,
)
from threatlens.streaming.report_matching import ReportMatcher
from threatlens.streaming.retraining import RollingRetrainer
from threatlens.streaming.runner import (
    Run,
    await_queries,
    run_until_injected_failure,
    stopping,
)
from threatlens.streaming.sessions import SessionTracker

# Cutover to the candidate model, in seconds before the end of the capture.
ROLLOVER_SECONDS = 1_800

# Firewall block list refresh times, as offsets in seconds from the end of the archive.
REFRESH_SECONDS = (-3_600, -150, 0, 150)


def stream_threat_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run window statistics and threat blocking concurrently, and summarise both per IP."""
    with _replay_context(spark, data_dir, "monitor") as (replay, run, output):
        settings = _build_monitor_settings(
            data_dir, replay.load().deliver(), run, output
        )
        run_monitor(spark, settings)
    return monitor_summary(spark, settings, _capture_end_time(spark, data_dir))


def stream_live_topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor in live mode, tailing the topic and using wall-clock time.

    A file-backed topic replaces the broker. The summary is as of the time the monitor stops.
    """
    with _replay_context(spark, data_dir, "live-monitor") as (replay, run, output):
        settings = _build_monitor_settings(
            data_dir, replay, replace(run, follow=True), output
        )
        settings = replace(
            settings, topic=replace(settings.topic, start_at_end=True), wall_clock=True
        )
        queries = start_monitor(spark, settings)
        with stopping(*queries):
            replay.load().deliver()
            for query in queries:
                query.processAllAvailable()
    return monitor_summary(spark, settings, datetime.now(timezone.utc))


def stream_ip_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean response size and maximum latency per IP over sliding arrival-time windows."""
    with _replay_context(spark, data_dir, "window-stats") as (replay, run, output):
        table = windows.WindowUpdatesTable(spark, output)
        await_queries(
            table.follow(windows.build_window_stats_stream(replay.play()), run)
        )
    return table.read().drop("n_events")


def stream_event_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event-time window statistics with a ten-second watermark."""
    with _replay_context(spark, data_dir, "event-time-stats") as (replay, run, output):
        table = windows.WindowUpdatesTable(spark, output)
        await_queries(
            table.follow(windows.build_event_time_stats_stream(replay.play()), run)
        )
    return table.read()


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert whenever an IP sends ten or more requests within a sliding window."""
    with _replay_context(spark, data_dir, "flood-alerts") as (replay, run, output):
        table = windows.WindowUpdatesTable(spark, output, windows.FLOOD_ALERT_FIELDS)
        await_queries(
            table.follow(windows.build_flood_alert_stream(replay.play()), run)
        )
    return table.read().drop("window_end")


def stream_detect_and_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with the live model, block each flagged IP, and return the final store state."""
    forest = inputs.forest(spark, data_dir)
    with _replay_context(spark, data_dir, "detector") as (replay, run, output):
        store = BlockStore(spark, f"{output}/store")
        audit = CommitFolder(spark, f"{output}/audit")
        await_queries(Detector(forest, store, audit=audit).start(replay.play(), run))
    return threat_from_json(store.read()).select(
        "store_key",
        *THREAT_FIELDS,
        F.col("written_at").alias("flagged_at"),
        "expires_at",
        (F.col("expires_at") > _capture_end_time(spark, data_dir)).alias("is_active"),
    )


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a detector failure, restart from the checkpoint with more input, and return the threat log.

    The failure occurs after a batch is written but before it is checkpointed, so that batch is reprocessed.
    """
    forest = inputs.forest(spark, data_dir)
    with _replay_context(spark, data_dir, "recovery") as (replay, run, output):
        n_batches = replay.n_batches - 1
        replay.load().deliver(n_batches)
        initial_detector = Detector(forest, verdicts=VerdictLog(spark, output))
        run_until_injected_failure(
            initial_detector.score(replay.stream()),
            initial_detector.process,
            run,
            after_batch=n_batches - 1,
        )

        restarted_detector = Detector(forest, verdicts=VerdictLog(spark, output))
        await_queries(restarted_detector.start(replay.deliver().stream(), run))
    return restarted_detector.verdicts.read().select(
        *MESSAGE_POSITION, "received_at", "source_ip", "attack_type", "ml_score"
    )


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the detector with the candidate model for the last 30 minutes, reusing the checkpoint and store."""
    before_cutover = F.col("received_at") < add_seconds(
        _capture_end_time(spark, data_dir), -ROLLOVER_SECONDS
    )
    filters_by_model = {
        LIVE_MODEL: before_cutover,
        inputs.CANDIDATE_MODEL: ~before_cutover,
    }
    with _replay_context(spark, data_dir, "rollover") as (replay, run, output):
        store = BlockStore(spark, f"{output}/store")
        threat_log = VerdictLog(spark, f"{output}/threats")
        for model_name, time_filter in filters_by_model.items():
            detector = Detector(
                inputs.forest(spark, data_dir, model_name), store, threat_log
            )
            await_queries(
                detector.start(replay.load(time_filter).deliver().stream(), run)
            )

    counts_per_model = (
        F.count_if(F.col("model_name") == name).alias(f"n_{name}")
        for name in filters_by_model
    )
    blocks = threat_from_json(store.read(), ["source_ip", "ml_score"]).select(
        "source_ip",
        F.col("written_at").alias("flagged_at"),
        "expires_at",
        "model_name",
        "ml_score",
    )
    return blocks.join(
        threat_log.read().groupBy("source_ip").agg(*counts_per_model), "source_ip"
    )


def train_deploy_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a forest, run the detector with the saved model, and return all predictions."""
    with _replay_context(spark, data_dir, "deployment") as (replay, run, output):
        train_threat_model(inputs.samples(spark, data_dir), f"{output}/model")
        verdict_log = VerdictLog(spark, f"{output}/verdicts", threats_only=False)
        detector = Detector(
            load_forest(spark, f"{output}/model"),
            BlockStore(spark, f"{output}/store"),
            verdict_log,
        )
        await_queries(detector.start(replay.play(), run))
    return verdict_log.read().drop("received_at", "model_name")


def publish_detect_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive in increments; after each, detect threats, prune the store and export the block list."""
    logs = inputs.read_archive(spark, data_dir)
    base_dir = new_folder(spark, "firewall-feed")
    topic = FolderTopic(
        f"{base_dir}/topic", max_batch_files=spark.sparkContext.defaultParallelism
    )
    feed = FirewallFeed(spark, topic, inputs.forest(spark, data_dir), base_dir)
    end_time = get_max_timestamp(logs)
    is_published = F.lit(False)
    snapshots = []
    for refresh_time in (add_seconds(end_time, seconds) for seconds in REFRESH_SECONDS):
        is_due = F.col("received_at") <= refresh_time
        feed.publish(logs.filter(is_due & ~is_published))
        snapshots.append(feed.refresh(refresh_time))
        is_published = is_due
    return reduce(DataFrame.union, snapshots)


def stream_rolling_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each 30-minute window of the stream with a forest retrained on all earlier labelled traffic."""
    with _replay_context(spark, data_dir, "retraining") as (replay, run, output):
        retrainer = RollingRetrainer(spark, output)
        await_queries(retrainer.start(replay.play(), run))
    return retrainer.scores()


def stream_block_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of blocks, renewals and expirations from the live model's detections."""
    with _replay_context(spark, data_dir, "block-changes") as (replay, run, output):
        feed = BlockChangeFeed(spark, output)
        await_queries(feed.start(replay.play(), inputs.forest(spark, data_dir), run))
    return feed.read()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and redelivered events in the stream, and drop stale events."""
    with _replay_context(spark, data_dir, "dedup") as (replay, run, output):
        deduplicator = Deduplicator(spark, output)
        await_queries(*deduplicator.start(replay.play(), run))
    return deduplicator.events()


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream by IP, and return closed and open sessions with their threat ratings."""
    with _replay_context(spark, data_dir, "sessions") as (replay, run, output):
        tracker = SessionTracker(spark, output, run)
        await_queries(tracker.start(replay.play(), inputs.forest(spark, data_dir)))
    return tracker.sessions()


def stream_blocked_request_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests from IPs that another detector reported in the preceding five minutes."""
    with (
        _replay_context(spark, data_dir, "report-matches") as (
            request_replay,
            run,
            output,
        ),
        Replay(
            inputs.store_writes(spark, data_dir), WRITE_ORDER, request_replay.n_batches
        ) as report_replay,
    ):
        matcher = ReportMatcher(spark, output)
        await_queries(matcher.start(request_replay.play(), report_replay.play(), run))
    return matcher.read()


@contextmanager
def _replay_context(
    spark: SparkSession, data_dir: str, purpose: str
) -> Iterator[tuple[Replay, Run, str]]:
    """Yield a topic replay, a run config with partitions sized to its batches, and a new output path."""
    base_dir = new_folder(spark, purpose)
    with Replay(inputs.messages(spark, data_dir)) as replay:
        yield replay, Run(
            f"{base_dir}/progress", partitions=max(2, replay.batch_files)
        ), f"{base_dir}/output"


def _capture_end_time(spark: SparkSession, data_dir: str) -> Column:
    return get_max_timestamp(inputs.messages(spark, data_dir))


def _build_monitor_settings(
    data_dir: str, replay: Replay, run: Run, output: str
) -> MonitorSettings:
    return MonitorSettings(
        topic=FolderTopic(replay.inbox, replay.batch_files),
        model_location=table_path(data_dir, "forest_nodes"),
        store_location=f"{output}/store",
        stats_location=f"{output}/statistics",
        run=run,
    )
