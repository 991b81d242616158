"""End-to-end pipeline from event publishing to firewall export, for scheduled rather than continuous runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.blocklist.active import read_active_entries
from threatlens.blocklist.exports import export_blocks
from threatlens.blocklist.store import BlockStore
from threatlens.detection.forest import Forest
from threatlens.ingest.publish import publish_events
from threatlens.sources.topics import Topic
from threatlens.streaming.detector import BatchReport, Detector, log_report
from threatlens.streaming.runner import Run, await_queries


class FirewallFeed:
    """Manages a detector's checkpoint (``progress``), block ``store`` and firewall ``export`` under one location."""

    def __init__(
        self, spark: SparkSession, topic: Topic, forest: Forest, location: str
    ) -> None:
        self._spark, self._topic = spark, topic
        self._run = Run(f"{location}/progress")
        self._export_location = f"{location}/export"
        self._store = BlockStore(spark, f"{location}/store")
        self._detector = Detector(forest, self._store, on_report=self._count)
        self._totals = {"n_published": 0, "n_processed": 0, "n_threats": 0}
        self._last_counted = -1

    def publish(self, logs: DataFrame) -> None:
        """Publish archived events to the topic."""
        self._totals["n_published"] += publish_events(logs, self._topic).n_sent

    def refresh(self, as_of: Column | datetime) -> DataFrame:
        """Detect threats in all new messages, drop expired blocks and export the active ones.

        Returns the export read back from storage, with this instance's running totals and the stored record count.
        """
        await_queries(
            self._detector.start(
                self._topic.subscribe(self._spark, self._run.checkpoint), self._run
            )
        )
        self._store.drop_expired(as_of)
        self._store.release_superseded()
        active_entries = read_active_entries(
            self._spark, self._store.folder.location, as_of
        )
        exported = export_blocks(active_entries, self._export_location)
        totals = {
            **self._totals,
            "n_stored": self._store.folder.read(self._store.fields).count(),
        }
        count_columns = (
            F.lit(count).cast("bigint").alias(name) for name, count in totals.items()
        )
        return exported.select(F.lit(as_of).alias("list_time"), "*", *count_columns)

    def _count(self, report: BatchReport) -> None:
        """Log the report and update the running totals, counting a replayed batch only once."""
        log_report(report)
        if report.number > self._last_counted:
            self._last_counted = report.number
            self._totals["n_processed"] += report.n_records
            self._totals["n_threats"] += report.n_threats
