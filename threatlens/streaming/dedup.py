"""Deduplicate resent and redelivered messages in the stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.defaults import LATENESS_SECONDS
from threatlens.functions.codec import decode_payload, with_json_fields
from threatlens.functions.times import add_seconds
from threatlens.ingest.decode import with_event_time
from threatlens.schemas import LOG_FIELDS, MESSAGE_FIELDS, MESSAGE_ORDER
from threatlens.sources.folding import CompactedLog
from threatlens.streaming.runner import Run, folder_sink, start_queries, apply_watermark

FRESHNESS_SECONDS = 600

EVENT_FIELDS = {
    "partition_no": "bigint",
    "offset_no": "bigint",
    "received_at": "timestamp",
    "event_time": "timestamp",
    "source_ip": "string",
    "url_path": "string",
}
QUARANTINE_FIELDS = {**MESSAGE_FIELDS, "reason": "string"}


class Deduplicator:
    """Deduplicates messages by payload, keeping the earliest arrival.

    Only messages that arrive within ``freshness_seconds`` of their event time are deduplicated, which
    bounds state retention. All other messages are quarantined intact, along with the reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        freshness_seconds: int = FRESHNESS_SECONDS,
    ) -> None:
        self._events = CompactedLog(spark, f"{location}/events", EVENT_FIELDS)
        self._set_aside = CompactedLog(
            spark, f"{location}/set_aside", QUARANTINE_FIELDS
        )
        self._fresh_seconds = freshness_seconds

    def start(self, messages: DataFrame, run: Run) -> list[StreamingQuery]:
        """Start one query for deduplicated events and one for quarantined messages."""
        quarantined = self._judged(messages, []).filter(F.isnotnull("reason"))
        return start_queries(
            partial(
                folder_sink,
                self._first_arrivals(messages),
                self._events,
                run.branch("events"),
                "update",
            ),
            partial(folder_sink, quarantined, self._set_aside, run.branch("set_aside")),
        )

    def events(self) -> DataFrame:
        """Return the deduplicated events written so far."""
        return self._events.read()

    def set_aside(self) -> DataFrame:
        """Return the quarantined messages with their reason: ``no_time``, ``future`` or ``stale``."""
        return self._set_aside.read()

    def _judged(self, messages: DataFrame, fields: list[str]) -> DataFrame:
        events = with_event_time(
            with_json_fields(
                messages, decode_payload(), LOG_FIELDS, ["timestamp_text", *fields]
            )
        )
        quarantine_reason = (
            F.when(F.isnull("event_time"), "no_time")
            .when(F.col("received_at") < F.col("event_time"), "future")
            .when(
                F.col("received_at") > add_seconds("event_time", self._fresh_seconds),
                "stale",
            )
        )
        return events.withColumn("reason", quarantine_reason)

    def _first_arrivals(self, messages: DataFrame) -> DataFrame:
        # dropDuplicates would keep an arbitrary duplicate within a batch. An aggregation keeps the earliest,
        # but re-emits the group for duplicates in later batches, so those updates are filtered out by batch time.
        valid_events = self._judged(messages, ["source_ip", "url_path"]).filter(
            F.isnull("reason")
        )
        return (
            apply_watermark(
                valid_events, "event_time", self._fresh_seconds + LATENESS_SECONDS
            )
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("event_time", F.unhex(F.sha2("payload", 256)).alias("digest"))
            .agg(
                F.min(F.struct(*MESSAGE_ORDER, "source_ip", "url_path")).alias("first"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .select("event_time", "first.*")
        )
