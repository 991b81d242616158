"""Sessionize the message stream by source IP."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.detection.forest import Forest
from threatlens.detection.scoring import SCORED_FIELDS, score_events
from threatlens.functions.times import add_seconds
from threatlens.ingest.decode import parse_log_json
from threatlens.schemas import to_ddl
from threatlens.sources.folding import CompactedLog
from threatlens.sources.tables import empty_dataframe
from threatlens.streaming.runner import Run, folder_sink, apply_watermark

SESSION_GAP_SECONDS = 60

_AGGREGATE_FIELDS = {
    "n_requests": "bigint",
    "n_errors": "bigint",
    "n_threats": "bigint",
    "max_score": "double",
}
_STATE_FIELDS = {
    "session_window": "struct<start: timestamp, end: timestamp>",
    "source_ip": "string",
    **_AGGREGATE_FIELDS,
}
SESSION_FIELDS = {
    "source_ip": "string",
    "session_start": "timestamp",
    "last_seen": "timestamp",
    **_AGGREGATE_FIELDS,
}


class SessionTracker:
    """Groups requests by source IP into sessions that end after more than ``gap_seconds`` of inactivity.

    When a session closes, it is written to the sink and evicted from state. Open sessions can be read
    from the checkpoint's state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run: Run,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ) -> None:
        self._closed = CompactedLog(spark, location, SESSION_FIELDS)
        self._run = run
        self._gap_seconds = gap_seconds

    def start(self, messages: DataFrame, forest: Forest) -> StreamingQuery:
        """Start the sessionization query, resuming from the checkpoint if one exists."""
        events = parse_log_json(
            apply_watermark(messages), ("source_ip", *SCORED_FIELDS)
        )
        sessions = (
            score_events(events.filter(F.isnotnull("source_ip")), forest)
            .groupBy(
                F.session_window("received_at", f"{self._gap_seconds} seconds"),
                "source_ip",
            )
            .agg(
                F.count("*").alias("n_requests"),
                F.sum("is_error").alias("n_errors"),
                F.sum("is_threat").alias("n_threats"),
                F.max("ml_score").alias("max_score"),
            )
        )
        return folder_sink(self._flattened(sessions), self._closed, self._run)

    def closed_sessions(self) -> DataFrame:
        """Return the finalized sessions, which no further request can extend."""
        return self._closed.read()

    def open_sessions(self) -> DataFrame:
        """Return the sessions still open as of the last committed batch."""
        spark = self._closed.folder.spark
        if not self._run.has_begun(spark):
            return empty_dataframe(spark, SESSION_FIELDS)
        state = spark.read.format("statestore").load(str(self._run.checkpoint))
        # Each state value contains the grouping keys followed by the aggregates, in query order.
        return self._flattened(
            state.select(
                F.col("value").cast(f"struct<{to_ddl(_STATE_FIELDS)}>")
            ).select("value.*")
        )

    def sessions(self) -> DataFrame:
        """Return all sessions, both closed and open."""
        return self.closed_sessions().unionByName(self.open_sessions())

    def _flattened(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "source_ip",
            F.col("session_window.start").alias("session_start"),
            add_seconds("session_window.end", -self._gap_seconds).alias("last_seen"),
            *_AGGREGATE_FIELDS,
        )
