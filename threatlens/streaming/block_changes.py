"""A streaming change feed of blocks, renewals and expiries per IP address."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.defaults import BLOCK_TTL_SECONDS, LATENESS_SECONDS
from threatlens.detection.forest import Forest
from threatlens.detection.scoring import SCORED_FIELDS, score_events
from threatlens.functions.times import MICROS_PER_SECOND, add_seconds
from threatlens.ingest.decode import parse_log_json
from threatlens.streaming.carried import MIN_CLOCK, StreamStateStore
from threatlens.streaming.runner import Run

log = logging.getLogger(__name__)

CHANGE_FIELDS = {
    "source_ip": "string",
    "changed_at": "timestamp",
    "change_type": "string",
    "max_score": "double",
}


class BlockChangeFeed:
    """Converts threats into ``block``, ``renew`` and ``expire`` changes.

    A change is finalized once the watermark (the latest timestamp of any message, minus
    ``lateness_seconds``) passes it. Newer changes stay in state because out-of-order events may still
    alter them. State also holds the last threat of each IP address whose expiry is not yet finalized.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ttl_seconds: int = BLOCK_TTL_SECONDS,
        lateness_seconds: int = LATENESS_SECONDS,
    ) -> None:
        self.state = StreamStateStore(spark, location, CHANGE_FIELDS)
        self._ttl_seconds = ttl_seconds
        self._lateness_micros = lateness_seconds * MICROS_PER_SECOND

    def start(self, messages_df: DataFrame, forest: Forest, run: Run) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        scored_df = score_events(
            parse_log_json(messages_df, ("source_ip", *SCORED_FIELDS)), forest
        )
        events_df = scored_df.selectExpr(
            "if(is_threat = 1, source_ip, NULL) AS source_ip",
            "received_at AS changed_at",
            "ml_score AS max_score",
        )
        return self.state.follow(events_df, self._advance, run)

    def settled(self) -> DataFrame:
        """Return the finalized changes. This output is append-only."""
        return self.state.output()

    def read(self) -> DataFrame:
        """Return the full feed, including both finalized and provisional changes."""
        provisional_df = self.state.carried().filter(
            F.unix_micros("changed_at") >= self._settled_before()
        )
        return self.settled().unionByName(provisional_df)

    def late(self) -> DataFrame:
        """Return the threats that arrived behind the watermark and were excluded from the feed."""
        return self.state.output("late").drop("change_type")

    def _settled_before(self) -> int:
        return self.state.clocks().get("settled_before", MIN_CLOCK)

    def _advance(self, batch_df: DataFrame, label: str) -> None:
        event_micros = F.unix_micros("changed_at")
        previous_watermark = self._settled_before()
        is_threat = F.isnotnull("source_ip")
        is_on_time = event_micros >= previous_watermark
        max_event_micros, n_late = batch_df.agg(
            F.max(event_micros), F.count_if(is_threat & ~is_on_time)
        ).first()
        if max_event_micros is None:
            return

        watermark = max(previous_watermark, max_event_micros - self._lateness_micros)
        state_df = (
            self.state.carried().filter("change_type != 'expire'").drop("change_type")
        )
        changes_df = self.changes(
            batch_df.filter(is_threat & is_on_time).unionByName(state_df), watermark
        )
        if n_late:
            log.warning(
                "%d threats arrived after their part of the change feed was settled",
                n_late,
            )
            changes_df = changes_df.unionByName(
                batch_df.filter(is_threat & ~is_on_time), allowMissingColumns=True
            )
        self.state.advance(
            label,
            changes_df,
            outputs={
                "output": is_on_time & (event_micros < watermark),
                "late": F.isnull("change_type"),
            },
            keep=F.unix_micros("matters_until") >= watermark,
            clocks={"settled_before": watermark},
        )

    def changes(self, threats_df: DataFrame, settled_before: int) -> DataFrame:
        """Derive changes from threats. ``matters_until`` is the time up to which a change can affect later ones.

        Threats further apart than the TTL plus the allowed lateness are independent. They are therefore grouped
        into time buckets of that length, and each bucket is evaluated with copies of the adjacent buckets' threats.
        """
        bucket_micros = self._ttl_seconds * MICROS_PER_SECOND + self._lateness_micros
        time_bucket = F.floor(F.unix_micros("changed_at") / bucket_micros)
        bucket_window = Window.partitionBy(
            "source_ip", time_bucket + F.col("shift")
        ).orderBy("changed_at")
        expires_at = add_seconds("changed_at", self._ttl_seconds)
        intervals_df = (
            threats_df.groupBy("source_ip", "changed_at")
            .agg(F.max("max_score").alias("max_score"))
            .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
            .withColumns(
                {
                    "expires_at": expires_at,
                    "blocked_until": F.lag(expires_at).over(bucket_window),
                    "next_at": F.lead("changed_at").over(bucket_window),
                }
            )
            .filter("shift = 0")
        )
        is_expired_sql = f"coalesce(next_at >= expires_at, unix_micros(expires_at) < {settled_before})"
        return intervals_df.selectExpr(
            "source_ip",
            f"""stack(2,
                changed_at, if(changed_at < blocked_until, 'renew', 'block'), max_score, least(next_at, expires_at),
                expires_at, if({is_expired_sql}, 'expire', NULL), double(NULL), expires_at
            ) AS (changed_at, change_type, max_score, matters_until)""",
        ).filter(F.isnotnull("change_type"))
