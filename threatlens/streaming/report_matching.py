"""Match streaming requests against threat reports from other detectors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.blocklist.active import has_value
from threatlens.defaults import BLOCK_TTL_SECONDS, LATENESS_SECONDS
from threatlens.functions.addresses import is_threat_key, address_from_key
from threatlens.functions.times import MICROS_PER_SECOND
from threatlens.ingest.decode import parse_log_json
from threatlens.operators.lookback import rolling_aggregates
from threatlens.schemas import MESSAGE_POSITION
from threatlens.streaming.carried import MIN_CLOCK, StreamStateStore, Clocks
from threatlens.streaming.runner import Run

log = logging.getLogger(__name__)

# Requests have a partition and offset; reports have a write_id. For reports, received_at is the write time.
_ARRIVAL_FIELDS = {
    "partition_no": "bigint",
    "offset_no": "bigint",
    "write_id": "bigint",
    "source_ip": "string",
    "received_at": "timestamp",
}
_MATCH_FIELDS = {"n_reports": "bigint", "last_reported_at": "timestamp"}
_STREAMS = ("requests", "reports")


class ReportMatcher:
    """Finds requests whose source IP was reported in the ``ttl_seconds`` up to their arrival.

    A stream-stream join would pair every request from a hot IP with every report for it. Instead, the
    streams are unioned and reports are counted over a lookback window in linear time. A request is
    finalized once both streams are ``lateness_seconds`` past it, so either stream may run ahead.
    Buffered rows are matched once and rarely rewritten, however long the other stream is idle. A
    report is evicted from state once no pending request can match it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ttl_seconds: int = BLOCK_TTL_SECONDS,
        lateness_seconds: int = LATENESS_SECONDS,
    ) -> None:
        self.state = StreamStateStore(
            spark, location, {**_ARRIVAL_FIELDS, **_MATCH_FIELDS}
        )
        self._ttl_seconds = ttl_seconds
        self._lateness_micros = lateness_seconds * MICROS_PER_SECOND

    def start(
        self, messages: DataFrame, store_writes: DataFrame, run: Run
    ) -> StreamingQuery:
        """Start matching messages against block store writes. Each stream is expected to be in time order."""
        # Writes that are not threat reports get a null source_ip, but still advance their stream's watermark.
        reports = store_writes.select(
            "write_id",
            F.when(is_threat_key() & has_value(), address_from_key()).alias(
                "source_ip"
            ),
            F.col("written_at").alias("received_at"),
        )
        combined = parse_log_json(messages, ["source_ip"]).unionByName(
            reports, allowMissingColumns=True
        )
        return self.state.follow(combined, self._advance, run)

    def read(self) -> DataFrame:
        """Return finalized matches, plus provisional matches based on the reports received so far."""
        matches = self.state.output().unionByName(self._matched(self.waiting()))
        return matches.select(
            *MESSAGE_POSITION, "source_ip", "received_at", *_MATCH_FIELDS
        )

    def waiting(self) -> DataFrame:
        """Return pending requests and the reports that can still match pending or future requests."""
        return self._waiting(self._settled_before(self.state.clocks()))

    def _waiting(self, watermark: int) -> DataFrame:
        ttl_micros = F.when(
            F.isnotnull("write_id"), self._ttl_seconds * MICROS_PER_SECOND
        ).otherwise(0)
        buffered = self.state.carried().select(*_ARRIVAL_FIELDS)
        return buffered.filter(F.unix_micros("received_at") + ttl_micros >= watermark)

    def _settled_before(self, clocks: Clocks) -> int:
        return (
            min(clocks.get(stream, MIN_CLOCK) for stream in _STREAMS)
            - self._lateness_micros
        )

    def _advance(self, batch_df: DataFrame, commit_label: str) -> None:
        received_micros = F.unix_micros("received_at")
        is_report = F.isnotnull("write_id")
        prev_clocks = self.state.clocks()
        stats = batch_df.agg(
            F.max(F.when(~is_report, received_micros)).alias("requests"),
            F.max(F.when(is_report, received_micros)).alias("reports"),
            F.count_if(received_micros < self._settled_before(prev_clocks)).alias(
                "n_late"
            ),
        ).first()
        active_streams = [name for name in _STREAMS if stats[name] is not None]
        if not active_streams:
            return
        if stats.n_late:
            log.warning("%d rows arrived too late to be matched in full", stats.n_late)

        clocks = {
            **prev_clocks,
            **{
                name: max(stats[name], prev_clocks.get(name, MIN_CLOCK))
                for name in active_streams
            },
        }
        prev_watermark = self._settled_before(prev_clocks)
        watermark = self._settled_before(clocks)
        new_rows = batch_df.filter(F.isnotnull("source_ip")).select(*_ARRIVAL_FIELDS)
        updates = new_rows.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in _MATCH_FIELDS.items()
            }
        )
        if watermark > prev_watermark or stats.n_late:
            ready_rows = (
                self._waiting(prev_watermark)
                .unionByName(new_rows)
                .filter(received_micros < watermark)
            )
            updates = updates.unionByName(self._matched(ready_rows))

        def is_expired(commit_clocks: Clocks) -> bool:
            last_report_expiry = (
                commit_clocks.get("reports", MIN_CLOCK)
                + self._ttl_seconds * MICROS_PER_SECOND
            )
            return (
                max(commit_clocks.get("requests", MIN_CLOCK), last_report_expiry)
                < watermark
            )

        keep_in_state = is_report | (received_micros >= watermark)
        self.state.advance(
            commit_label,
            updates,
            {"output": F.isnotnull("n_reports")},
            keep_in_state,
            clocks,
            is_expired,
        )

    def _matched(self, df: DataFrame) -> DataFrame:
        """Return one row per matched request, with its report count and latest report time."""
        join_keys = ["source_ip", "received_at"]
        requests = df.filter("write_id IS NULL")
        reports = df.filter("write_id IS NOT NULL").distinct()
        report_counts = (
            requests.unionByName(reports)
            .groupBy(*join_keys)
            .agg(
                F.expr("nullifzero(count(write_id))").alias("n_written"),
                F.expr("if(count(write_id) > 0, received_at, NULL)").alias(
                    "written_at"
                ),
            )
        )
        aggregations = {
            "n_reports": ("sum", "n_written"),
            "last_reported_at": ("max", "written_at"),
        }
        rolling_stats = rolling_aggregates(
            report_counts, ["source_ip"], "received_at", self._ttl_seconds, aggregations
        )
        matches = rolling_stats.filter("n_reports > 0").select(
            *join_keys, *aggregations
        )
        return requests.join(matches, join_keys).distinct()
