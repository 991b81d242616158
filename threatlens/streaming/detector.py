"""Streaming threat detection: score each micro-batch, block threats and record the results."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.blocklist.store import BlockStore
from threatlens.defaults import THREAT_THRESHOLD
from threatlens.detection.forest import Forest
from threatlens.detection.scoring import filter_threats, score_events, write_audit_lines
from threatlens.functions.times import get_max_timestamp
from threatlens.ingest.decode import parse_log_json
from threatlens.operators.tasks import run_concurrently
from threatlens.schemas import LOG_FIELDS, MESSAGE_ORDER, MESSAGE_POSITION
from threatlens.sources.commits import CommitFolder
from threatlens.sources.upserts import UpsertTable
from threatlens.sources.workspace import cached
from threatlens.streaming.runner import Batch, Run, start_foreach_batch_query

log = logging.getLogger(__name__)

# Compact the block store after this many batches to limit the number of files opened per read.
COMPACT_AFTER = 100

VERDICT_FIELDS = {
    "partition_no": "bigint",
    "offset_no": "bigint",
    "received_at": "timestamp",
    "source_ip": "string",
    "attack_type": "string",
    "is_error": "int",
    "ml_score": "double",
    "is_threat": "int",
    "model_name": "string",
}


class VerdictLog(UpsertTable):
    """Stores verdicts for threats or for all messages, deduplicated by partition and offset."""

    def __init__(
        self, spark: SparkSession, location: str, threats_only: bool = True
    ) -> None:
        super().__init__(spark, location, VERDICT_FIELDS, MESSAGE_POSITION)
        self.threats_only = threats_only

    def record(self, scored_events: DataFrame, commit_label: str) -> None:
        """Upsert a batch's verdicts, unless ``commit_label`` has already been committed."""
        verdicts = filter_threats(scored_events) if self.threats_only else scored_events
        self.upsert(verdicts.select(*VERDICT_FIELDS).distinct(), commit_label)
        self.fold_recent()


@dataclass(frozen=True)
class BatchReport:
    """Record and threat counts for a micro-batch. The record count includes malformed messages."""

    number: int
    n_records: int
    n_threats: int


def log_report(report: BatchReport) -> None:
    """Log a batch's record and threat counts."""
    outcome = f"{report.n_threats} threats" if report.n_threats else "all clear"
    log.info("Batch %d: %d records, %s", report.number, report.n_records, outcome)


@dataclass(frozen=True)
class Detector:
    """Scores messages with a forest model and writes to the configured sinks.

    Every write is committed under the batch's label, so replays are idempotent. With ``forget_expired``,
    compaction drops expired blocks; otherwise the store retains every IP address ever blocked.
    """

    forest: Forest
    store: BlockStore | None = None
    verdicts: VerdictLog | None = None
    audit: CommitFolder | None = None
    threshold: float = THREAT_THRESHOLD
    on_report: Callable[[BatchReport], object] = log_report
    compact_after: int = COMPACT_AFTER
    forget_expired: bool = False

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start the detection query, resuming from the checkpoint if one exists.

        The first run creates the store. A restart fails if it is missing, to avoid silently losing existing blocks.
        """
        if self.store and not self.store.folder.is_in_use():
            if run.has_begun(messages.sparkSession):
                raise FileNotFoundError(
                    f"The block store at {self.store.folder.location} is gone"
                )
            self.store.folder.create()
        return start_foreach_batch_query(self.score(messages), self.process, run)

    def score(self, messages: DataFrame) -> DataFrame:
        """Parse and score messages. Large detail fields are only needed for threats and are null otherwise."""
        scored_events = score_events(
            parse_log_json(messages), self.forest, self.threshold
        )
        detail_exprs = (
            f"if(is_threat = 1, {name}, NULL) AS {name}"
            for name in LOG_FIELDS
            if name not in VERDICT_FIELDS
        )
        return scored_events.withColumn(
            "model_name", F.lit(self.forest.name)
        ).selectExpr(*VERDICT_FIELDS, *detail_exprs)

    def process(self, batch: Batch) -> None:
        """Write a scored micro-batch to the sinks and report its counts. Empty batches are skipped."""
        with cached(batch.rows) as scored_events:
            n_records, n_threats = scored_events.selectExpr(
                "count(*)", "sum(is_threat)"
            ).first()
            if not n_records:
                return
            write_tasks = []
            if self.store and n_threats:
                write_tasks.append(partial(self._block, scored_events, batch.label))
            if self.audit and n_threats:
                write_tasks.append(
                    partial(
                        write_audit_lines,
                        filter_threats(scored_events),
                        self.audit,
                        batch.label,
                    )
                )
            if self.verdicts:
                write_tasks.append(
                    partial(self.verdicts.record, scored_events, batch.label)
                )
            run_concurrently(scored_events.sparkSession, write_tasks)
        self.on_report(BatchReport(batch.number, n_records, n_threats))

    def _block(self, scored_events: DataFrame, commit_label: str) -> None:
        self.store.block(scored_events, MESSAGE_ORDER, commit_label)
        if len(self.store.live_commits()) <= self.compact_after:
            return
        if self.forget_expired:
            self.store.drop_expired(get_max_timestamp(scored_events))
        else:
            self.store.compact()
