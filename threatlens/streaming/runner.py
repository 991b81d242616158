"""Start, monitor and stop streaming queries."""

import logging
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from threading import Event, Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threatlens.defaults import LATENESS_SECONDS
from threatlens.session import SHUFFLE_PARTITIONS, session_settings
from threatlens.sources.files import StoragePath
from threatlens.sources.folding import CompactedLog

log = logging.getLogger(__name__)

# Defaults, applied only where the session does not already set a value.
STREAM_SETTINGS = {
    # Keep state off-heap so that a flood from spoofed IPs cannot exhaust executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle to avoid skew: otherwise every request from a hot IP goes to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted disk, Hadoop already writes checksums, and its FileContext API spawns a process per rename.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 0.5
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings. A job stops after the available input unless ``follow`` is set.

    With ``follow``, a micro-batch starts at most every ``interval_seconds``; longer intervals produce fewer
    files. The number of state ``partitions`` defaults to one per core and cannot change after the first run.
    """

    checkpoint: str
    follow: bool = False
    interval_seconds: int = 0
    partitions: int | None = None

    def has_begun(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint contains any commits."""
        return bool(StoragePath(spark, f"{self.checkpoint}/commits").list_names())

    def branch(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``label`` is an idempotency key: unique to the batch and stable across replays."""

    rows: DataFrame
    number: int
    label: str


def with_processing_time(messages: DataFrame) -> DataFrame:
    """Replace ``received_at`` with the processing time of the row's micro-batch."""
    return messages.withColumn("received_at", F.current_timestamp())


def apply_watermark(
    stream: DataFrame,
    time_column: str = "received_at",
    delay_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Add a watermark of ``delay_seconds`` on ``time_column`` so that old state can be evicted."""
    return stream.withWatermark(time_column, f"{delay_seconds} seconds")


def start_foreach_batch_query(
    stream: DataFrame,
    batch_handler: Callable[[Batch], object],
    run: Run,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` for each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint, so prefix the checkpoint's query ID to keep labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id}"))

    return _start_query(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        run,
    )


def folder_sink(
    stream: DataFrame, table: CompactedLog, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Start a query that commits each non-empty micro-batch to ``table`` exactly once."""

    def write_batch(batch: Batch) -> None:
        if table.folder.find(batch.label):
            # The batch is already committed, but it must still be evaluated to update the state store.
            batch.rows.write.format("noop").mode("append").save()
        else:
            table.folder.append(batch.rows, batch.label)
        table.fold_recent()

    return start_foreach_batch_query(
        stream.select(*table.fields), write_batch, run, output_mode
    )


def console_sink(stream: DataFrame, run: Run) -> StreamingQuery:
    """Start a query that prints updated rows to the console without truncating values."""
    writer = (
        stream.writeStream.outputMode("update")
        .format("console")
        .option("truncate", False)
    )
    return _start_query(stream.sparkSession, writer, run)


def start_queries(
    *query_factories: Callable[[], StreamingQuery]
) -> list[StreamingQuery]:
    """Start all queries. If one fails to start, stop those already running."""
    queries = []
    with ExitStack() as cleanup:
        for factory in query_factories:
            queries.append(factory())
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return queries


def await_queries(*queries: StreamingQuery) -> Counter:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Logs the observed metrics and the number of rows dropped by the watermark for each batch,
    and returns their totals.
    """
    totals = Counter()
    last_batch_ids = dict.fromkeys(queries, -1)
    with stopping(*queries):
        while last_batch_ids:
            for query in list(last_batch_ids):
                is_terminated = query.awaitTermination(_POLL_SECONDS)
                last_batch_ids[query] = _report_progress_metrics(
                    query, last_batch_ids[query], totals
                )
                if is_terminated:
                    del last_batch_ids[query]
    return totals


def _report_progress_metrics(
    query: StreamingQuery, after_batch: int, totals: Counter
) -> int:
    latest = query.lastProgress
    if (
        latest is None
        or latest.batchId <= after_batch
        or not (latest.observedMetrics or latest.stateOperators)
    ):
        return after_batch
    for progress in query.recentProgress:
        if after_batch < progress.batchId <= latest.batchId:
            for name, metrics in progress.observedMetrics.items():
                log.info("Batch %d, %s: %s", progress.batchId, name, metrics.asDict())
                totals.update(metrics.asDict())
            if n_dropped := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                log.warning(
                    "Batch %d: %d rows or groups came too late and were dropped",
                    progress.batchId,
                    n_dropped,
                )
                totals.update(n_dropped_by_watermark=n_dropped)
    return latest.batchId


def run_until_injected_failure(
    stream: DataFrame,
    batch_handler: Callable[[Batch], object],
    run: Run,
    after_batch: int,
) -> None:
    """Test recovery by failing the query after a batch is processed but before it is committed to the checkpoint.

    This is the worst-case failure point, because the next run replays the same batch.
    """
    failure_injected = Event()

    def process_and_inject_failure(batch: Batch) -> None:
        batch_handler(batch)
        if batch.number == after_batch:
            failure_injected.set()
            raise InterruptedError("Stopped on purpose for a recovery drill")

    try:
        await_queries(
            start_foreach_batch_query(stream, process_and_inject_failure, run)
        )
    except StreamingQueryException:
        if not failure_injected.is_set():
            raise


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the context exits, even on error."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, run: Run
) -> StreamingQuery:
    trigger = (
        {"processingTime": f"{run.interval_seconds} seconds"}
        if run.follow
        else {"availableNow": True}
    )
    # A query copies the session config at startup, so the original values can be restored immediately.
    with _QUERY_START_LOCK, session_settings(spark, _build_query_settings(spark, run)):
        return (
            writer.option("checkpointLocation", str(run.checkpoint))
            .trigger(**trigger)
            .start()
        )


def _build_query_settings(spark: SparkSession, run: Run) -> dict[str, str]:
    is_on_mounted_disk = StoragePath(spark, run.checkpoint).is_on_mounted_disk
    defaults = {
        **STREAM_SETTINGS,
        **(MOUNTED_DISK_SETTINGS if is_on_mounted_disk else {}),
    }
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return {
        **settings,
        SHUFFLE_PARTITIONS: str(
            run.partitions or spark.sparkContext.defaultParallelism
        ),
    }
