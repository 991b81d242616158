"""Publish log events to the raw log topic."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import Accumulator, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.codec import event_to_json
from threatlens.sources.topics import Topic

log = logging.getLogger(__name__)

REPORT_SECONDS = 5


class DeliveryError(RuntimeError):
    """Raised when message delivery fails despite Spark's task retries."""


@dataclass(frozen=True)
class PublishReport:
    """The number of messages delivered and the elapsed time."""

    n_sent: int
    seconds: float

    @property
    def events_per_second(self) -> float:
        return self.n_sent / self.seconds


def publish_events(
    logs: DataFrame, topic: Topic, report_seconds: float = REPORT_SECONDS
) -> PublishReport:
    """Publish each archived event as an unkeyed JSON message, logging progress and throughput until done."""
    spark = logs.sparkSession
    start_time = time.perf_counter()
    n_events = logs.count()
    row_counter = spark.sparkContext.accumulator(0)
    payload = F.when(_make_row_count_predicate(row_counter)("log_id"), event_to_json())
    with ThreadPoolExecutor(1) as pool:
        send_future = pool.submit(
            inheritable_thread_target(spark)(topic.send), logs, payload
        )
        while not wait([send_future], report_seconds).done:
            progress = PublishReport(
                row_counter.value, time.perf_counter() - start_time
            )
            log.info(
                "Sent %d of %d messages at %.0f events/s",
                progress.n_sent,
                n_events,
                progress.events_per_second,
            )
    try:
        send_future.result()
    except (PySparkException, Py4JJavaError, OSError) as error:
        raise DeliveryError(f"Delivery to {topic} failed") from error
    report = PublishReport(n_events, time.perf_counter() - start_time)
    log.info(
        "Sent %d messages to %s at %.0f events/s",
        report.n_sent,
        topic,
        report.events_per_second,
    )
    return report


def _make_row_count_predicate(row_counter: Accumulator) -> Callable[[str], Column]:
    """Build an always-true UDF that adds each task's row count to ``row_counter`` when the task ends.

    Only one column is passed to the UDF.
    """

    @F.arrow_udf("boolean")
    def count_rows(ids: pa.Array) -> pa.Array:
        row_counter.add(len(ids))
        return pa.repeat(True, len(ids))

    return count_rows.asNondeterministic()
