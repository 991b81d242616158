"""Sliding-window statistics and flood alerts over the message stream.

Spark performs partial aggregation before the shuffle, so a hot IP needs only one state row per window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.defaults import LATENESS_SECONDS, SLIDE_SECONDS, WINDOW_SECONDS
from threatlens.functions.requests import error_flag, is_root_get, total_bytes
from threatlens.functions.times import add_seconds, floor_time, sliding_window
from threatlens.ingest.decode import parse_log_json, with_event_time
from threatlens.schemas import MESSAGE_ORDER, Fields
from threatlens.sources.upserts import UpsertTable
from threatlens.streaming.runner import Run, folder_sink, apply_watermark
from threatlens.traffic.windows import (
    STATS_INPUT_FIELDS,
    WINDOW_KEY_FIELDS,
    WINDOW_STATS_FIELDS,
    aggregate_windows,
    compute_ip_window_stats,
    compute_window_stats,
)

FLOOD_REQUEST_THRESHOLD = 10
FLOOD_ALERT_FIELDS = {
    **WINDOW_KEY_FIELDS,
    "n_requests": "bigint",
    "n_errors": "bigint",
    "n_root_gets": "bigint",
    "total_bytes": "bigint",
}

# Name of the observed metrics that count rows excluded from event-time windows.
LATENESS_METRICS = "lateness"


class WindowUpdatesTable(UpsertTable):
    """Stores updates from a windowed aggregation. Reads return the latest row for each group."""

    def __init__(
        self, spark: SparkSession, location: str, fields: Fields = WINDOW_STATS_FIELDS
    ) -> None:
        super().__init__(spark, location, fields, list(WINDOW_KEY_FIELDS))

    def follow(self, updates: DataFrame, run: Run) -> StreamingQuery:
        """Start an update-mode query that writes only the groups changed by each micro-batch."""
        return folder_sink(updates, self, run, "update")


def build_window_stats_stream(messages: DataFrame) -> DataFrame:
    """Compute statistics per source IP and arrival-time window. State is evicted ten seconds after a window ends."""
    return compute_ip_window_stats(
        parse_log_json(apply_watermark(messages), STATS_INPUT_FIELDS)
    )


def build_event_time_stats_stream(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute statistics per source IP and event-time window.

    A row is included in a window if it arrives less than ``lateness_seconds`` after the window ends. Lateness
    is based on the row's arrival time rather than the watermark, so results don't depend on batch boundaries.
    Rows with a null or future event time are filtered out before they can advance the watermark.
    """
    events = with_event_time(
        parse_log_json(messages, ("timestamp_text", *STATS_INPUT_FIELDS))
    )
    has_valid_time = F.expr("(event_time <= received_at) IS TRUE")
    last_window_cutoff = add_seconds(
        floor_time("event_time", SLIDE_SECONDS), WINDOW_SECONDS + lateness_seconds
    )
    first_window_cutoff = add_seconds(
        last_window_cutoff, SLIDE_SECONDS - WINDOW_SECONDS
    )
    arrival_time = F.when(has_valid_time, F.col("received_at"))
    observed = events.observe(
        LATENESS_METRICS,
        F.count_if(~has_valid_time).alias("n_set_aside"),
        F.count_if(arrival_time >= last_window_cutoff).alias("n_too_late"),
        F.count_if(
            (arrival_time >= first_window_cutoff) & (arrival_time < last_window_cutoff)
        ).alias("n_partly_late"),
    )
    windowed = apply_watermark(
        observed.filter(has_valid_time), "event_time", lateness_seconds
    ).select(sliding_window("event_time"), "received_at", *STATS_INPUT_FIELDS)
    return compute_window_stats(
        windowed.filter(
            F.col("received_at") < add_seconds("window.end", lateness_seconds)
        )
    )


def build_flood_alert_stream(
    messages: DataFrame, min_requests: int = FLOOD_REQUEST_THRESHOLD
) -> DataFrame:
    """Emit an alert as soon as a source IP reaches ``min_requests`` requests within a window.

    Redelivered messages are deduplicated before counting.
    """
    fields = (
        "source_ip",
        "http_method",
        "url_path",
        "response_status",
        "response_size",
    )
    requests = (
        parse_log_json(apply_watermark(messages), fields)
        .filter(F.isnotnull("source_ip"))
        .withColumns({"is_error": error_flag(), "is_root": is_root_get()})
        .select(*MESSAGE_ORDER, "source_ip", "response_size", "is_error", "is_root")
        .dropDuplicates(list(MESSAGE_ORDER))
    )
    window_counts = aggregate_windows(
        requests.withColumn("window", sliding_window("received_at")),
        F.count("*").alias("n_requests"),
        F.sum("is_error").alias("n_errors"),
        F.count_if("is_root").alias("n_root_gets"),
        total_bytes().alias("total_bytes"),
    )
    return window_counts.filter(F.col("n_requests") >= min_requests)
