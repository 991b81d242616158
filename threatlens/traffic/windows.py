"""Sliding-window traffic statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.defaults import WINDOW_SECONDS
from threatlens.functions.times import sliding_window
from threatlens.operators.lookback import rolling_aggregates
from threatlens.sources.folding import CompactedLog

# Log fields required to compute the statistics.
STATS_INPUT_FIELDS = ("source_ip", "response_size", "latency_ms")

WINDOW_KEY_FIELDS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "source_ip": "string",
}
WINDOW_STATS_FIELDS = {
    **WINDOW_KEY_FIELDS,
    "n_events": "bigint",
    "avg_response_size": "double",
    "max_latency_ms": "int",
}


def aggregate_windows(windowed_events: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by its ``window`` column and source IP."""
    aggregated = windowed_events.groupBy("window", "source_ip").agg(*aggregates)
    return aggregated.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def compute_window_stats(windowed_events: DataFrame) -> DataFrame:
    """Compute event count, mean response size and maximum latency per ``window`` and source IP."""
    return aggregate_windows(
        windowed_events,
        F.count("*").alias("n_events"),
        F.avg("response_size").alias("avg_response_size"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def compute_ip_window_stats(
    events: DataFrame, time_col: str = "received_at"
) -> DataFrame:
    """Compute statistics per source IP and sliding window over ``time_col``. Null IPs form their own group."""
    return compute_window_stats(events.withColumn("window", sliding_window(time_col)))


def with_rolling_traffic_stats(
    events: DataFrame, lookback_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Add per-IP statistics over the last ``lookback_seconds`` to each event. Events with a null IP are dropped."""
    keys = ["source_ip", "received_at"]
    stats_by_timestamp = (
        events.filter(F.isnotnull("source_ip"))
        .groupBy(*keys)
        .agg(*_build_partial_aggregates())
    )
    agg_specs = {
        "n_recent": ("sum", "n_events"),
        "recent_size_sum": ("sum", "size_sum"),
        "recent_n_sizes": ("sum", "n_sizes"),
        "recent_latency": ("max", "max_latency_ms"),
    }
    rolling_stats = rolling_aggregates(
        stats_by_timestamp, ["source_ip"], "received_at", lookback_seconds, agg_specs
    ).selectExpr(
        *keys,
        "n_recent",
        "try_divide(recent_size_sum, recent_n_sizes) AS avg_response_size",
        "recent_latency AS max_latency_ms",
    )
    return events.join(rolling_stats, keys)


def compute_window_entropy(events: DataFrame) -> DataFrame:
    """Compute the Shannon entropy, in bits, of source IPs and of URL paths in each sliding window.

    For counts ``c`` that sum to ``n``, entropy is ``log2(n) - sum(c * log2(c)) / n``. This form avoids a
    second pass to normalize the counts into probabilities.
    """
    value_counts = (
        events.unpivot("received_at", ["source_ip", "url_path"], "field", "value")
        .groupBy(
            sliding_window("received_at")["start"].alias("window_start"),
            "field",
            "value",
        )
        .agg(F.count("*").alias("c"))
    )

    def entropy(field: str) -> Column:
        c = F.expr(f"if(field = '{field}' AND value IS NOT NULL, c, NULL)")
        return F.when(F.count(c) == 1, 0.0).otherwise(
            F.log2(F.sum(c)) - F.sum(c * F.log2(c)) / F.sum(c)
        )

    return value_counts.groupBy("window_start").agg(
        F.expr("sum(c) FILTER (WHERE field = 'source_ip')").alias("n_requests"),
        F.expr("count(value) FILTER (WHERE field = 'source_ip')").alias("n_sources"),
        entropy("source_ip").alias("source_entropy"),
        entropy("url_path").alias("path_entropy"),
    )


class WindowStatsTable(CompactedLog):
    """Event-time window statistics table that supports incremental loads and late-arriving events.

    The table stores sums and counts rather than means, so a window's partial aggregates can be merged in any order.
    Each load therefore writes only its own rows, even if sender clock skew spreads them over many hours.
    """

    FIELDS = {
        **WINDOW_KEY_FIELDS,
        "n_events": "bigint",
        "size_sum": "double",
        "n_sizes": "bigint",
        "max_latency_ms": "int",
        "first_load": "int",
        "last_load": "int",
    }

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location, self.FIELDS)

    def merge(self, events: DataFrame, load_name: str) -> None:
        """Merge events into the table by ``event_time``. Idempotent: a repeated ``load_name`` is skipped."""
        label = f"load {load_name}"
        if self.folder.find(label):
            return
        self.fold_recent()
        partial_stats = aggregate_windows(
            events.withColumn("window", sliding_window("event_time")),
            *_build_partial_aggregates(),
        )
        partial_stats = partial_stats.withColumns(
            dict.fromkeys(["first_load", "last_load"], F.lit(self._last_load() + 1))
        )
        self.folder.replace(
            partial_stats.sortWithinPartitions("window_start"), label=label
        )

    def read(self) -> DataFrame:
        """Return the merged statistics, with ``merge_action`` showing how the latest load affected each row."""
        latest_load = self._last_load()
        merge_action_sql = f"CASE {latest_load} WHEN first_load THEN 'inserted' WHEN last_load THEN 'updated' ELSE 'kept' END"
        return self._merged(self.versions()).selectExpr(
            *WINDOW_KEY_FIELDS,
            "n_events",
            "try_divide(size_sum, n_sizes) AS avg_response_size",
            "max_latency_ms",
            f"{merge_action_sql} AS merge_action",
        )

    def release_superseded(self) -> None:
        """Do nothing: superseded loads are retained because their names are needed to detect duplicate loads."""

    def _last_load(self) -> int:
        latest_version = self.folder.latest()
        return latest_version.number if latest_version else 0

    def _merged(self, partial_stats: DataFrame) -> DataFrame:
        return partial_stats.groupBy(*WINDOW_KEY_FIELDS).agg(
            *(F.sum(name).alias(name) for name in ("n_events", "size_sum", "n_sizes")),
            *(F.max(name).alias(name) for name in ("max_latency_ms", "last_load")),
            F.min("first_load").alias("first_load"),
        )


def _build_partial_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_events"),
        F.expr("sum(double(response_size))").alias("size_sum"),
        F.count("response_size").alias("n_sizes"),
        F.max("latency_ms").alias("max_latency_ms"),
    ]
