"""Named streaming jobs that can run alongside the main monitor on the same topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threatlens.detection.forest import Forest
from threatlens.streaming import windows
from threatlens.streaming.block_changes import BlockChangeFeed
from threatlens.streaming.dedup import Deduplicator
from threatlens.streaming.retraining import RollingRetrainer
from threatlens.streaming.runner import Run
from threatlens.streaming.sessions import SessionTracker

SCORING_MONITORS = ("sessions", "changes")
MONITORS = ("floods", "event-time", "dedup", "retrain", *SCORING_MONITORS)


def start_monitor(
    name: str,
    messages: DataFrame,
    location: str,
    run: Run,
    forest: Forest | None = None,
) -> Sequence[StreamingQuery]:
    """Start the named job, writing to ``location``, and return its queries. ``SCORING_MONITORS`` require ``forest``."""
    if name in SCORING_MONITORS and forest is None:
        raise ValueError(f"Watching {name} needs a model")
    spark = messages.sparkSession
    match name:
        case "floods":
            alerts_table = windows.WindowUpdatesTable(
                spark, location, windows.FLOOD_ALERT_FIELDS
            )
            return [
                alerts_table.follow(windows.build_flood_alert_stream(messages), run)
            ]
        case "event-time":
            return [
                windows.WindowUpdatesTable(spark, location).follow(
                    windows.build_event_time_stats_stream(messages), run
                )
            ]
        case "dedup":
            return Deduplicator(spark, location).start(messages, run)
        case "retrain":
            return [RollingRetrainer(spark, location).start(messages, run)]
        case "sessions":
            return [SessionTracker(spark, location, run).start(messages, forest)]
        case "changes":
            return [BlockChangeFeed(spark, location).start(messages, forest, run)]
    raise ValueError(f"There is no watcher named {name!r}")
