"""Merge multiple feeds into a single deduplicated event table."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from threatlens.functions.times import utc_date
from threatlens.ingest.decode import with_event_time
from threatlens.schemas import LOG_FIELDS
from threatlens.sources.commits import publish_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UnifiedFeeds:
    """The published events and the number of rows dropped from each feed."""

    events: DataFrame
    n_left_out: dict[str, int]


def unify_feeds(feeds: Mapping[str, DataFrame], location: str) -> UnifiedFeeds:
    """Deduplicate events across the named feeds and publish them, partitioned by ``event_date``.

    Rows that match on all ten log fields are duplicates. ``n_copies`` counts them, and ``feed`` is the
    first feed containing the event. Rows without an event time are dropped and counted per feed.
    """
    ranked_feeds = (
        events.select(*LOG_FIELDS, F.lit(rank).alias("rank"))
        for rank, events in enumerate(feeds.values())
    )
    copy_counts = (F.count_if(F.col("rank") == rank) for rank in range(len(feeds)))
    deduplicated = (
        reduce(DataFrame.unionByName, ranked_feeds)
        .groupBy(*LOG_FIELDS)
        .agg(F.array(*copy_counts).alias("copies"))
    )

    counts_by_feed = {name: F.col("copies")[rank] for rank, name in enumerate(feeds)}
    observation = Observation()
    dropped_counts = (
        F.sum(F.when(F.isnull("event_time"), n_rows)).alias(name)
        for name, n_rows in counts_by_feed.items()
    )
    events = (
        with_event_time(deduplicated)
        .observe(observation, *dropped_counts)
        .filter(F.isnotnull("event_time"))
        .select(
            *LOG_FIELDS,
            "event_time",
            sum(counts_by_feed.values()).alias("n_copies"),
            F.coalesce(
                *(F.when(n_rows > 0, name) for name, n_rows in counts_by_feed.items())
            ).alias("feed"),
            utc_date("event_time").alias("event_date"),
        )
    )
    published = publish_table(events, location, ["event_date"])
    n_dropped = {name: observation.get.get(name) or 0 for name in feeds}
    log.info("Rows left out for lack of an event time: %s", n_dropped)
    return UnifiedFeeds(published, n_dropped)
