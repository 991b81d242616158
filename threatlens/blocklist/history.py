"""Track changes to the block list over time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.blocklist.active import has_value
from threatlens.defaults import BLOCK_TTL_SECONDS
from threatlens.detection.scoring import filter_blockable_threats
from threatlens.functions.addresses import is_threat_key, address_from_key
from threatlens.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    ceil_time,
    floor_time,
    get_max_timestamp,
)
from threatlens.operators.lookback import last_value_within
from threatlens.operators.ranking import running_totals
from threatlens.operators.runs import number_runs


def compute_membership_changes(
    writes: DataFrame, poll_seconds: int, ttl_seconds: int = BLOCK_TTL_SECONDS
) -> DataFrame:
    """Return membership deltas (``store_key``, ``seen_at``, ``change``) as seen by polling every ``poll_seconds``.

    A key's cumulative sum at a poll is 1 if it is active and 0 otherwise. A write with a value
    activates the key for one TTL, and every write cancels the previous write's remaining TTL. Each
    write depends only on its predecessor, so no single task has to process a key's full history.
    """
    deduplicated_writes = (
        writes.filter(is_threat_key())
        .groupBy("store_key", "written_at")
        .agg(F.max_by(has_value().cast("int"), "write_id").alias("blocks"))
    )
    is_blocked = F.col("blocks")
    was_blocked = F.coalesce("last_value", F.lit(0))

    def build_change(timestamp: Column | str, delta: Column) -> Column:
        return F.struct(
            ceil_time(timestamp, poll_seconds).alias("seen_at"), delta.alias("change")
        )

    changes = F.array(
        build_change("written_at", is_blocked - was_blocked),
        build_change(add_seconds("written_at", ttl_seconds), -is_blocked),
        build_change(add_seconds("last_at", ttl_seconds), was_blocked),
    )
    return (
        last_value_within(
            deduplicated_writes,
            ["store_key"],
            "written_at",
            ttl_seconds,
            "blocks",
            include_now=False,
        )
        .select("store_key", F.inline(changes))
        .filter("change != 0")
    )


def build_active_timeline(
    writes: DataFrame, poll_seconds: int = 2, ttl_seconds: int = BLOCK_TTL_SECONDS
) -> DataFrame:
    """Count the active threat keys at every poll between the first and last write."""
    first_poll_micros, last_write_micros = writes.agg(
        F.unix_micros(ceil_time(F.min("written_at"), poll_seconds)),
        F.unix_micros(F.max("written_at")),
    ).first()
    first_poll_micros, end_micros = (
        (0, 0)
        if first_poll_micros is None
        else (first_poll_micros, last_write_micros + 1)
    )
    polls = writes.sparkSession.range(
        first_poll_micros, end_micros, poll_seconds * MICROS_PER_SECOND
    )
    net_changes = (
        compute_membership_changes(writes, poll_seconds, ttl_seconds)
        .select("seen_at", "change")
        .filter(F.unix_micros("seen_at") < end_micros)
        .unionByName(polls.selectExpr("timestamp_micros(id) AS seen_at", "0 AS change"))
        .groupBy(F.col("seen_at").alias("poll_time"))
        .agg(F.sum("change").alias("change"))
    )
    active_counts = running_totals(
        net_changes, [], "poll_time", floor_time("poll_time", 3600), ["change"]
    )
    return active_counts.selectExpr(
        "poll_time", "change_so_far AS n_active", "change_so_far > 0 AS alert"
    )


def build_delta_feed(
    writes: DataFrame, sync_seconds: int = 60, ttl_seconds: int = BLOCK_TTL_SECONDS
) -> DataFrame:
    """Return the keys a firewall must ``add`` or ``remove`` at each sync, through the one covering the last write."""
    return (
        compute_membership_changes(writes, sync_seconds, ttl_seconds)
        .filter(
            F.col("seen_at")
            < add_seconds(get_max_timestamp(writes, "written_at"), sync_seconds)
        )
        .groupBy(F.col("seen_at").alias("sync_time"), "store_key")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .select(
            "sync_time",
            "store_key",
            address_from_key().alias("address"),
            F.expr("if(change > 0, 'add', 'remove')").alias("list_action"),
        )
    )


def block_episodes(
    scored: DataFrame, ttl_seconds: int = BLOCK_TTL_SECONDS
) -> DataFrame:
    """Sessionize each IP's threats into intervals during which it was continuously blocked."""
    spans = (
        filter_blockable_threats(scored)
        .groupBy("source_ip", floor_time("received_at", ttl_seconds).alias("slot"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("n_threats"),
            F.max("ml_score").alias("max_score"),
        )
    )
    return (
        number_runs(spans, ["source_ip"], ttl_seconds, break_at_gap=True)
        .groupBy("source_ip", F.col("run_no").alias("episode_no"))
        .agg(
            F.min("first_at").alias("blocked_from"),
            add_seconds(F.max("last_at"), ttl_seconds).alias("blocked_until"),
            F.sum("n_threats").alias("n_threats"),
            F.max("max_score").alias("max_score"),
        )
    )
