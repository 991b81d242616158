"""Measure the actual and simulated effect of blocking on traffic."""

from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.blocklist.active import has_value
from threatlens.defaults import BLOCK_TTL_SECONDS
from threatlens.detection.scoring import filter_blockable_threats
from threatlens.functions.addresses import is_threat_key, address_from_key
from threatlens.functions.codec import threat_from_json
from threatlens.functions.requests import is_attack, is_normal
from threatlens.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    micros_between,
    millis_between,
)
from threatlens.operators.lookback import last_value_within
from threatlens.operators.runs import number_runs
from threatlens.operators.salting import SaltedRows
from threatlens.operators.tasks import ships_with_task
from threatlens.sources.workspace import materialize

CANDIDATE_TTL_SECONDS = (30, 60, 300, 900, 3600)


def find_events_served_while_blocked(
    events: DataFrame, writes: DataFrame, ttl_seconds: int = BLOCK_TTL_SECONDS
) -> DataFrame:
    """Return the events whose source IP was on the block list when they arrived.

    Adds the ``write_id``, ``block_age_ms`` and ``stored_score`` of the active entry. The as-of lookup
    runs once per IP and timestamp, and the result is joined back to the events.
    """
    join_keys = ["source_ip", "received_at"]
    entries = threat_from_json(writes.where(is_threat_key()), ["ml_score"]).select(
        address_from_key().alias("source_ip"),
        F.col("written_at").alias("received_at"),
        "write_id",
        has_value().alias("blocks"),
        "ml_score",
    )
    event_keys = events.where(F.isnotnull("source_ip")).select(*join_keys)
    last_write = "struct(max(write_id) AS id, max_by(blocks, write_id) AS blocks, max_by(ml_score, write_id) AS score)"
    timeline = (
        entries.unionByName(event_keys, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.expr(f"if(count(write_id) > 0, {last_write}, NULL)").alias("write"),
            F.bool_or(F.isnull("write_id")).alias("is_asked"),
        )
    )
    active_blocks = (
        last_value_within(
            timeline,
            ["source_ip"],
            "received_at",
            ttl_seconds,
            "write",
            include_now=True,
        )
        .where("is_asked AND last_value.blocks")
        .select(
            *join_keys,
            F.col("last_value.id").alias("write_id"),
            millis_between("last_at", "received_at").alias("block_age_ms"),
            F.col("last_value.score").alias("stored_score"),
        )
    )
    return events.join(active_blocks, join_keys)


def evaluate_ttl_coverage(
    scored: DataFrame, candidate_ttls: Sequence[int] = CANDIDATE_TTL_SECONDS
) -> DataFrame:
    """Compute how much attack, normal and unknown traffic each candidate TTL (in seconds) would block.

    A single lookback finds each event's time since its IP's previous threat, which is reused for every TTL.
    """
    classes = ("attack", "normal", "unknown")
    traffic_class = (
        F.when(is_attack(), "attack").when(is_normal(), "normal").otherwise("unknown")
    )
    # Events with a null IP are never blocked, so aggregate them into one row with a null timestamp.
    timeline = (
        scored.withColumn("traffic_class", traffic_class)
        .groupBy(
            "source_ip",
            F.when(F.isnotnull("source_ip"), F.col("received_at")).alias("received_at"),
        )
        .agg(
            F.expr(
                "max(if(is_threat = 1 AND source_ip IS NOT NULL, true, NULL))"
            ).alias("blocks"),
            *(
                F.count_if(F.col("traffic_class") == name).alias(name)
                for name in classes
            ),
        )
    )
    with_last_threat = last_value_within(
        timeline,
        ["source_ip"],
        "received_at",
        max(candidate_ttls),
        "blocks",
        include_now=False,
    )
    coverage_per_ttl = (
        F.struct(
            F.lit(ttl).alias("ttl_seconds"),
            F.expr(f"sum(if(age < {ttl * MICROS_PER_SECOND}, n, 0))").alias(
                "n_covered"
            ),
        )
        for ttl in candidate_ttls
    )
    per_source = (
        with_last_threat.withColumn("age", micros_between("last_at", "received_at"))
        .unpivot(["source_ip", "age"], classes, "traffic_class", "n")
        .where("n > 0")
        .groupBy("traffic_class", "source_ip")
        .agg(F.sum("n").alias("n_events"), F.array(*coverage_per_ttl).alias("covered"))
    )
    return (
        per_source.select("traffic_class", "n_events", F.inline("covered"))
        .groupBy("ttl_seconds", "traffic_class")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum("n_covered").alias("n_covered"),
            (F.sum("n_covered") / F.sum("n_events")).alias("covered_share"),
            F.count_if(F.col("n_covered") > 0).alias("n_sources_covered"),
        )
    )


def replay_inline_blocking(
    scored: DataFrame, ttl_seconds: int = BLOCK_TTL_SECONDS
) -> DataFrame:
    """Simulate a firewall upstream of the detector and count the rejected requests per blocked IP.

    A rejected request is never scored, so it cannot renew a block. Blocks therefore start at least one
    TTL apart, and each event is compared with at most two: the block starting in its own TTL-sized
    time bucket and the one from the previous bucket.
    """
    start_bucket = floor_time("blocked_at", ttl_seconds)
    blocks = (
        find_block_starts(scored, ttl_seconds)
        .select(
            "*",
            F.posexplode(
                F.array(start_bucket, add_seconds(start_bucket, ttl_seconds))
            ).alias("later", "slot"),
        )
        .groupBy("source_ip", "slot")
        .agg(
            F.expr("max(blocked_at) FILTER (WHERE later = 0)").alias("blocked_at"),
            F.expr("max(starter_id) FILTER (WHERE later = 0)").alias("starter_id"),
            add_seconds(
                F.expr("max(blocked_at) FILTER (WHERE later = 1)"), ttl_seconds
            ).alias("earlier_block_end"),
        )
    )
    is_rejected = F.expr(
        "(received_at < earlier_block_end OR received_at > blocked_at"
        " OR received_at = blocked_at AND log_id > starter_id) IS TRUE"
    )
    starts_block = F.col("log_id") == F.col("starter_id")
    events = scored.where(F.isnotnull("source_ip")).withColumn(
        "slot", floor_time("received_at", ttl_seconds)
    )
    return (
        SaltedRows(events, ["source_ip", "slot"], spread_by="log_id")
        .join(blocks, "left")
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(starts_block).alias("n_blocks"),
            F.count_if(is_rejected).alias("n_rejected"),
            F.count_if(is_rejected & is_normal()).alias("n_normal_rejected"),
            F.count_if(~is_rejected & is_attack()).alias("n_attacks_served"),
            F.max("blocked_at").alias("last_block_at"),
        )
        .where("n_blocks > 0")
    )


def find_block_starts(scored: DataFrame, ttl_seconds: int) -> DataFrame:
    """Return the threats that start a block.

    A gap of one TTL expires any block, so threats are sessionized into independent runs at such gaps.
    A run shorter than the TTL starts one block, at its first threat. In a longer run each start depends
    on the previous one, so one task scans its distinct timestamps, keeping only the last start as state.
    """
    distinct_threats = materialize(
        filter_blockable_threats(scored)
        .groupBy("source_ip", "received_at")
        .agg(F.min("log_id").alias("starter_id"))
        .withColumn("slot", floor_time("received_at", ttl_seconds))
    )
    spans = distinct_threats.groupBy("source_ip", "slot").agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.min_by("starter_id", "received_at").alias("starter_id"),
    )
    run_window = Window.partitionBy("source_ip", "run_no")
    spans = (
        number_runs(spans, ["source_ip"], ttl_seconds, break_at_gap=True)
        .withColumn("blocked_at", F.min("first_at").over(run_window))
        .withColumn(
            "is_long",
            F.max("last_at").over(run_window) >= add_seconds("blocked_at", ttl_seconds),
        )
    )
    filter_starts = partial(
        _filter_block_starts, ttl_micros=ttl_seconds * MICROS_PER_SECOND
    )
    long_run_starts = (
        distinct_threats.join(
            spans.where("is_long").select("source_ip", "slot", "run_no"),
            ["source_ip", "slot"],
        )
        .repartition("source_ip", "run_no")
        .sortWithinPartitions("source_ip", "received_at")
        .select("source_ip", F.unix_micros("received_at").alias("micros"), "starter_id")
        .mapInPandas(
            filter_starts, "source_ip string, micros bigint, starter_id bigint"
        )
        .select(
            "source_ip", F.timestamp_micros("micros").alias("blocked_at"), "starter_id"
        )
    )
    return long_run_starts.union(
        spans.where("NOT is_long AND first_at = blocked_at").select(
            *long_run_starts.columns
        )
    )


@ships_with_task
def _filter_block_starts(
    batches: Iterator[pd.DataFrame], ttl_micros: int
) -> Iterator[pd.DataFrame]:
    blocked_ip, expiry_micros = None, 0
    for threats in batches:
        start_indices = []
        for index, (source_ip, event_micros) in enumerate(
            zip(threats["source_ip"], threats["micros"])
        ):
            if source_ip != blocked_ip or event_micros >= expiry_micros:
                start_indices.append(index)
                blocked_ip = source_ip
                expiry_micros = event_micros + ttl_micros
        yield threats.iloc[start_indices]
