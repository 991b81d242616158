"""Validate, reconcile and prune the shared block store."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.blocklist.active import get_active_entries, has_value
from threatlens.defaults import BLOCK_TTL_SECONDS, THREAT_THRESHOLD
from threatlens.detection.scoring import filter_blockable_threats
from threatlens.functions.addresses import is_threat_key, address_from_key, threat_key
from threatlens.functions.codec import threat_from_json
from threatlens.functions.times import (
    add_seconds,
    floor_time,
    is_recent,
    parse_iso_time,
)
from threatlens.operators.keyed import latest_per_key
from threatlens.schemas import WRITE_FIELDS, WRITE_ORDER
from threatlens.sources.commits import CommitFolder, rebalance_for_write
from threatlens.sources.workspace import materialize


def find_invalid_writes(
    writes: DataFrame, threshold: float = THREAT_THRESHOLD
) -> DataFrame:
    """Return the writes to threat keys that fail validation, with the first failed check in ``fault``."""
    score = F.col("ml_score")
    failure_reason = (
        F.when(~has_value(), "blank")
        .when(~F.col("is_object"), "malformed")
        .when(F.isnull("source_ip"), "no_source")
        .when(F.col("store_key") != threat_key(), "key_mismatch")
        .when(score.isNull() | (score <= threshold) | (score > 1), "bad_score")
        .when(parse_iso_time().isNull(), "bad_time")
    )
    records = threat_from_json(
        writes.filter(is_threat_key()), ["timestamp_text", "source_ip", "ml_score"]
    )
    return records.select(
        "write_id", "store_key", "source_ip", failure_reason.alias("fault")
    ).filter(F.isnotnull("fault"))


def reconcile_blocks(
    scored: DataFrame,
    writes: DataFrame,
    as_of: Column | datetime,
    ttl_seconds: int = BLOCK_TTL_SECONDS,
) -> DataFrame:
    """Return each IP blocked at ``as_of`` by this site's ``own`` threats, the ``shared`` store, or ``both``."""
    now = F.lit(as_of)
    local_blocks = (
        filter_blockable_threats(scored)
        .filter(
            is_recent("received_at", ttl_seconds, now) & (F.col("received_at") <= now)
        )
        .groupBy(F.col("source_ip").alias("address"))
        .agg(add_seconds(F.max("received_at"), ttl_seconds).alias("own_expires_at"))
    )
    shared_blocks = get_active_entries(writes, now, ttl_seconds).select(
        address_from_key().alias("address"),
        F.col("expires_at").alias("shared_expires_at"),
    )
    blocked_by = F.when(F.isnull("shared_expires_at"), "own").when(
        F.isnull("own_expires_at"), "shared"
    )
    return local_blocks.join(shared_blocks, "address", "full").withColumn(
        "blocked_by", blocked_by.otherwise("both")
    )


class ThreatWriteLog:
    """A copy of the writes to threat keys, partitioned by period, that supports pruning obsolete writes."""

    FIELDS = {**WRITE_FIELDS, "period": "bigint"}

    def __init__(
        self, spark: SparkSession, location: str, period_seconds: int = 300
    ) -> None:
        self.folder = CommitFolder(spark, location)
        self.period_seconds = period_seconds

    def load(self, writes: DataFrame) -> None:
        """Overwrite the log with the given writes to threat keys. ``period`` is the period start in epoch seconds."""
        period = F.unix_seconds(floor_time("written_at", self.period_seconds))
        self._replace(
            writes.filter(is_threat_key()).select(*WRITE_FIELDS, period.alias("period"))
        )

    def read(self) -> DataFrame:
        """Read the latest version of the log."""
        return self.folder.read_latest(self.FIELDS)

    def prune(
        self, as_of: Column | datetime, ttl_seconds: int = BLOCK_TTL_SECONDS
    ) -> DataFrame:
        """Drop the writes that cannot affect the block list at or after ``as_of``.

        Returns the counts of superseded, expired, blank and retained writes per period. Skips the
        rewrite if there is nothing to drop.
        """
        now = F.lit(as_of)
        writes = self.read()
        previous_commit = self.folder.latest()
        report = materialize(_count_obsolete(writes, now, ttl_seconds))
        if not report.filter("n_superseded + n_expired + n_blank > 0").isEmpty():
            active = get_active_entries(writes, now, ttl_seconds).select(*self.FIELDS)
            self._replace(active.unionByName(writes.filter(F.col("written_at") > now)))
            self.folder.release(previous_commit)
        return report.join(
            self.read().groupBy("period").count(), "period", "left"
        ).selectExpr(
            "timestamp_seconds(period) AS period_start",
            "n_writes",
            "n_superseded",
            "n_expired",
            "n_blank",
            "coalesce(count, 0) AS n_kept",
            "count IS NULL AS is_dropped",
        )

    def _replace(self, writes: DataFrame) -> None:
        self.folder.replace(rebalance_for_write(writes, "period"), ["period"])


def _count_obsolete(writes: DataFrame, now: Column, ttl_seconds: int) -> DataFrame:
    is_past = F.col("written_at") <= now
    is_unexpired = is_recent("written_at", ttl_seconds, now)
    flagged_writes = writes.select(
        "store_key",
        *WRITE_ORDER,
        "period",
        is_past.alias("is_past"),
        is_unexpired.alias("is_alive"),
        has_value().alias("has_value"),
    )
    totals = flagged_writes.groupBy("period").agg(
        F.count("*").alias("n_writes"), F.count_if("is_past").alias("n_past")
    )
    latest_write_counts = (
        latest_per_key(flagged_writes.filter("is_past"), ["store_key"], WRITE_ORDER)
        .groupBy("period")
        .agg(
            F.count("*").alias("n_last"),
            F.expr("count_if(NOT is_alive)").alias("n_expired"),
            F.expr("count_if(is_alive AND NOT has_value)").alias("n_blank"),
        )
    )
    counts = totals.join(latest_write_counts, "period", "left").fillna(0)
    return counts.selectExpr(
        "period", "n_writes", "n_past - n_last AS n_superseded", "n_expired", "n_blank"
    )
