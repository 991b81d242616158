"""The block store, which holds the latest threat record and expiry time for each key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.defaults import BLOCK_TTL_SECONDS
from threatlens.detection.scoring import filter_blockable_threats
from threatlens.functions.addresses import threat_key
from threatlens.functions.codec import threat_to_json
from threatlens.functions.times import add_seconds
from threatlens.operators.keyed import latest_per_key
from threatlens.schemas import (
    ARCHIVE_ORDER,
    MESSAGE_POSITION,
    WRITE_FIELDS,
    WRITE_ORDER,
)
from threatlens.sources.commits import CommitFolder
from threatlens.sources.files import StoragePath
from threatlens.sources.tables import empty_dataframe, read_parquet
from threatlens.sources.upserts import UpsertTable

# Lineage columns. Null for entries that were not written by a detector consuming the topic.
ORIGIN_FIELDS = {
    "partition_no": "bigint",
    "offset_no": "bigint",
    "model_name": "string",
}
ENTRY_FIELDS = {
    "store_key": "string",
    "store_value": "string",
    "written_at": "timestamp",
    "expires_at": "timestamp",
    **ORIGIN_FIELDS,
}


def get_latest_threat_per_ip(
    scored: DataFrame, order_by: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Return each IP's latest threat, regardless of score, with its total threat count in ``n_threats``."""
    return latest_per_key(
        filter_blockable_threats(scored),
        ["source_ip"],
        order_by,
        F.count("*").alias("n_threats"),
    )


class BlockStore(UpsertTable):
    """An upsert table that keeps each key's latest entry by ``written_at``, so batch order does not matter."""

    def __init__(
        self, spark: SparkSession, location: str, ttl_seconds: int = BLOCK_TTL_SECONDS
    ) -> None:
        super().__init__(
            spark,
            location,
            ENTRY_FIELDS,
            ["store_key"],
            ["written_at", *MESSAGE_POSITION],
        )
        self.ttl_seconds = ttl_seconds

    def block(
        self,
        scored: DataFrame,
        order_by: Sequence[str] = ARCHIVE_ORDER,
        label: str | None = None,
    ) -> None:
        """Upsert the latest threat for each flagged IP and reset its TTL."""
        entries = get_latest_threat_per_ip(scored, order_by).withColumns(
            {
                "store_key": threat_key(),
                "store_value": threat_to_json(),
                "written_at": F.col("received_at"),
            }
        )
        self.upsert(self._completed(entries), label)

    def import_writes(self, writes: DataFrame) -> None:
        """Upsert the latest write for each key from another store's write log."""
        self.upsert(self._completed(latest_per_key(writes, ["store_key"], WRITE_ORDER)))

    def merge(self, scored: DataFrame) -> DataFrame:
        """Upsert the archived threats and return every entry in the store with its merge action.

        ``merge_action`` is ``inserted``, ``replaced``, or ``kept`` if no threat was at least as recent as the entry.
        """
        previous_commit = self.folder.latest()
        self.block(scored)
        is_new = F.col("commit_no") > (previous_commit.number if previous_commit else 0)
        action = (
            F.when(~is_new, "kept")
            .when(F.col("existed"), "replaced")
            .otherwise("inserted")
        )
        merged = latest_per_key(
            self.versions(), self.keys, self.order, F.bool_or(~is_new).alias("existed")
        )
        return merged.select(*ENTRY_FIELDS, action.alias("merge_action"))

    def writes(self) -> DataFrame:
        """Return the versions stored since the last compaction as a write log, including ``expires_at``."""
        deduplicated = latest_per_key(
            self.versions(),
            ["store_key", "written_at"],
            [*MESSAGE_POSITION, "commit_no"],
        )
        return deduplicated.withColumnRenamed("commit_no", "write_id").select(
            *WRITE_FIELDS, "expires_at"
        )

    def drop_expired(self, as_of: Column | datetime) -> None:
        """Compact the store, keeping only unexpired entries."""
        self.compact(keep=F.col("expires_at") > as_of)

    def _completed(self, entries: DataFrame) -> DataFrame:
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in ORIGIN_FIELDS.items()
            if name not in entries.columns
        }
        return entries.withColumns(
            {"expires_at": add_seconds("written_at", self.ttl_seconds), **missing_cols}
        )


def scan_store(
    spark: SparkSession, location: str, missing_ok: bool = False
) -> DataFrame:
    """Read the writes from a ``BlockStore`` or a plain Parquet write log.

    Raises if the location holds neither, as for any other failure, because a firewall would respond to an
    empty list by unblocking every IP. With ``missing_ok``, a missing location is treated as an empty
    store, provided that its parent folder exists.
    """
    path = StoragePath(spark, location)
    if CommitFolder(spark, location).is_in_use():
        return BlockStore(spark, location).writes()
    if missing_ok and not path.exists() and path.parent_exists():
        return empty_dataframe(spark, WRITE_FIELDS)
    if not missing_ok and not WRITE_FIELDS.keys() <= set(
        spark.read.parquet(str(location)).columns
    ):
        raise ValueError(f"{location} holds no block store")
    return read_parquet(spark, location, WRITE_FIELDS)
