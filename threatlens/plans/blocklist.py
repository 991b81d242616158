"""Jobs that read, export, maintain and evaluate the block list, as of the latest input timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.blocklist import active, enforcement, exports, history
from threatlens.blocklist.maintenance import (
    ThreatWriteLog,
    find_invalid_writes,
    reconcile_blocks,
)
from threatlens.blocklist.store import BlockStore
from threatlens.functions.codec import threat_from_json
from threatlens.functions.times import get_max_timestamp
from threatlens.plans import inputs
from threatlens.sources.commits import publish_table
from threatlens.sources.workspace import new_folder


def active_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each active threat, or no rows if the block store was never written to."""
    return active.active_threats(
        inputs.read_active_entries(spark, data_dir, missing_ok=True)
    )


def active_threat_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active threat count and alert flag for the dashboard."""
    return active.active_threat_count(inputs.read_active_entries(spark, data_dir))


def blocked_ip_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a flat list of blocked IPs for a firewall."""
    return exports.export_blocked_ips(
        inputs.read_active_entries(spark, data_dir), new_folder(spark, "blocked-ips")
    )


def threat_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of active threats, ranked newest first."""
    return active.threat_board(
        inputs.read_active_entries(spark, data_dir), inputs.VIEWER_ZONE
    )


def threat_snapshot_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active threats and blocked IPs as paginated JSON documents."""
    return exports.export_snapshot(
        inputs.read_active_entries(spark, data_dir), new_folder(spark, "documents")
    )


def block_list_cidr_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse blocked IPs into a minimal set of CIDR ranges, for firewalls with limited rule capacity."""
    return active.collapse_to_cidrs(
        threat_from_json(inputs.read_active_entries(spark, data_dir), ["source_ip"])
    )


def approx_block_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the block list as a Bloom filter and check each archived source IP against it."""
    location = new_folder(spark, "block-filter")
    exports.export_block_filter(inputs.read_active_entries(spark, data_dir), location)
    requests = inputs.read_archive(spark, data_dir).filter(F.isnotnull("source_ip"))
    return exports.screen_addresses(
        requests.groupBy("source_ip").agg(F.count("*").alias("n_requests")), location
    )


def replay_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive and return each blocked IP, the reason, and whether the block is still active."""
    as_of = get_max_timestamp(inputs.read_archive(spark, data_dir))
    return active.block_list_from_threats(
        inputs.read_scored_archive(spark, data_dir), as_of
    )


def threat_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's threats into a copy of the block store, and return the merged store."""
    store = BlockStore(spark, new_folder(spark, "store"))
    store.import_writes(inputs.store_writes(spark, data_dir))
    merged = store.merge(inputs.read_scored_archive(spark, data_dir))
    threat_columns = ["source_ip", "timestamp_text", "ml_score"]
    return threat_from_json(merged, threat_columns).select(
        "store_key",
        "merge_action",
        "written_at",
        "expires_at",
        "store_value",
        *threat_columns
    )


def threat_store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune a copy of the threat log to its active entries, and report the removals per period."""
    writes = inputs.store_writes(spark, data_dir)
    threat_log = ThreatWriteLog(spark, new_folder(spark, "threat-log"))
    threat_log.load(writes)
    return threat_log.prune(get_max_timestamp(writes, "written_at"))


def threat_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid store writes that would feed incorrect data to a firewall or the dashboard."""
    return find_invalid_writes(inputs.store_writes(spark, data_dir))


def block_list_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live model's blocks with the shared store, reporting matched and unmatched entries."""
    writes = inputs.store_writes(spark, data_dir)
    return reconcile_blocks(
        inputs.read_scored_archive(spark, data_dir),
        writes,
        get_max_timestamp(writes, "written_at"),
    )


def active_threat_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active threat count at two-second polling intervals over the store's history."""
    return history.build_active_timeline(inputs.store_writes(spark, data_dir))


def firewall_delta_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a per-minute feed of block list additions and removals."""
    return publish_table(
        history.build_delta_feed(inputs.store_writes(spark, data_dir)),
        new_folder(spark, "delta-feed"),
    )


def block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contiguous block intervals per IP, to identify long blocks and repeat offenders."""
    return history.block_episodes(inputs.read_scored_archive(spark, data_dir))


def firewall_enforcement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that were served while their source IP was on the shared block list."""
    served = enforcement.find_events_served_while_blocked(
        inputs.read_archive(spark, data_dir), inputs.store_writes(spark, data_dir)
    )
    return served.select(
        "log_id",
        "source_ip",
        "received_at",
        "attack_type",
        "write_id",
        "block_age_ms",
        "stored_score",
    )


def block_lifetime_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blocked attacks with blocked benign traffic for TTLs from 30 seconds to one hour."""
    return enforcement.evaluate_ttl_coverage(
        inputs.read_scored_archive(spark, data_dir)
    )


def inline_blocking_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate enforcing blocks upstream of the detector, and report the rejected requests per IP."""
    return enforcement.replay_inline_blocking(
        inputs.read_scored_archive(spark, data_dir)
    )
