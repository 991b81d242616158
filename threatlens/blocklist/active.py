"""Point-in-time views of the block list for firewalls, services and the dashboard."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.blocklist.store import get_latest_threat_per_ip, scan_store
from threatlens.defaults import BLOCK_TTL_SECONDS
from threatlens.functions.addresses import (
    format_cidr,
    ipv4_number,
    is_threat_key,
    network_size,
)
from threatlens.functions.codec import KEEP_NULLS, json_record, threat_from_json
from threatlens.functions.display import attack_badge, confidence_label, request_target
from threatlens.functions.times import add_seconds, is_recent, time_of_day
from threatlens.ingest.decode import with_event_time
from threatlens.operators.keyed import latest_per_key
from threatlens.operators.ranking import global_row_number
from threatlens.operators.runs import consecutive_ranges
from threatlens.schemas import THREAT_FIELDS, WRITE_ORDER

PAGE_SIZE = 1_000

# Top-level fields of the two JSON documents served to clients.
DOCUMENT_MEMBERS = {"threats": ("count", "threats"), "blocked_ips": ("blocked_ips",)}


def has_value() -> Column:
    """Return whether a write stores a record. A null or empty value is a tombstone that unblocks its key."""
    return F.expr("store_value IS NOT NULL AND store_value != ''")


def get_active_entries(
    writes: DataFrame, as_of: Column | datetime, ttl_seconds: int = BLOCK_TTL_SECONDS
) -> DataFrame:
    """Return the latest write for each threat key that is blocked at ``as_of``, with its ``expires_at``.

    ``BlockStore`` writes already have an expiry set by the writer. All other writes expire after
    ``ttl_seconds``, which lets the scan filter out older rows before any shuffle.
    """
    as_of_col = F.lit(as_of)
    writes = writes.filter(is_threat_key() & (F.col("written_at") <= as_of_col))
    if "expires_at" in writes.columns:
        return latest_per_key(writes, ["store_key"], WRITE_ORDER).filter(
            has_value() & (F.col("expires_at") > as_of_col)
        )
    entries = latest_per_key(
        writes.filter(is_recent("written_at", ttl_seconds, as_of_col)),
        ["store_key"],
        WRITE_ORDER,
    )
    return entries.filter(has_value()).withColumn(
        "expires_at", add_seconds("written_at", ttl_seconds)
    )


def read_active_entries(
    spark: SparkSession,
    location: str,
    as_of: Column | datetime,
    ttl_seconds: int = BLOCK_TTL_SECONDS,
    missing_ok: bool = False,
) -> DataFrame:
    """Read the active entries from the store at ``location``. Do not set ``missing_ok`` when feeding a firewall."""
    return get_active_entries(
        scan_store(spark, location, missing_ok), as_of, ttl_seconds
    )


def active_threats(entries: DataFrame) -> DataFrame:
    """Parse the full threat record from each active entry."""
    return threat_from_json(entries).select("store_key", "expires_at", *THREAT_FIELDS)


def active_threat_count(entries: DataFrame) -> DataFrame:
    """Return one row with the active entry count and an ``alert`` flag that is true when the count is nonzero."""
    return entries.agg(
        F.count("*").alias("threat_count"), (F.count("*") > 0).alias("alert")
    )


def blocked_ips(entries: DataFrame) -> DataFrame:
    """Return blocked IPs with their entry counts. Each IP comes from the record and may differ from the store key."""
    entries_with_ip = threat_from_json(entries, ["source_ip"]).filter(
        F.isnotnull("source_ip")
    )
    return entries_with_ip.groupBy("source_ip").agg(F.count("*").alias("n_entries"))


def block_list_from_threats(
    scored_events: DataFrame,
    as_of: Column | datetime,
    ttl_seconds: int = BLOCK_TTL_SECONDS,
) -> DataFrame:
    """Return each IP's latest archived threat up to ``as_of``, and whether its block is still active."""
    expires_at = add_seconds("received_at", ttl_seconds)
    return get_latest_threat_per_ip(
        scored_events.filter(F.col("received_at") <= as_of)
    ).select(
        "log_id",
        *THREAT_FIELDS,
        F.col("received_at").alias("flagged_at"),
        expires_at.alias("expires_at"),
        (expires_at > as_of).alias("is_active"),
        "n_threats",
    )


def rank_by_recency(threats: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``board_rank``, ranking newest first with nulls last and breaking ties by key."""
    order_by = [F.desc_nulls_last("event_time"), "store_key"]
    return global_row_number(with_event_time(threats), order_by, "board_rank").drop(
        "n_rows"
    )


def threat_board(entries: DataFrame, time_zone: str) -> DataFrame:
    """Build the dashboard's table of active threats, with times formatted in ``time_zone``."""
    display_fields = [
        "timestamp_text",
        "source_ip",
        "http_method",
        "url_path",
        "attack_type",
        "ml_score",
    ]
    return rank_by_recency(
        threat_from_json(entries, display_fields).select("store_key", *display_fields)
    ).select(
        "store_key",
        "board_rank",
        time_of_day("event_time", time_zone).alias("time_label"),
        "source_ip",
        F.col("attack_type").alias("attack_vector"),
        attack_badge().alias("badge"),
        request_target().alias("target"),
        confidence_label().alias("confidence"),
    )


def paginate_threats(entries: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate the block list in key order. Each page has its ``threats``, ``blocked_ips`` and the total ``count``.

    An empty block list still produces one empty page.
    """
    ranked = global_row_number(
        entries.select("store_key", "store_value"), ["store_key"], "place"
    )
    records = threat_from_json(ranked).select(
        F.expr(f"(place - 1) DIV {page_size} + 1").alias("page_no"),
        "n_rows",
        F.struct("place", json_record(THREAT_FIELDS).alias("record")).alias("placed"),
    )
    first_page = entries.sparkSession.sql("SELECT 1L AS page_no, 0L AS n_rows")
    return (
        records.unionByName(first_page, allowMissingColumns=True)
        .groupBy("page_no")
        .agg(
            F.max("n_rows").alias("count"),
            F.sort_array(F.collect_list("placed"))["record"].alias("threats"),
        )
        .withColumn("blocked_ips", F.col("threats.source_ip"))
    )


def build_threat_snapshot(pages: DataFrame) -> DataFrame:
    """Return each page with the dashboard's threat count and alert flag, and its two serialized JSON documents."""
    return pages.select(
        "page_no",
        F.col("count").alias("threat_count"),
        (F.col("count") > 0).alias("alert"),
        "blocked_ips",
        F.to_json(F.struct(*DOCUMENT_MEMBERS["threats"]), KEEP_NULLS).alias(
            "threats_json"
        ),
        F.to_json(F.struct(*DOCUMENT_MEMBERS["blocked_ips"]), KEEP_NULLS).alias(
            "ips_json"
        ),
    )


def collapse_to_cidrs(addresses: DataFrame) -> DataFrame:
    """Return the minimal set of CIDR blocks that covers exactly the valid IPv4 addresses in ``source_ip``.

    At each prefix length, the blocks within a range of consecutive addresses merge pairwise into supernets,
    except for an odd-numbered first block and an even-numbered last block. These unpaired blocks form the result.
    """
    numeric_ips = (
        addresses.select(ipv4_number("source_ip").alias("address")).dropna().distinct()
    )
    unpaired_expr = (
        "array(if(lowest % 2 = 1, lowest, NULL), if(highest % 2 = 0, highest, NULL))"
    )
    return (
        consecutive_ranges(numeric_ips, "address")
        .withColumn("prefix_length", F.expr("explode(sequence(0, 32))"))
        .withColumn("n_addresses", network_size(F.col("prefix_length")))
        .selectExpr(
            "*",
            "(first + n_addresses - 1) DIV n_addresses AS lowest",
            "(last + 1) DIV n_addresses - 1 AS highest",
        )
        .filter("lowest <= highest")
        .withColumn("network_no", F.explode(F.expr(unpaired_expr)))
        .filter(F.isnotnull("network_no"))
        .withColumn(
            "cidr", format_cidr(F.expr("network_no * n_addresses"), "prefix_length")
        )
        .select("cidr", "prefix_length", "n_addresses")
    )
