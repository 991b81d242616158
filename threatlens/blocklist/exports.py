"""Export the block list as files for firewalls, services and edge servers.

Each export replaces the previous one only once it is complete. The ``_current`` file at its location
then points to the new folder; see ``sources.commits``.
"""

import logging

from pyspark.sql import DataFrame

from threatlens.blocklist import active
from threatlens.functions.addresses import threat_key
from threatlens.functions.codec import threat_from_json
from threatlens.operators.bloom import SHARD_FIELDS, build_filter, probe_filter
from threatlens.sources.commits import CommitFolder, publish_table
from threatlens.sources.files import StoragePath
from threatlens.sources.workspace import materialize

log = logging.getLogger(__name__)


def export_blocked_ips(entries: DataFrame, location: str) -> DataFrame:
    """Write the blocked IPs as JSON Lines and return a DataFrame over the written files."""
    return publish_table(active.blocked_ips(entries), location, file_format="json")


def export_blocks(entries: DataFrame, location: str) -> DataFrame:
    """Write each block's IP, expiry and score as JSON Lines, for firewalls that handle expiry themselves."""
    blocks = threat_from_json(entries, ["source_ip", "ml_score"]).filter(
        "source_ip IS NOT NULL"
    )
    return publish_table(
        blocks.select("source_ip", "expires_at", "ml_score"),
        location,
        file_format="json",
    )


def export_networks(entries: DataFrame, location: str) -> DataFrame:
    """Write the minimal set of CIDR ranges that covers exactly the blocked IPv4 addresses, as JSON Lines."""
    return publish_table(
        active.collapse_to_cidrs(active.blocked_ips(entries)),
        location,
        file_format="json",
    )


def export_snapshot(
    entries: DataFrame, location: str, page_size: int = active.PAGE_SIZE
) -> DataFrame:
    """Write each page's documents as JSON files in ``threats/page_no=<n>`` and ``blocked_ips/page_no=<n>``."""
    pages = materialize(active.paginate_threats(entries, page_size))

    def write_documents(path: str) -> None:
        for name, fields in active.DOCUMENT_MEMBERS.items():
            documents = pages.select("page_no", *fields)
            documents.write.partitionBy("page_no").json(
                f"{path}/{name}", ignoreNullFields=False
            )

    folder = CommitFolder(entries.sparkSession, location)
    folder.commit(write_documents)
    folder.point_to_latest()
    return active.build_threat_snapshot(pages)


def export_block_filter(entries: DataFrame, location: str) -> int:
    """Write a Bloom filter of the entries' keys (about two bytes per key) and return its size on disk."""
    keys = materialize(entries.select("store_key"))
    n_keys = keys.count()
    folder = CommitFolder(entries.sparkSession, location)
    commit = folder.commit(build_filter(keys, "store_key", n_keys).write.parquet)
    folder.point_to_latest()
    n_bytes = StoragePath(folder.spark, folder.path(commit)).total_bytes()
    log.info("Wrote a filter of %d blocked keys in %d bytes", n_keys, n_bytes)
    return n_bytes


def screen_addresses(addresses: DataFrame, filter_location: str) -> DataFrame:
    """Add ``maybe_blocked`` by probing the stored Bloom filter for ``source_ip``. There are no false negatives."""
    shards = CommitFolder(addresses.sparkSession, filter_location).read_latest(
        SHARD_FIELDS
    )
    return probe_filter(addresses, threat_key(), shards, "maybe_blocked")
