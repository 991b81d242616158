"""Jobs that publish, decode, load and audit the log feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.codec import decode_payload
from threatlens.functions.times import floor_time
from threatlens.ingest import audits
from threatlens.ingest.decode import (
    normalize_alt_log,
    parse_log_json,
    with_canonical_times,
)
from threatlens.ingest.publish import publish_events
from threatlens.ingest.quarantine import EventTable
from threatlens.ingest.unify import unify_feeds
from threatlens.plans import inputs
from threatlens.schemas import LOG_FIELDS, MESSAGE_POSITION
from threatlens.sources.topics import FolderTopic
from threatlens.sources.workspace import new_folder


def publish_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as JSON messages to a file-backed topic, then read them back and parse them."""
    topic = FolderTopic(new_folder(spark, "topic"))
    publish_events(inputs.read_archive(spark, data_dir), topic)
    messages = topic.read(spark).withColumn("message", decode_payload())
    return parse_log_json(messages).select("log_id", "message", *LOG_FIELDS)


def parse_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each captured message into a typed event. Malformed messages yield null fields."""
    return parse_log_json(inputs.messages(spark, data_dir)).withColumnRenamed(
        "received_at", "processing_time"
    )


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid messages into an event table, quarantine the rest, and return each message's outcome."""
    table = EventTable(spark, new_folder(spark, "events"))
    table.ingest(inputs.messages(spark, data_dir))
    event_hour = floor_time("event_time", 3600).alias("event_hour")
    accepted = table.events().select(
        *MESSAGE_POSITION, "verdict", event_hour, "source_ip"
    )
    payload_bytes = F.length("payload").cast("bigint").alias("payload_bytes")
    rejected = table.quarantine().select(*MESSAGE_POSITION, "verdict", payload_bytes)
    return accepted.unionByName(rejected, allowMissingColumns=True)


def normalize_alt_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize log lines in the alternate format to the standard ten-field schema."""
    return normalize_alt_log(inputs.read_alt_lines(spark, data_dir))


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's timestamp string and format it as ISO 8601 UTC and in the viewer's time zone."""
    events = with_canonical_times(
        inputs.read_archive(spark, data_dir), inputs.VIEWER_ZONE
    )
    return events.select("log_id", "event_time", "iso_offset", "iso_z", "local_time")


def unify_log_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive, topic and alternate-format feeds into one deduplicated event table."""
    feeds = {
        "archive": inputs.read_archive(spark, data_dir),
        "topic": parse_log_json(inputs.messages(spark, data_dir)),
        "alt": normalize_alt_log(inputs.read_alt_lines(spark, data_dir)),
    }
    return unify_feeds(feeds, new_folder(spark, "unified")).events.drop("event_date")


def ingest_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative event count and mean ingest rate at five-second intervals."""
    return audits.compute_ingest_rate(inputs.read_archive(spark, data_dir))


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag per server and five-minute window, to detect stalls and clock skew."""
    return audits.compute_delivery_lag(inputs.read_archive(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate offsets in the captured messages, per topic partition."""
    return audits.audit_offsets(inputs.messages(spark, data_dir))


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in raw messages, to expose schema drift hidden by permissive parsing."""
    return audits.audit_fields(inputs.messages(spark, data_dir))
