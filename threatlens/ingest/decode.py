"""Parse raw messages and log lines into typed events. Malformed input yields nulls; no rows are dropped."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.codec import decode_payload, with_json_fields
from threatlens.functions.times import format_iso_time, parse_iso_time, time_of_day
from threatlens.schemas import ALT_LOG_FIELDS, LOG_FIELDS

# Standard names for the alternate schema's fields, and the labels for its attack codes 0 to 3.
ALT_RENAMES = {
    "method": "http_method",
    "path": "url_path",
    "status_code": "response_status",
    "response_size_bytes": "response_size",
}
ALT_ATTACK_CODES = ("Normal", "DDoS", "Brute Force", "SQLi")


def parse_log_json(
    messages: DataFrame, fields: Iterable[str] | None = None
) -> DataFrame:
    """Replace ``payload`` with its parsed log fields: all ten by default, or only ``fields``."""
    return with_json_fields(messages, decode_payload(), LOG_FIELDS, fields).drop(
        "payload", "is_object"
    )


def parse_alt_log(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the alternate schema's fields, renamed to the standard column names."""
    events = with_json_fields(lines, F.col("line_text"), ALT_LOG_FIELDS)
    return events.drop("line_text", "is_object").withColumnsRenamed(ALT_RENAMES)


def normalize_alt_log(lines: DataFrame) -> DataFrame:
    """Normalize alternate-schema lines to the ten log fields. The missing destination IP and latency are null."""
    attack_types = F.array(*map(F.lit, ALT_ATTACK_CODES))
    missing_columns = {
        field: F.lit(None).cast(LOG_FIELDS[field])
        for field in ("destination_ip", "latency_ms")
    }
    events = parse_alt_log(lines).withColumns(
        {"attack_type": F.get(attack_types, "attack_type"), **missing_columns}
    )
    return events.select(*lines.drop("line_text").columns, *LOG_FIELDS)


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, the timestamp reported by the sender; null if it cannot be parsed."""
    return events.withColumn("event_time", parse_iso_time("timestamp_text"))


def with_canonical_times(events: DataFrame, zone: str) -> DataFrame:
    """Add the event time, its two canonical ISO-8601 UTC formats and its local time of day in ``zone``."""
    return with_event_time(events).withColumns(
        {
            "iso_offset": format_iso_time("event_time", "+00:00"),
            "iso_z": format_iso_time("event_time", "Z"),
            "local_time": time_of_day("event_time", zone),
        }
    )
