"""Record schemas, each an ordered mapping from column name to Spark SQL type."""

from collections.abc import Mapping

Fields = Mapping[str, str]

# An HTTP request as logged by the producer.
LOG_FIELDS: Fields = {
    "timestamp_text": "string",
    "source_ip": "string",
    "destination_ip": "string",
    "http_method": "string",
    "url_path": "string",
    "user_agent": "string",
    "response_status": "int",
    "response_size": "int",
    "latency_ms": "int",
    "attack_type": "string",
}

# A flagged request as persisted in the block store.
THREAT_FIELDS: Fields = {
    **LOG_FIELDS,
    "is_error": "int",
    "is_threat": "int",
    "ml_score": "double",
}

# An HTTP request in the alternate log format.
ALT_LOG_FIELDS: Fields = {
    "event_id": "string",
    "timestamp_text": "string",
    "source_ip": "string",
    "method": "string",
    "path": "string",
    "status_code": "int",
    "response_size_bytes": "int",
    "user_agent": "string",
    "is_attack": "int",
    "attack_type": "int",
}

# Maps column names to JSON field names where they differ.
JSON_NAMES = {"timestamp_text": "timestamp"}

MESSAGE_FIELDS: Fields = {
    "partition_no": "bigint",
    "offset_no": "bigint",
    "received_at": "timestamp",
    "payload": "binary",
}
MESSAGE_POSITION = ("partition_no", "offset_no")
MESSAGE_ORDER = ("received_at", *MESSAGE_POSITION)

ARCHIVE_FIELDS: Fields = {"log_id": "bigint", "received_at": "timestamp", **LOG_FIELDS}
ARCHIVE_ORDER = ("received_at", "log_id")

WRITE_FIELDS: Fields = {
    "write_id": "bigint",
    "written_at": "timestamp",
    "store_key": "string",
    "store_value": "string",
}
WRITE_ORDER = ("written_at", "write_id")

LINE_FIELDS: Fields = {"line_id": "bigint", "line_text": "string"}

SAMPLE_FIELDS: Fields = {
    "sample_id": "bigint",
    "response_size": "int",
    "latency_ms": "int",
    "is_error": "int",
    "label": "int",
}

NODE_FIELDS: Fields = {
    "node_id": "bigint",
    "model_name": "string",
    "tree_id": "bigint",
    "node_depth": "int",
    "feature": "string",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "threat_share": "double",
}

RULE_FIELDS: Fields = {
    "rule_id": "bigint",
    "priority": "int",
    "signature": "string",
    "http_method": "string",
    "path_equals": "string",
    "path_contains": "string",
    "agent_prefix": "string",
    "response_status": "int",
}


def to_ddl(fields: Fields) -> str:
    """Convert a field mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def json_name(column: str) -> str:
    """Return the JSON field name for a column."""
    return JSON_NAMES.get(column, column)
