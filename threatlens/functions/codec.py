"""JSON encoding and decoding of log events and threat records."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.schemas import LOG_FIELDS, THREAT_FIELDS, Fields, to_ddl, json_name

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEEP_NULLS = {"ignoreNullFields": "false"}

# The sentinel field name is random so that senders cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"


def decode_payload(payload: str = "payload") -> Column:
    """Decode a binary payload to a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col(payload).cast("string"))


def with_json_object(
    df: DataFrame, name: str, text: Column | str, schema: Fields | None = None
) -> DataFrame:
    """Add ``text`` parsed as a ``schema`` struct or a map of variants; null unless it is exactly one JSON object.

    On its own, ``from_json`` ignores trailing content and parses malformed input as if it were ``{}``.
    Wrapping the text in an array, followed by a sentinel, detects both cases. Extracting the element
    with a generator also blocks predicate pushdown, which would parse the JSON again.
    """
    object_type = (
        "map<string, variant>"
        if schema is None
        else f"struct<{to_ddl({**schema, _END_SENTINEL: 'int'})}>"
    )
    wrapped_json = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":1}}]'))
    is_single_object = (
        f"size(_items) = 2 AND get(_items, 1)['{_END_SENTINEL}'] IS NOT NULL"
    )
    first_item = F.expr(f"if({is_single_object}, slice(_items, 1, 1), NULL)")
    return (
        df.withColumn(
            "_items", F.from_json(wrapped_json, f"array<{object_type}>", STRICT_JSON)
        )
        .withColumn(name, F.explode_outer(first_item))
        .drop("_items")
    )


def with_json_fields(
    df: DataFrame, text: Column, schema: Fields, columns: Iterable[str] | None = None
) -> DataFrame:
    """Add the fields of the JSON object in ``text`` as columns, plus ``is_object``.

    No rows are dropped: a missing or mistyped field is null, and all fields are null if the text is not a
    JSON object. Passing only the required ``columns`` lets the parser skip the other fields.
    """
    selected_columns = list(schema if columns is None else columns)
    json_schema = {json_name(column): schema[column] for column in selected_columns}
    field_exprs = (
        f"{_json_field_sql(json_name(column), schema[column])} AS `{column}`"
        for column in selected_columns
    )
    return (
        with_json_object(df.withColumn("_json", text), "_record", "_json", json_schema)
        .selectExpr("*", *field_exprs, "_record IS NOT NULL AS is_object")
        .drop("_json", "_record")
    )


def _json_field_sql(name: str, data_type: str) -> str:
    """Build the SQL expression that extracts a JSON field.

    Spark coerces booleans, arrays and objects to strings, so ambiguous values are reparsed to check their type.
    """
    value = f"_record.`{name}`"
    if data_type != "string":
        return value
    is_ambiguous = (
        f"(substr({value}, 1, 1) IN ('[', '{{') OR {value} IN ('true', 'false'))"
    )
    json_type = f"schema_of_variant(from_json(_json, '`{name}` variant').`{name}`)"
    return f"if({is_ambiguous}, if({json_type} = 'STRING', {value}, NULL), {value})"


def json_record(schema: Fields) -> Column:
    """Build a struct of the columns in ``schema``, aliased to their JSON field names."""
    return F.expr(
        f"struct({', '.join(f'`{column}` AS `{json_name(column)}`' for column in schema)})"
    )


def event_to_json() -> Column:
    """Serialize the ten log fields to a binary JSON payload, including null fields."""
    return F.to_json(json_record(LOG_FIELDS), KEEP_NULLS).cast("binary")


def threat_to_json() -> Column:
    """Serialize a scored request to a JSON threat record, including null fields."""
    return F.to_json(json_record(THREAT_FIELDS), KEEP_NULLS)


def threat_from_json(
    entries: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Add the fields of the threat record in ``store_value``, exactly as they were stored."""
    return with_json_fields(entries, F.col("store_value"), THREAT_FIELDS, columns)
