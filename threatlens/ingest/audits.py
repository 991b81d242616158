"""Health checks for the log feed: ingest rate, delivery lag, lost messages and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.defaults import LATENESS_SECONDS
from threatlens.functions.codec import decode_payload, with_json_object
from threatlens.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    micros_between,
    parse_iso_time,
)
from threatlens.operators.keyed import null_safe_join
from threatlens.operators.quantiles import quantiles_from_chunks, value_chunk
from threatlens.operators.ranking import running_totals
from threatlens.schemas import LOG_FIELDS, MESSAGE_ORDER, json_name
from threatlens.session import session_settings
from threatlens.sources.workspace import materialize

# Offsets are aggregated in progressively wider ranges, from 2**14 offsets up to a whole topic partition.
_OFFSET_RANGE_BITS = (14, 32, 48, None)

# The name and JSON type of each field in the "members" map, in source order.
_FIELD_TYPES_SQL = """
    transform(map_entries(members), member -> struct(
        member.key AS member_name,
        CASE substring_index(schema_of_variant(member.value), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BIGINT' THEN if(try_cast(member.value AS int) IS NULL, 'number', 'int')
            WHEN 'VOID' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END AS json_kind))
"""
_DEDUPLICATE_FIELDS_SQL = """
    filter(shape, (member, i) -> NOT array_contains(slice(shape.member_name, i + 2, size(shape)), member.member_name))
"""


def compute_ingest_rate(events: DataFrame, interval_seconds: int = 5) -> DataFrame:
    """Compute the event count, running total and cumulative mean rate for each non-empty arrival interval."""
    bucket_end = add_seconds(
        floor_time("received_at", interval_seconds), interval_seconds
    ).alias("bucket_end")
    counts = materialize(events.groupBy(bucket_end).agg(F.count("*").alias("n_events")))
    first_bucket_end = counts.agg(F.min("bucket_end")).scalar()
    elapsed = (
        micros_between(first_bucket_end, "bucket_end") / MICROS_PER_SECOND
        + interval_seconds
    )
    total = F.col("n_events_so_far")
    return running_totals(
        counts, [], "bucket_end", floor_time("bucket_end", 3600), ["n_events"]
    ).select(
        "bucket_end", "n_events", total.alias("total"), (total / elapsed).alias("eps")
    )


def compute_delivery_lag(
    events: DataFrame,
    period_seconds: int = 300,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute statistics on the lag from event time to arrival, per server and period.

    Percentiles are exact and exclude negative lags, which indicate sender clock skew.
    """
    keys = ["destination_ip", "period_start"]
    lags = events.select(
        "destination_ip",
        floor_time("received_at", period_seconds).alias("period_start"),
        micros_between(parse_iso_time(), "received_at").alias("lag_us"),
    )
    lag = F.col("lag_us")
    chunks = materialize(
        lags.groupBy(*keys, value_chunk("lag_us")).agg(
            F.count("*").alias("n_events"),
            F.count_if(lag.isNull()).alias("n_no_time"),
            F.count_if(lag < 0).alias("n_future"),
            F.count_if(lag > lateness_seconds * MICROS_PER_SECOND).alias("n_late"),
            F.count_if(lag >= 0).alias("n"),
            F.max(F.when(lag >= 0, lag)).alias("max_lag_us"),
        )
    )
    count_columns = ("n_events", "n_no_time", "n_future", "n_late")
    percentiles = {"p50_lag_us": 50, "p99_lag_us": 99}
    totals = chunks.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("max_lag_us").alias("max_lag_us")
    )
    quantiles = quantiles_from_chunks(
        lags.withColumn("n", F.lit(1)), chunks, keys, "lag_us", percentiles
    )
    return null_safe_join(totals, quantiles, keys, "left").select(
        *keys, *count_columns, *percentiles, "max_lag_us"
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Count duplicate messages and offset gaps per topic partition.

    Summaries of adjacent offset ranges are merged hierarchically, so no task has to sort a whole
    topic partition.
    """
    ranges = (
        messages.groupBy("partition_no", "offset_no")
        .count()
        .selectExpr(
            "partition_no",
            "offset_no AS first_offset",
            "offset_no AS last_offset",
            "1L AS n_messages",
            "count - 1 AS n_repeated",
            "0L AS n_gaps",
            "0L AS n_missing",
            "0L AS longest_gap",
        )
    )
    for bits in _OFFSET_RANGE_BITS:
        ranges = _merge_offset_ranges(ranges, bits)
    return ranges


def _merge_offset_ranges(ranges: DataFrame, bits: int | None) -> DataFrame:
    offset_window = Window.partitionBy("partition_no", "parent").orderBy("first_offset")
    gap = F.coalesce(
        F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1, F.lit(0)
    )
    return (
        ranges.withColumn(
            "parent", F.lit(0) if bits is None else F.shiftright("first_offset", bits)
        )
        .withColumn("gap", gap)
        .groupBy("partition_no", "parent")
        .agg(
            F.expr("min(first_offset) AS first_offset"),
            F.expr("max(last_offset) AS last_offset"),
            F.expr("sum(n_messages) AS n_messages"),
            F.expr("sum(n_repeated) AS n_repeated"),
            F.expr("sum(n_gaps) + count_if(gap > 0) AS n_gaps"),
            F.expr("sum(n_missing + gap) AS n_missing"),
            F.expr("max(greatest(longest_gap, gap)) AS longest_gap"),
        )
        .drop("parent")
    )


def audit_fields(messages: DataFrame) -> DataFrame:
    """Report the top-level fields in the messages, their JSON types and when each was first seen.

    Messages are first grouped by schema, which has low cardinality, so only distinct schemas are
    exploded into fields. If a message has duplicate keys, the last value is used.
    """
    schema_counts = (
        with_json_object(messages, "members", decode_payload())
        .filter(F.isnotnull("members"))
        .select(*MESSAGE_ORDER, F.expr(_FIELD_TYPES_SQL).alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(F.count("*").alias("n_messages"), F.min("received_at").alias("first_seen"))
    )
    # Without this setting, a duplicate key in a nested object would exclude the whole message from the audit.
    with session_settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        schema_counts = materialize(schema_counts)
    return (
        schema_counts.select(
            F.inline(F.expr(_DEDUPLICATE_FIELDS_SQL)), "n_messages", "first_seen"
        )
        .groupBy("member_name", "json_kind")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            F.col("member_name").isin(*map(json_name, LOG_FIELDS)).alias("in_schema"),
            F.min("first_seen").alias("first_seen"),
        )
    )
