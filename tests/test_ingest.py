import json
import logging
from datetime import date

import pytest

from tests.compare import rows
from tests.made_up import at, make_event, create_df, make_log, make_message
from threatlens.ingest.audits import audit_fields
from threatlens.ingest.publish import DeliveryError, publish_events
from threatlens.ingest.quarantine import EventTable
from threatlens.ingest.unify import unify_feeds
from threatlens.plans import ingest, inputs
from threatlens.schemas import ARCHIVE_FIELDS, LOG_FIELDS, MESSAGE_FIELDS, json_name
from threatlens.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)


def test_published_messages_decode_to_source_events(spark, awkward_dir):
    published_df = ingest.publish_log_events(spark, awkward_dir)
    events = rows(inputs.read_archive(spark, awkward_dir), "log_id", *LOG_FIELDS)

    assert rows(published_df, "log_id", *LOG_FIELDS) == events
    for (_, message), (_, *values) in zip(
        rows(published_df, "log_id", "message"), events
    ):
        assert list(json.loads(message).items()) == list(
            zip(map(json_name, LOG_FIELDS), values)
        )


def test_publish_reports_metrics_and_raises_on_delivery_failure(spark, tmp_path):
    logs_df = create_df(spark, [make_log(1, 0), make_log(2, 1)], ARCHIVE_FIELDS)
    report = publish_events(logs_df, FolderTopic(str(tmp_path / "topic")))
    assert report.n_sent == 2
    assert report.events_per_second > 0

    (tmp_path / "file").touch()
    with pytest.raises(DeliveryError):
        publish_events(logs_df, FolderTopic(str(tmp_path / "file" / "topic")))


def test_publish_logs_progress_and_never_reuses_offsets(spark, tmp_path, caplog):
    topic = FolderTopic(str(tmp_path))
    with caplog.at_level(logging.INFO, "threatlens"):
        for _ in range(2):
            publish_events(
                create_df(spark, [make_log(1, 0), make_log(2, 1)], ARCHIVE_FIELDS),
                topic,
                report_seconds=0.02,
            )
    assert len(set(rows(topic.read(spark), "partition_no", "offset_no"))) == 4
    assert " of 2 messages at " in caplog.text


def test_kafka_options():
    topic = KafkaTopic("broker:1", max_batch_messages=500)
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "network-raw-logs",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert (
        topic.writer_options().items()
        >= {"topic": "network-raw-logs", "kafka.compression.type": "snappy"}.items()
    )


def test_kafka_records_convert_to_messages_and_back_without_key(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    record = {
        "key": b"k",
        "value": b"{}",
        "partition": 3,
        "offset": 2**33,
        "timestamp": at(5),
    }
    messages_df = from_kafka_records(create_df(spark, [record], schema))

    assert dict(messages_df.dtypes) == MESSAGE_FIELDS
    assert rows(messages_df) == [(3, 2**33, at(5), b"{}")]
    assert to_kafka_records(messages_df).dtypes == [("value", "binary")]


def test_ingest_deduplicates_overlapping_batches(spark, tmp_path):
    # The payload at offset 2 is intentionally malformed.
    first_batch = [
        make_message(1, 3600),
        make_message(1, 3600),
        {**make_message(2, 3601), "payload": b"\xfe{"},
    ]
    table = EventTable(spark, tmp_path)

    assert table.ingest(create_df(spark, first_batch, MESSAGE_FIELDS))
    assert not EventTable(spark, tmp_path).ingest(
        create_df(spark, first_batch, MESSAGE_FIELDS)
    )
    assert table.ingest(
        create_df(spark, [*first_batch, make_message(3, 10)], MESSAGE_FIELDS)
    )

    assert rows(table.events(), "offset_no", "date", "hour", *LOG_FIELDS) == [
        (1, date(2025, 3, 30), 1, *make_event(3600).values()),
        (3, date(2025, 3, 30), 0, *make_event(10).values()),
    ]
    assert rows(table.quarantine(), "offset_no", "payload", "verdict") == [
        (2, b"\xfe{", "malformed")
    ]
    assert list(tmp_path.glob("*/*/verdict=ok/date=2025-03-30/hour=1/*.parquet"))


def test_unify_feeds_counts_duplicates_and_dropped_rows(spark, tmp_path):
    invalid_event = make_event(0, timestamp_text="soon")
    feeds = {
        "a": [make_event(1), invalid_event],
        "b": [
            make_event(1),
            make_event(1),
            make_event(2),
            invalid_event,
            invalid_event,
        ],
        "c": [],
    }
    unified = unify_feeds(
        {name: create_df(spark, events, LOG_FIELDS) for name, events in feeds.items()},
        tmp_path,
    )

    assert rows(unified.events, "event_time", "n_copies", "feed") == [
        (at(1), 3, "a"),
        (at(2), 1, "b"),
    ]
    assert unified.n_left_out == {"a": 1, "b": 2, "c": 0}
    assert list(tmp_path.glob("*/*/event_date=2025-03-30/*.parquet"))


def test_field_audit_uses_last_value_of_duplicate_json_key(spark):
    payload = b'{"a": 1, "a": "x", "b": {"c": 1, "c": 2}, "d": 1.0, "e": 1e2,'
    payload += b' "f": -2147483648, "g": 2147483648, "": []}'
    audit_df = audit_fields(
        create_df(spark, [{**make_message(1, 0), "payload": payload}], MESSAGE_FIELDS)
    )
    expected_types = {
        "": "array",
        "a": "string",
        "b": "object",
        "d": "number",
        "e": "number",
        "f": "int",
        "g": "number",
    }
    assert rows(audit_df, "member_name", "json_kind") == list(expected_types.items())
