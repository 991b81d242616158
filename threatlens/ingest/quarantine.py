"""Load valid messages into an event table and quarantine invalid ones with a rejection reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.codec import decode_payload, with_json_fields
from threatlens.functions.times import to_utc_ntz, utc_date
from threatlens.ingest.decode import with_event_time
from threatlens.schemas import (
    LOG_FIELDS,
    MESSAGE_FIELDS,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
)
from threatlens.sources.commits import CommitFolder, rebalance_for_write

ACCEPTED = "ok"

# Reasons for rejecting a message. The first that applies is recorded.
REJECTION_RULES = {
    "empty": "payload IS NULL OR length(payload) = 0",
    "malformed": "NOT is_object",
    "bad_time": "event_time IS NULL",
    "no_source": "source_ip IS NULL OR source_ip = ''",
    "bad_number": "(response_status >= 0 AND response_size >= 0 AND latency_ms >= 0) IS NOT TRUE",
}

_PARTITION_FIELDS = {"verdict": "string", "date": "date", "hour": "int"}
_STORED_FIELDS = {
    **MESSAGE_FIELDS,
    **LOG_FIELDS,
    "event_time": "timestamp",
    **_PARTITION_FIELDS,
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the log fields, ``event_time`` and ``verdict``, which is ``ok`` or the rejection reason."""
    reasons = (
        F.when(F.expr(condition), reason)
        for reason, condition in REJECTION_RULES.items()
    )
    events = with_event_time(with_json_fields(messages, decode_payload(), LOG_FIELDS))
    return events.withColumn("verdict", F.coalesce(*reasons, F.lit(ACCEPTED)))


class EventTable:
    """A table of accepted events and quarantined messages.

    A single write produces both the ``verdict=ok`` and ``verdict=<reason>`` partitions, so each message is
    decoded once and lands in exactly one of them even if the job fails. Rows are further partitioned
    by UTC date and hour, using event time for accepted events and arrival time for rejected messages.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = CommitFolder(spark, location)

    def ingest(self, messages: DataFrame) -> bool:
        """Deduplicate messages and append those not yet stored. Return whether any were written."""
        min_received_at = messages.agg(F.min("received_at")).scalar()
        existing_messages = self._folder.read(_STORED_FIELDS).filter(
            F.col("received_at") >= min_received_at
        )
        new_messages = messages.distinct().join(
            existing_messages, list(MESSAGE_POSITION), "left_anti"
        )

        is_accepted = F.col("verdict") == ACCEPTED
        partition_time = F.when(is_accepted, F.col("event_time")).otherwise(
            F.col("received_at")
        )
        df = validate_messages(new_messages).select(
            *MESSAGE_ORDER,
            F.when(~is_accepted, F.col("payload")).alias("payload"),
            *(
                F.when(is_accepted, F.col(field)).alias(field)
                for field in (*LOG_FIELDS, "event_time")
            ),
            "verdict",
            utc_date(partition_time).alias("date"),
            F.hour(to_utc_ntz(partition_time)).alias("hour"),
        )
        return (
            self._folder.append(
                rebalance_for_write(df, *_PARTITION_FIELDS),
                partition_by=list(_PARTITION_FIELDS),
            )
            is not None
        )

    def events(self) -> DataFrame:
        """Return the accepted events. Filters on ``date`` and ``hour`` use partition pruning."""
        return (
            self._folder.read(_STORED_FIELDS)
            .filter(F.col("verdict") == ACCEPTED)
            .drop("payload")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their raw payloads."""
        rejected = self._folder.read(_STORED_FIELDS).filter(
            F.col("verdict") != ACCEPTED
        )
        return rejected.select(*MESSAGE_FIELDS, *_PARTITION_FIELDS)
