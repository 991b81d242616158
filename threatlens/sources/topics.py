"""The raw log topic, backed by either Kafka or a directory of message files.

Both provide a stream with the columns ``partition_no``, ``offset_no``, ``received_at`` and ``payload``.
"""

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.defaults import BROKER, LOG_TOPIC
from threatlens.schemas import ARCHIVE_ORDER, MESSAGE_FIELDS, to_ddl
from threatlens.sources.files import StoragePath
from threatlens.sources.ordered_files import deliver_files, stage_files

# Producer settings tuned for throughput: compressed batches and leader-only acks.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "snappy",
    "kafka.acks": "1",
    "kafka.linger.ms": "5",
}

PUBLISHED_FIELDS = {"log_id": "bigint", **MESSAGE_FIELDS}
MESSAGES_PER_FILE = 2_000_000

# Small writes are still parallelized across cores, with at least this many messages per file.
_MIN_MESSAGES_PER_TASK = 20_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

    broker: str = BROKER
    topic: str = LOG_TOPIC
    starting_offsets: str = "latest"
    max_batch_messages: int | None = None

    def reader_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.broker,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
        }
        if self.max_batch_messages:
            options["maxOffsetsPerTrigger"] = str(self.max_batch_messages)
        return options

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.broker,
            "topic": self.topic,
            **PRODUCER_OPTIONS,
        }

    def subscribe(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Return the message stream. Spark applies ``starting_offsets`` only if the checkpoint has no offsets."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def send(self, logs_df: DataFrame, payload: Column) -> None:
        """Publish each payload without a key. Blocks until the broker has acknowledged all messages."""
        records_df = to_kafka_records(logs_df.withColumn("payload", payload))
        records_df.write.format("kafka").options(**self.writer_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files, consumed in modification time order.

    Supports one producer at a time. With ``start_at_end``, a new subscriber skips existing files.
    """

    location: str
    max_batch_files: int | None = None
    start_at_end: bool = False
    messages_per_file: int = MESSAGES_PER_FILE

    def subscribe(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Return the message stream. The start position is checkpointed, so a restart skips no messages."""
        reader = spark.readStream.schema(to_ddl(MESSAGE_FIELDS))
        if self.max_batch_files:
            reader = reader.option("maxFilesPerTrigger", self.max_batch_files)
        messages_df = reader.parquet(self.location)
        checkpoint_path = StoragePath(spark, checkpoint_dir)
        start_marker = checkpoint_path / "subscribed_after"
        if self.start_at_end and not checkpoint_path.list_names():
            start_marker.create(
                str(StoragePath(spark, self.location).newest_file_time())
            )
        if not start_marker.exists():
            return messages_df
        return messages_df.filter(
            F.unix_millis("_metadata.file_modification_time")
            > int(start_marker.read_text())
        )

    def send(self, logs_df: DataFrame, payload: Column) -> None:
        """Publish one message per archived event, with files sequenced in arrival order.

        There is no broker to assign offsets, so each call gets its own topic partition and ``log_id`` is the offset.
        """
        spark = logs_df.sparkSession
        n_messages = logs_df.count()
        topic_dir = StoragePath(spark, self.location)
        topic_dir.make_folder()
        if not n_messages:
            return
        n_tasks = min(
            spark.sparkContext.defaultParallelism, n_messages // _MIN_MESSAGES_PER_TASK
        )
        n_files = max(n_tasks, math.ceil(n_messages / self.messages_per_file))
        sorted_df = logs_df.repartitionByRange(
            n_files, *ARCHIVE_ORDER
        ).sortWithinPartitions(*ARCHIVE_ORDER)
        partition_no = F.lit(topic_dir.newest_file_time()).cast("bigint")
        cols = {
            "partition_no": partition_no,
            "offset_no": F.col("log_id"),
            "payload": payload,
        }
        # Spark readers ignore names that start with an underscore.
        temp_dir = f"{self.location}/_sending-{uuid.uuid4().hex}"
        deliver_files(
            spark,
            stage_files(
                sorted_df.withColumns(cols).select(*PUBLISHED_FIELDS), temp_dir
            ),
            self.location,
        )
        StoragePath(spark, temp_dir).remove()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return spark.read.schema(to_ddl(PUBLISHED_FIELDS)).parquet(self.location)


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records_df.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink."""
    return messages_df.select(F.col("payload").alias("value"))
