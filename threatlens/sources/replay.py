"""Replay a recorded table as a stream, in its original arrival order."""

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.schemas import MESSAGE_ORDER
from threatlens.sources.files import StoragePath
from threatlens.sources.ordered_files import deliver_files, stage_files
from threatlens.sources.workspace import new_folder

MIN_BATCHES = 3
MIN_FILE_ROWS = 10_000
MAX_FILE_ROWS = 2_000_000


class Replay:
    """A file stream over a copy of ``rows``, range-partitioned into evenly sized files.

    Each micro-batch reads at most one file per core, so a larger table produces more batches rather
    than larger tasks. When used as a context manager, the replay deletes its copy on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str] = MESSAGE_ORDER,
        min_batches: int = MIN_BATCHES,
    ) -> None:
        self._spark = rows.sparkSession
        self._rows = rows
        self._order = order
        self._folder = new_folder(self._spark, "replay")
        self._waiting: deque[str] = deque()
        self._n_loads = 0

        self._n_rows, n_cores = (
            max(rows.count(), 1),
            self._spark.sparkContext.defaultParallelism,
        )
        self.batch_files = min(
            n_cores, math.ceil(self._n_rows / (min_batches * MIN_FILE_ROWS))
        )
        self.n_batches = max(
            min_batches, math.ceil(self._n_rows / (self.batch_files * MAX_FILE_ROWS))
        )
        self.inbox = f"{self._folder}/inbox"
        StoragePath(self._spark, self.inbox).make_folder()

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *error: object) -> None:
        StoragePath(self._spark, self._folder).remove()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        reader = self._spark.readStream.schema(self._rows.schema)
        return reader.option("maxFilesPerTrigger", self.batch_files).parquet(self.inbox)

    def load(self, condition: Column | None = None) -> "Replay":
        """Stage rows for delivery, optionally filtered by ``condition``."""
        self._n_loads += 1
        staging_dir = f"{self._folder}/load-{self._n_loads}"
        df = self._rows
        n_files = self.n_batches * self.batch_files
        if condition is not None:
            df = df.filter(condition)
            n_files = max(1, round(n_files * df.count() / self._n_rows))
        # A unique row ID breaks ties, so a large group of duplicates can span several files.
        indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
        partitioned_df = indexed_df.repartitionByRange(
            n_files, *self._order, "_row"
        ).drop("_row")
        self._waiting.extend(stage_files(partitioned_df, staging_dir))
        return self

    def deliver(self, n_batches: int | None = None) -> "Replay":
        """Move the next ``n_batches`` of staged files (default: all) into the stream's input directory."""
        n_files = (
            len(self._waiting) if n_batches is None else n_batches * self.batch_files
        )
        next_files = [
            self._waiting.popleft() for _ in range(min(n_files, len(self._waiting)))
        ]
        deliver_files(self._spark, next_files, self.inbox)
        return self

    def play(self) -> DataFrame:
        """Stage and deliver the whole table, then return its stream."""
        return self.load().deliver().stream()
