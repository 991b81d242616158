"""Stage and deliver files so that a streaming file source consumes them in row order."""

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from threatlens.sources.files import StoragePath

# Some file systems store modification times with only one-second resolution.
_MILLIS_BETWEEN_FILES = 1000


def stage_files(partitioned_df: DataFrame, path: str) -> list[str]:
    """Write a range-partitioned DataFrame to a new directory and return the file paths in partition order."""
    partitioned_df.write.parquet(path, compression="snappy")
    names = [
        name
        for name in StoragePath(partitioned_df.sparkSession, path).list_names()
        if name.startswith("part-")
    ]
    return [
        f"{path}/{name}"
        for name in sorted(names, key=lambda name: (int(name.split("-")[1]), name))
    ]


def deliver_files(spark: SparkSession, paths: Iterable[str], target_dir: str) -> None:
    """Move staged files into ``target_dir``, giving each a later modification time than any file already there."""
    mtime_millis = StoragePath(spark, target_dir).newest_file_time()
    for path in paths:
        # The file source orders by modification time. Object stores set it themselves during the move.
        mtime_millis = max(
            mtime_millis + _MILLIS_BETWEEN_FILES, time.time_ns() // 1_000_000
        )
        staged_file = StoragePath(spark, path)
        staged_file.set_modified(mtime_millis)
        staged_file.move_to(StoragePath(spark, f"{target_dir}/{mtime_millis}.parquet"))
