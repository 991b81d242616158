"""Data skew tests: work must be distributed across tasks even when all traffic comes from one source IP."""

import pytest
from pyspark.sql import functions as F

from threatlens.blocklist.enforcement import find_block_starts
from threatlens.operators.lookback import last_value_within
from threatlens.streaming.block_changes import BlockChangeFeed


@pytest.fixture
def threats(spark, many_tasks):
    """Return one threat per second for the first 30 minutes of each hour, over 20 hours."""
    seconds_df = spark.range(20 * 3600).filter("id % 3600 < 1800")
    columns = [
        "id AS log_id",
        "'hot' AS source_ip",
        "timestamp_seconds(id) AS received_at",
        "1 AS is_threat",
    ]
    return seconds_df.selectExpr(*columns)


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookback_longer_than_log_time_range_avoids_skew(threats):
    result = last_value_within(
        threats, ["source_ip"], "received_at", 86_400, "is_threat", include_now=True
    )
    assert max_partition_fraction(result.filter("last_value = 1")) < 0.3


def test_change_feed_avoids_skew(spark, threats, tmp_path):
    scored_df = threats.selectExpr(
        "source_ip", "received_at AS changed_at", "1D AS max_score"
    )
    assert (
        max_partition_fraction(
            BlockChangeFeed(spark, tmp_path).changes(scored_df, settled_before=0)
        )
        < 0.3
    )


def test_find_block_starts_avoids_skew(threats):
    assert max_partition_fraction(find_block_starts(threats, ttl_seconds=300)) < 0.4
