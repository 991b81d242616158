"""Running totals and row numbers that never sort a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.keyed import null_safe_join
from threatlens.sources.workspace import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a running sum, ``<column>_so_far``, and a total, ``<column>_overall``, for each column.

    Sums are per key, in ascending ``order_by``. ``chunk`` must be non-decreasing in ``order_by``. Chunks
    are summed independently, so the window over the whole key processes only one row per chunk.
    """
    chunked = df.withColumn("_chunk", chunk)
    group_keys = [*keys, "_chunk"]
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        chunked.groupBy(*group_keys)
        .agg(*(F.sum(col).alias(col) for col in columns))
        .select(
            *group_keys,
            *(
                F.coalesce(F.sum(col).over(preceding_window), F.lit(0)).alias(
                    f"_before_{col}"
                )
                for col in columns
            ),
            *(F.sum(col).over(full_window).alias(f"{col}_overall") for col in columns),
        )
    )
    chunk_window = Window.partitionBy(*group_keys).orderBy(order_by)
    return null_safe_join(chunked, offsets, group_keys).select(
        *df.columns,
        *(
            (F.sum(col).over(chunk_window) + F.col(f"_before_{col}")).alias(
                f"{col}_so_far"
            )
            for col in columns
        ),
        *(f"{col}_overall" for col in columns),
    )


def global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, and the total row count as ``n_rows``.

    Rows are numbered within range partitions, and only partition sizes are collected to compute offsets.
    The sort is materialized because its partition boundaries differ between evaluations.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    partition_sizes = sorted(sorted_df.groupBy("_part").count().collect())
    *starts, n_rows = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = pa.table(
        {
            "_part": [partition_id for partition_id, _ in partition_sizes],
            "_before": starts,
        }
    )
    return (
        sorted_df.join(
            F.broadcast(
                df.sparkSession.createDataFrame(offsets, "_part bigint, _before bigint")
            ),
            "_part",
        )
        .withColumns(
            {
                output_col: F.expr(f"_before + _id % {2**_ROW_BITS} + 1"),
                "n_rows": F.lit(n_rows).cast("bigint"),
            }
        )
        .drop("_id", "_part", "_before")
    )
