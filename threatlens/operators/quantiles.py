"""Exact per-key integer quantiles, computed by selection instead of a full sort.

The first pass builds a coarse histogram to find the chunk containing each quantile. The second pass
examines only the values in those chunks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatlens.operators.keyed import null_safe_join
from threatlens.operators.lookup import Lookup
from threatlens.sources.workspace import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the values at rank ``ceil(percentile * n / 100)`` among each key's ``n`` non-null values.

    Both passes run on per-value counts, so the input is scanned once. For mostly unique values, it is
    cheaper to call ``quantiles_from_chunks`` directly on the rows.
    """
    counts = materialize(
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )
    chunk_counts = counts.groupBy(*keys, value_chunk(value_col)).agg(
        F.sum("n").alias("n")
    )
    return quantiles_from_chunks(counts, chunk_counts, keys, value_col, percentiles)


def value_chunk(value_col: str) -> Column:
    """Assign each value to a ``chunk``. Square-root scaling balances the number of chunks against their size."""
    return F.expr(
        f"floor(signum(`{value_col}`) * sqrt(abs(double(`{value_col}`))) / 16)"
    ).alias("chunk")


def quantiles_from_chunks(
    df: DataFrame,
    chunk_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute quantiles in the second pass. Rows and chunks are weighted by ``n``; zero-weight chunks are skipped."""
    group_keys = [*keys, "chunk"]
    key_window = Window.partitionBy(*keys)
    contains_quantile = " OR ".join(
        f"(_before * 100 < _total * {percentile} AND _total * {percentile} <= (_before + n) * 100)"
        for percentile in percentiles.values()
    )
    chunk_lookup = Lookup(
        chunk_counts.withColumn(
            "_before", F.sum("n").over(key_window.orderBy("chunk")) - F.col("n")
        )
        .withColumn("_total", F.sum("n").over(key_window))
        .filter(contains_quantile)
        .select(*group_keys, "_before", "_total")
    )

    targets = chunk_lookup.table
    candidates = df.select(*keys, value_col, "n", value_chunk(value_col))
    # Filter to the target chunks before the shuffle if they can be broadcast, and after it otherwise.
    if chunk_lookup.is_small:
        targets = F.broadcast(targets)
        candidates = null_safe_join(candidates, targets, group_keys, "left_semi")
    rank = F.col("_before") + F.sum("n").over(
        Window.partitionBy(*group_keys).orderBy(value_col)
    )
    quantiles = (
        F.expr(
            f"min(`{value_col}`) FILTER (WHERE _position * 100 >= _total * {percentile})"
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    counts = candidates.groupBy(*group_keys, value_col).agg(F.sum("n").alias("n"))
    return (
        null_safe_join(counts, targets, group_keys)
        .withColumn("_position", rank)
        .groupBy(*keys)
        .agg(*quantiles)
    )
