"""Deduplication by key and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, plus any aggregates over all of the key's rows.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    value_cols = [f"`{column}`" for column in df.columns if column not in keys]
    if len(order_by) == 1:
        # Avoiding structs lets Spark use hash aggregation instead of sort aggregation for numeric columns.
        return df.groupBy(*keys).agg(
            *(F.expr(f"max_by({col}, `{order_by[0]}`) AS {col}") for col in value_cols),
            *aggs,
        )
    latest = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct(`{'`, `'.join(order_by)}`)) AS _latest"
    )
    return (
        df.groupBy(*keys)
        .agg(latest, *aggs)
        .selectExpr("* EXCEPT (_latest)", "_latest.*")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join that treats null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
