"""Join rows to one summary row per key, salting hot keys to avoid skew.

Spark's skew join optimization applies only if both sides come directly from a shuffle. A summary
that was just aggregated by the join key does not, so those joins are salted here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.sources.workspace import materialize

ROWS_PER_SALT = 200_000

# Limits the broadcast size. Any key outside the top 10,000 has under 0.01% of the rows and needs no salting.
MAX_HOT_KEYS = 10_000


class SaltedRows:
    """The skewed side of a join, with hot keys salted by a hash of ``spread_by``. Salting drops no rows.

    Hot keys are stored as hashes, so the broadcast stays small regardless of key length. They are
    detected by counting rows, unless ``key_counts`` supplies the key columns followed by a row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        key_counts: DataFrame | None = None,
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = spread_by
        key_counts = rows.select(*keys, F.lit(1)) if key_counts is None else key_counts
        hot_keys = materialize(
            key_counts.toDF(*keys, "_n_rows")
            .groupBy(self._key_hash().alias("_hot_key"))
            .agg(F.ceil(F.sum("_n_rows") / ROWS_PER_SALT).alias("_n_salts"))
            .filter("_n_salts > 1")
            .orderBy(F.desc("_n_salts"))
            .limit(MAX_HOT_KEYS)
        )
        self._hot = None if hot_keys.isEmpty() else F.broadcast(hot_keys)

    def join(self, summaries: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``summaries``, with the same result as an unsalted inner, left, semi or anti join."""
        if self._hot is None:
            return self._rows.join(summaries, self._keys, how)
        salted = self._salted(
            self._rows, f"pmod(xxhash64(`{self._spread_by}`), coalesce(_n_salts, 1))"
        )
        replicated = self._salted(
            summaries, "explode(sequence(0, coalesce(_n_salts, 1) - 1))"
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _key_hash(self) -> Column:
        return F.xxhash64(
            *(
                F.col(key).cast(self._rows.schema[key].dataType.simpleString())
                for key in self._keys
            )
        )

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = rows.withColumn("_hot_key", self._key_hash()).join(
            self._hot, "_hot_key", "left"
        )
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop(
            "_hot_key", "_n_salts"
        )
