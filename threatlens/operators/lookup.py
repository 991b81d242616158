"""Join to a derived table that is often small but grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.operators.salting import SaltedRows
from threatlens.sources.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# Per-row hash table overhead, excluding the row's values.
_ROW_OVERHEAD_BYTES = 24


class Lookup:
    """A materialized lookup table that uses a broadcast or shuffle join depending on its estimated size.

    ``size`` optionally names a column with each key's matching row count, which avoids counting to find hot keys.
    """

    def __init__(self, table: DataFrame, size: str | None = None) -> None:
        self.table, self._size = materialize(table), size
        row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
        self.n_rows, n_bytes = self.table.agg(F.count("*"), F.sum(row_bytes)).first()
        self.is_small = (n_bytes or 0) <= MAX_BROADCAST_BYTES

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the table. To salt hot keys, set ``spread_by`` to a column that varies within a key."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(keys), how)
        if spread_by:
            key_counts = self.table.select(*keys, self._size) if self._size else None
            return SaltedRows(rows, keys, spread_by, key_counts).join(self.table, how)
        return rows.join(self.table, list(keys), how)
