"""A keyed merge-on-read table whose upsert cost is proportional to the number of changed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from threatlens.operators.keyed import latest_per_key
from threatlens.schemas import Fields
from threatlens.sources.commits import Commit
from threatlens.sources.folding import SNAPSHOT_LABEL, CompactedLog


class UpsertTable(CompactedLog):
    """Appends on write and deduplicates on read, keeping the latest row per key by ``order``, then ``commit_no``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fields: Fields,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, location, fields)
        self.keys = keys
        self.order = (*order, "commit_no")

    def upsert(self, updates_df: DataFrame, label: str | None = None) -> Commit | None:
        """Upsert ``updates_df``, unless it is empty or ``label`` is already committed."""
        return self.folder.append(updates_df.select(*self.fields), label)

    def compact(self, keep: Column | None = None) -> None:
        """Compact all commits into a snapshot of the current rows, optionally filtered by ``keep``.

        The superseded commits are retained for active readers until the next compaction.
        """
        live_commits = self.live_commits()
        if not live_commits:
            return
        self.release_superseded()
        snapshot_df = self.read() if keep is None else self.read().filter(keep)
        self.folder.replace(
            snapshot_df, label=f"{SNAPSHOT_LABEL}{live_commits[-1].number}"
        )

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, self.order).select(*self.fields)
