"""Tiered compaction that limits the directory count of tables with one commit per micro-batch or load."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threatlens.schemas import Fields
from threatlens.sources.commits import Commit, CommitFolder
from threatlens.sources.files import StoragePath

COMMITS_PER_FOLD = 16

# Skip compaction above this combined size: the commits are large enough, and rewriting them would stall a stream.
MAX_FOLD_BYTES = 16 * 2**30

# A snapshot supersedes all earlier commits; a compacted commit supersedes those starting at the number in its label.
SNAPSHOT_LABEL = "snapshot-"
_COMPACTION_LABEL = re.compile(r"fold-(?P<generation>\d+)-from-(?P<first>\d+)")


class CompactedLog:
    """An append-only log. When the latest 16 commits share a generation, they are compacted into one of the next.

    After a million small writes, a read opens fewer than 80 directories, each covering a contiguous
    time range, and no row has been rewritten more than four times.
    """

    def __init__(self, spark: SparkSession, location: str, fields: Fields) -> None:
        self.folder = CommitFolder(spark, location)
        self.fields = fields

    def live_commits(self) -> list[Commit]:
        """Return the commits that have not been superseded by a later snapshot or compaction."""
        live = []
        for commit in reversed(self.folder.commits()):
            if not live or commit.number < _first_covered_commit_no(live[-1]):
                live.append(commit)
        return live[::-1]

    def superseded_commits(self) -> list[Commit]:
        """Return the commits that new reads no longer need."""
        return sorted({*self.folder.commits()} - {*self.live_commits()})

    def versions(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read unmerged rows with their ``commit_no`` from ``commits``, defaulting to the live commits."""
        paths = map(self.folder.path, commits or self.live_commits())
        return self.folder.read({**self.fields, "commit_no": "bigint"}, paths)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._merged(self.versions())

    def fold_recent(self) -> None:
        """Compact eligible commits, retaining them until the next compaction for active readers and batch retries."""
        if self._due_to_fold():
            self.release_superseded()
        while candidates := self._due_to_fold():
            label = f"fold-{_generation(candidates[0]) + 1}-from-{_first_covered_commit_no(candidates[0])}"
            self.folder.replace(self._merged(self.versions(candidates)), label=label)

    def release_superseded(self) -> None:
        """Delete the superseded commits written by this instance."""
        for commit in self.superseded_commits():
            self.folder.release(commit)

    def _due_to_fold(self) -> list[Commit]:
        candidates = self.live_commits()[-COMMITS_PER_FOLD:]
        if (
            len(candidates) < COMMITS_PER_FOLD
            or len(set(map(_generation, candidates))) > 1
        ):
            return []
        n_bytes = sum(
            StoragePath(self.folder.spark, self.folder.path(commit)).total_bytes()
            for commit in candidates
        )
        return candidates if n_bytes <= MAX_FOLD_BYTES else []

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        """Select the table's columns. Keyed tables override this to merge the row versions of each key."""
        return versions_df.select(*self.fields)


def _generation(commit: Commit) -> int:
    label_match = _COMPACTION_LABEL.fullmatch(commit.label)
    return int(label_match["generation"]) if label_match else 0


def _first_covered_commit_no(commit: Commit) -> int:
    """Return the first commit number in the range that this commit covers."""
    if label_match := _COMPACTION_LABEL.fullmatch(commit.label):
        return int(label_match["first"])
    return 0 if commit.label.startswith(SNAPSHOT_LABEL) else commit.number
