"""Table-backed state for streaming jobs whose hot keys would overload Spark's per-key state.

``applyInPandasWithState`` and stream-stream joins shuffle all rows for a key to one task. Jobs using
this store instead process each micro-batch, together with the state from the previous one, as a
regular DataFrame that can be pre-aggregated and repartitioned.
"""

import json
from collections.abc import Callable, Mapping
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.schemas import Fields
from threatlens.sources import folding
from threatlens.sources.commits import Commit, CommitFolder
from threatlens.sources.files import StoragePath
from threatlens.sources.workspace import cached
from threatlens.streaming.runner import Batch, Run, start_foreach_batch_query

# Sentinel for an uninitialized clock, in microseconds. It is earlier than any real timestamp.
MIN_CLOCK = -(2**62)

Clocks = Mapping[str, int]

# Metadata key stored with the clocks: the number of most recent commits that hold active state.
_N_CARRYING = "n_carrying"

# Label prefix for archive and backlog commits, followed by the number of the last batch commit they include.
_ARCHIVE_LABEL = "through-"


class StreamStateStore:
    """Stores a job's output, state rows and clocks (such as watermarks), committed atomically per micro-batch.

    Every 16 batches, output moves to a compacted archive, and state retained for that long moves to a
    compacted backlog. Reads therefore open few directories, however long the job runs or holds state.
    """

    def __init__(self, spark: SparkSession, location: str, fields: Fields) -> None:
        self.folder = CommitFolder(spark, location)
        self.fields = fields
        self._archive = folding.CompactedLog(
            spark, f"{self.folder.location}/archive", {**fields, "part": "string"}
        )
        self._backlog = folding.CompactedLog(
            spark, f"{self.folder.location}/backlog", {**fields, "batch_no": "bigint"}
        )
        self._unused: list[Commit] = []
        self._moved: list[Commit] = []

    def follow(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        run: Run,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with the rows and label of each uncommitted micro-batch."""

        def handle_batch(batch: Batch) -> None:
            if not self.folder.find(batch.label):
                with cached(batch.rows) as batch_df:
                    process_batch(batch_df, batch.label)

        return start_foreach_batch_query(stream_df, handle_batch, run)

    def clocks(self) -> Clocks:
        """Return the clocks committed by the latest batch, in microseconds."""
        latest_commit = self.folder.latest()
        return self._clocks_after(latest_commit) if latest_commit else {}

    def carried(self) -> DataFrame:
        """Return the state rows retained for the next batch."""
        backlog_commits, last_moved_no = _get_commit_coverage(self._backlog)
        active = self._carrying()
        recent_df = _select_part(
            self._read([commit for commit in active if commit.number > last_moved_no]),
            "state",
        )
        if not active or active[0].number > last_moved_no:
            return recent_df
        backlog_df = self._backlog.versions(backlog_commits).where(
            F.col("batch_no") >= active[0].number
        )
        return backlog_df.select(*self.fields).unionByName(recent_df)

    def output(self, name: str = "output") -> DataFrame:
        """Return the rows written to the named output across all batches."""
        archive_commits, last_archived_no = _get_commit_coverage(self._archive)
        recent_df = self._read(
            [
                commit
                for commit in self.folder.commits()
                if commit.number > last_archived_no
            ]
        )
        archived_df = self._archive.folder.read(
            self._archive.fields, map(self._archive.folder.path, archive_commits)
        )
        return _select_part(archived_df.unionByName(recent_df), name)

    def advance(
        self,
        label: str,
        rows: DataFrame,
        outputs: Mapping[str, Column],
        keep: Column,
        clocks: Clocks,
        is_outdated: Callable[[Clocks], bool] = lambda clocks: True,
    ) -> None:
        """Commit a batch, routing rows to all matching ``outputs`` and saving those that match ``keep`` as state.

        State from an earlier batch is retained, without being rewritten every batch, until ``is_outdated``
        is true for that batch's clocks. By default, earlier state expires immediately.
        """
        parts = F.array(
            *(
                F.when(condition, name)
                for name, condition in {**outputs, "state": keep}.items()
            )
        )
        routed_df = rows.select(*self.fields, F.explode(parts).alias("part")).where(
            F.isnotnull("part")
        )
        active = self._carrying()
        expired = list(
            takewhile(lambda commit: is_outdated(self._clocks_after(commit)), active)
        )

        def write_batch(path: str) -> None:
            routed_df.write.partitionBy("part").parquet(path)
            self._clock_file(path).create(
                json.dumps({**clocks, _N_CARRYING: len(active) - len(expired) + 1})
            )

        self.folder.commit(write_batch, label)
        # Retain expired state for one more batch, since readers may still be using it.
        for commit in self._unused:
            self.folder.release(commit, "part=state")
        self._unused = expired
        self._move_to_backlog()
        self._archive_outputs()

    def _move_to_backlog(self) -> None:
        """Move long-lived state to the backlog, retaining the originals for active readers until the next move."""
        _, last_moved_no = _get_commit_coverage(self._backlog)
        active = self._carrying()
        pending = [commit for commit in active if commit.number > last_moved_no]
        if len(pending) < folding.COMMITS_PER_FOLD:
            return
        pending_df = self.folder.read(
            {**self._archive.fields, "commit_no": "bigint"},
            map(self.folder.path, pending),
        )
        state_df = _select_part(pending_df, "state").withColumnRenamed(
            "commit_no", "batch_no"
        )
        backlog_commit = self._backlog.folder.replace(
            state_df, label=f"{_ARCHIVE_LABEL}{pending[-1].number}"
        )
        for commit in self._moved:
            self.folder.release(commit, "part=state")
        self._moved = pending

        retained_df = self._backlog.versions().where(
            F.col("batch_no") >= (self._unused or active)[0].number
        )
        first_retained_no = (
            retained_df.agg(F.min("commit_no")).first()[0] or backlog_commit.number
        )
        for commit in takewhile(
            lambda commit: commit.number < first_retained_no,
            self._backlog.folder.commits(),
        ):
            self._backlog.folder.release(commit)
        self._backlog.fold_recent()

    def _archive_outputs(self) -> None:
        """Archive batch outputs, retaining the originals until the next archival for active readers and retries."""
        _, last_archived_no = _get_commit_coverage(self._archive)
        commits = self.folder.commits()
        pending = [commit for commit in commits if commit.number > last_archived_no]
        if len(pending) < folding.COMMITS_PER_FOLD:
            return
        for commit in {*commits} - {*pending, *self._carrying(), *self._unused}:
            self.folder.release(commit)
        outputs_df = self._read(pending).where("part != 'state'")
        self._archive.folder.replace(
            outputs_df, label=f"{_ARCHIVE_LABEL}{pending[-1].number}"
        )
        self._archive.fold_recent()

    def _carrying(self) -> list[Commit]:
        return self.folder.commits()[-self.clocks().get(_N_CARRYING, 1) :]

    def _clocks_after(self, commit: Commit) -> Clocks:
        return json.loads(self._clock_file(self.folder.path(commit)).read_text())

    def _read(self, commits: list[Commit]) -> DataFrame:
        return self.folder.read(self._archive.fields, map(self.folder.path, commits))

    def _clock_file(self, path: str) -> StoragePath:
        return StoragePath(self.folder.spark, f"{path}/_clocks.json")


def _get_commit_coverage(log: folding.CompactedLog) -> tuple[list[Commit], int]:
    """Return the live commits of the archive or backlog, and the number of the last batch commit they cover."""
    live_commits = log.live_commits()
    labels = (
        commit.label
        for commit in log.folder.commits()
        if live_commits and commit <= live_commits[-1]
    )
    commit_numbers = (
        int(label.removeprefix(_ARCHIVE_LABEL))
        for label in labels
        if label.startswith(_ARCHIVE_LABEL)
    )
    return live_commits, max(commit_numbers, default=0)


def _select_part(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("part") == name).drop("part")
