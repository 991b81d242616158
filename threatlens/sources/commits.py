"""Atomic, idempotent writes based on commit markers.

Spark's ``overwrite`` mode deletes the old output before the new one exists, and ``append`` duplicates
rows on retry. Here each write goes to its own directory and becomes visible only once its marker
exists. A failed job therefore leaves the previous output intact, and a write whose label is already
committed is skipped. Each location supports a single writer and any number of readers::

    <location>/commit_no=7/attempt=<token>/...    data files
    <location>/_commits/7.<token>.<label>         commit marker
    <location>/_current                           pointer to the latest commit directory, for exports
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from threatlens.schemas import Fields, to_ddl
from threatlens.sources.files import StoragePath
from threatlens.sources.tables import STRICT_READ_OPTIONS, empty_dataframe


@dataclass(frozen=True, order=True)
class Commit:
    """Metadata identifying a completed write."""

    number: int
    token: str
    label: str


class _EmptyCommitError(Exception):
    """Raised to abort a commit when the write produced no rows."""


class CommitFolder:
    """A directory of sequential commits. Logs read all commits; exports and models read only the latest."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._root = StoragePath(spark, self.location)
        self._markers = self._root / "_commits"
        self._known: list[Commit] = []
        self._own: set[Commit] = set()

    def create(self) -> None:
        """Initialize the location so that readers can distinguish an empty table from an incorrect path."""
        self._markers.make_folder()

    def is_in_use(self) -> bool:
        """Return whether the location was initialized, either explicitly or by a write attempt."""
        return self._markers.exists()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. The listing is cached until another writer changes the location."""
        if not self._is_up_to_date():
            parts = (marker.split(".", 2) for marker in self._markers.list_names())
            self._known = sorted(
                Commit(int(number), token, unquote(label))
                for number, token, label in parts
            )
        return list(self._known)

    def latest(self) -> Commit | None:
        """Return the latest commit, or ``None`` if there are no commits."""
        return next(reversed(self.commits()), None)

    def find(self, label: str) -> Commit | None:
        """Return the commit with the given label, or ``None`` if not found."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def path(self, commit: Commit) -> str:
        """Return the commit's data directory."""
        return f"{self.location}/commit_no={commit.number}/attempt={commit.token}"

    def commit(
        self, write_fn: Callable[[str], object], label: str | None = None
    ) -> Commit | None:
        """Call ``write_fn`` with a new path and commit its output, unless ``label`` is already committed."""
        existing_commits = self.commits()
        if any(commit.label == label for commit in existing_commits):
            return None
        number = existing_commits[-1].number + 1 if existing_commits else 1
        commit = Commit(number, uuid.uuid4().hex[:16], label or f"version-{number}")
        self.create()
        try:
            write_fn(self.path(commit))
        except _EmptyCommitError:
            self._remove_files(commit)
            return None
        self._marker(commit).create()
        self._known = [*existing_commits, commit]
        self._own.add(commit)
        return commit

    def append(
        self, df: DataFrame, label: str | None = None, partition_by: Sequence[str] = ()
    ) -> Commit | None:
        """Evaluate ``df`` once and commit it as Parquet, unless it is empty or ``label`` is already committed."""

        def write_parquet(path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(path)
            if self.spark.read.schema(df.schema).parquet(path).isEmpty():
                raise _EmptyCommitError

        return self.commit(write_parquet, label)

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        label: str | None = None,
    ) -> Commit | None:
        """Commit ``df`` as the latest version, even if it is empty."""
        return self.commit(
            df.write.format(file_format).partitionBy(*partition_by).save, label
        )

    def point_to_latest(self) -> None:
        """Write the latest commit's relative path to ``_current``, for readers that need a fixed entry point."""
        (self._root / "_current").switch_to(
            self.path(self.latest()).removeprefix(f"{self.location}/") + "\n"
        )

    def read(
        self,
        fields: Fields,
        paths: Iterable[str] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read all commits, or only the given ``paths`` within them. ``fields`` may include ``commit_no``."""
        paths = list(map(self.path, self.commits()) if paths is None else paths)
        if not paths:
            return empty_dataframe(self.spark, fields)
        reader = self.spark.read.schema(
            to_ddl({**fields, "commit_no": "bigint", "attempt": "string"})
        )
        return reader.load(
            paths, file_format, basePath=self.location, **STRICT_READ_OPTIONS
        ).select(*fields)

    def read_latest(self, fields: Fields, file_format: str = "parquet") -> DataFrame:
        """Read the latest commit."""
        return self.read(fields, map(self.path, self.commits()[-1:]), file_format)

    def release(self, commit: Commit, subdir: str | None = None) -> None:
        """Delete a superseded commit, or one of its subdirectories, if this instance wrote it.

        Data from previous runs is never deleted; its retention is left to the storage owner.
        """
        if commit not in self._own:
            return
        if subdir:
            StoragePath(self.spark, f"{self.path(commit)}/{subdir}").remove()
        else:
            self._marker(commit).remove()
            self._remove_files(commit)
            self._own.remove(commit)
            self._known.remove(commit)

    def _remove_files(self, commit: Commit) -> None:
        StoragePath(self.spark, self.path(commit)).remove()
        (self._root / f"commit_no={commit.number}").remove_if_empty()

    def _is_up_to_date(self) -> bool:
        if not self._known:
            return False
        latest = self._known[-1]
        return (
            self._marker(latest).exists()
            and not (self._root / f"commit_no={latest.number + 1}").exists()
        )

    def _marker(self, commit: Commit) -> StoragePath:
        return (
            self._markers
            / f"{commit.number}.{commit.token}.{quote(commit.label, safe='')}"
        )


def publish_table(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Publish ``df`` as the current version at ``location`` and return a DataFrame over the written files."""
    folder = CommitFolder(df.sparkSession, location)
    folder.replace(df, partition_by, file_format)
    folder.point_to_latest()
    return folder.read_latest(dict(df.dtypes), file_format)


def rebalance_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance for a partitioned write: small partitions get one task and file each, and large ones are split."""
    return df.hint("rebalance", *columns)
