"""Tests for commits, upserts, scratch storage and replays."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.compare import rows
from threatlens.plans import inputs
from threatlens.schemas import MESSAGE_ORDER
from threatlens.session import session_settings
from threatlens.sources import folding
from threatlens.sources import replay as replay_module
from threatlens.sources.commits import CommitFolder
from threatlens.sources.replay import Replay
from threatlens.sources.upserts import UpsertTable
from threatlens.sources.workspace import materialize, shared_folder

ID_FIELDS = {"id": "bigint"}


def test_append_is_idempotent_per_label_and_skips_empty_input(spark, tmp_path):
    folder = CommitFolder(spark, tmp_path)
    assert folder.append(spark.range(0), "empty") is None
    assert not list(tmp_path.rglob("*.parquet"))

    assert folder.append(spark.range(2), "load 1/a.b")
    assert CommitFolder(spark, tmp_path).append(spark.range(9), "load 1/a.b") is None
    assert folder.append(spark.range(5, 6))
    assert rows(folder.read({**ID_FIELDS, "commit_no": "bigint"})) == [
        (0, 1),
        (1, 1),
        (5, 2),
    ]
    assert rows(folder.read_latest(ID_FIELDS)) == [(5,)]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    def write_then_fail(path):
        spark.range(100, 103).write.parquet(path)
        raise OSError("lost the connection")

    folder = CommitFolder(spark, tmp_path)
    folder.append(spark.range(1))
    with pytest.raises(OSError):
        folder.commit(write_then_fail, "second")
    assert rows(folder.read(ID_FIELDS)) == [(0,)]

    folder.append(spark.range(1, 2), "second")
    assert rows(folder.read(ID_FIELDS)) == [(0,), (1,)]


def test_commit_can_only_be_deleted_by_its_writer(spark, tmp_path):
    writer = CommitFolder(spark, tmp_path)
    commit = writer.append(spark.range(1))
    CommitFolder(spark, tmp_path).release(commit)
    assert rows(writer.read(ID_FIELDS)) == [(0,)]

    writer.release(commit)
    assert writer.commits() == []
    assert not list(tmp_path.rglob("*.parquet"))


def test_compaction_preserves_data_and_bounds_commit_count(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, {**ID_FIELDS, "value": "int"}, ["id"])
    for value in range(3):
        table.upsert(
            spark.range(value, value + 2).selectExpr("id", f"{value} AS value")
        )
        table.compact()
    table.upsert(spark.range(1).selectExpr("id", "9 AS value"))

    assert rows(table.read()) == [(0, 9), (1, 1), (2, 2), (3, 2)]
    assert len(table.live_commits()) == 2
    assert len(table.folder.commits()) == 4


def test_log_compaction_is_tiered_and_skips_large_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folding, "COMMITS_PER_FOLD", 3)
    log = folding.CompactedLog(spark, tmp_path, ID_FIELDS)
    live_commit_counts = []
    for i in range(13):
        if i == 9:
            monkeypatch.setattr(folding, "MAX_FOLD_BYTES", 0)
        log.folder.append(spark.range(i, i + 1, numPartitions=1))
        log.fold_recent()
        live_commit_counts.append(len(log.live_commits()))

    assert live_commit_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 4, 5]
    assert rows(log.read()) == [(i,) for i in range(13)]
    assert len(log.superseded_commits()) == 6


def make_mock_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(
            make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "spark://cluster:7077"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session(master, {}))


def test_materialize_checkpoints_to_shared_folder_without_executor_caching(spark):
    n_persisted_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    uuids_df = materialize(
        spark.range(100).selectExpr("java_method('java.util.UUID', 'randomUUID')")
    )

    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert checkpoint_dir.is_relative_to(shared_folder(spark).removeprefix("file:"))
    assert list(checkpoint_dir.glob("rdd-*/part-*"))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_persisted_before
    assert rows(uuids_df) == rows(uuids_df.select("*"))


def test_session_settings_are_restored(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_replay_delivers_all_rows_in_order_and_cleans_up(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(replay_module, "MIN_FILE_ROWS", 100)
    monkeypatch.setattr(replay_module, "MAX_FILE_ROWS", 40)
    messages_df = inputs.messages(spark, awkward_dir)
    with Replay(messages_df) as replay:
        replay.load().deliver(1).deliver()
        inbox_dir = Path(replay.inbox.removeprefix("file:"))
        files = sorted(
            inbox_dir.glob("*.parquet"), key=lambda file: file.stat().st_mtime
        )
        replayed_rows = [
            row[1:]
            for file in files
            for row in rows(pq.read_table(file), *MESSAGE_ORDER)
        ]

    assert replay.n_batches > replay_module.MIN_BATCHES
    assert replayed_rows == [row[1:] for row in rows(messages_df, *MESSAGE_ORDER)]
    assert not inbox_dir.exists()
