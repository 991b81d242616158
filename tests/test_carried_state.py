"""Tests that table-backed streaming state keeps its outputs complete and compacted across many batches."""

from pathlib import PurePosixPath

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.made_up import THREAT, Inbox, at, make_message, write
from threatlens.schemas import WRITE_FIELDS
from threatlens.sources import folding
from threatlens.sources.commits import CommitFolder
from threatlens.streaming.block_changes import BlockChangeFeed
from threatlens.streaming.carried import StreamStateStore
from threatlens.streaming.report_matching import ReportMatcher
from threatlens.streaming.runner import Run, await_queries

ID_FIELDS = {"id": "bigint"}


@pytest.fixture(autouse=True)
def fold_in_pairs(monkeypatch):
    monkeypatch.setattr(folding, "COMMITS_PER_FOLD", 2)


def advance(spark, state, batch_id, **options):
    """Commit a single-row batch, retaining the row in state and routing even IDs to "output" and odd IDs to "odd"."""
    output_filters = {"output": F.expr("id % 2 = 0"), "odd": F.expr("id % 2 = 1")}
    batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
    state.advance(
        f"batch-{batch_id}",
        batch_df,
        output_filters,
        F.lit(True),
        {"last": batch_id},
        **options,
    )


def ids(df):
    return [row[0] for row in rows(df)]


def test_compaction_limits_output_directories_read(spark, tmp_path):
    state = StreamStateStore(spark, tmp_path, ID_FIELDS)
    reader = StreamStateStore(spark, tmp_path, ID_FIELDS)
    dir_counts = []
    for batch_id in range(16):
        advance(spark, state, batch_id)
        output_df = reader.output()
        assert ids(output_df) == list(range(0, batch_id + 1, 2))
        dir_counts.append(
            len({PurePosixPath(file).parent for file in output_df.inputFiles()})
        )

    assert max(dir_counts) <= 5 and dir_counts[-1] == 1
    assert ids(reader.output("odd")) == list(range(1, 16, 2))
    assert ids(reader.carried()) == [15] and reader.clocks()["last"] == 15
    assert len(list(tmp_path.glob("commit_no=*"))) == 2


def test_archiving_retains_batches_with_unexpired_state(spark, tmp_path):
    state = StreamStateStore(spark, tmp_path, ID_FIELDS)
    for batch_id in range(6):
        advance(
            spark,
            state,
            batch_id,
            is_outdated=lambda watermarks: watermarks["last"] < 1,
        )
    assert ids(state.carried()) == [1, 2, 3, 4, 5]
    assert ids(state.output()) == [0, 2, 4]


def test_backlog_is_compacted_and_evicted_on_expiry(spark, tmp_path):
    state = StreamStateStore(spark, tmp_path, ID_FIELDS)
    reader = StreamStateStore(spark, tmp_path, ID_FIELDS)
    dir_counts = []
    for batch_id in range(16):
        advance(spark, state, batch_id, is_outdated=lambda watermarks: False)
        state_df = reader.carried()
        assert ids(state_df) == list(range(batch_id + 1))
        dir_counts.append(
            len({file.split("/attempt=")[0] for file in state_df.inputFiles()})
        )
    assert max(dir_counts) <= 4 and dir_counts[-1] == 1
    assert len(list(tmp_path.glob("*/*/part=state"))) == 2

    for batch_id in (16, 17):
        advance(
            spark,
            state,
            batch_id,
            is_outdated=lambda watermarks: watermarks["last"] < 16,
        )
    assert ids(reader.carried()) == [16, 17]
    assert len(list(tmp_path.glob("backlog/commit_no=*"))) == 1


def test_sliding_backlog_returns_each_state_row_once_across_restarts(spark, tmp_path):
    for first_batch_id in (0, 5):
        state = StreamStateStore(spark, tmp_path, ID_FIELDS)
        for batch_id in range(first_batch_id, first_batch_id + 5):
            advance(
                spark,
                state,
                batch_id,
                is_outdated=lambda watermarks: watermarks["last"] < batch_id - 3,
            )
            assert ids(state.carried()) == list(
                range(max(batch_id - 3, 0), batch_id + 1)
            )
    assert ids(state.output()) == [0, 2, 4, 6, 8]


def test_matches_requests_buffered_in_backlog(spark, tmp_path):
    requests = Inbox(tmp_path / "requests")
    reports = Inbox(tmp_path / "reports", WRITE_FIELDS)
    matcher = ReportMatcher(spark, tmp_path / "matches")
    run_config = Run(str(tmp_path / "progress"), partitions=2)
    requests.add(*([make_message(offset, 100 * offset, "a")] for offset in range(6)))
    await_queries(
        matcher.start(requests.stream(spark), reports.stream(spark), run_config)
    )
    assert all("/backlog/" in file for file in matcher.waiting().inputFiles())

    reports.add([write(1, 150, "a"), write(2, 1000, "b")])
    await_queries(
        matcher.start(
            requests.add([make_message(6, 1000, "c")]).stream(spark),
            reports.stream(spark),
            run_config,
        )
    )
    assert rows(matcher.state.output(), "offset_no", "n_reports") == [
        (2, 1),
        (3, 1),
        (4, 1),
    ]


def test_restart_recovers_from_failed_archiving_and_retains_previous_run_commits(
    spark, tmp_path, monkeypatch
):
    def raise_os_error(*args, **kwargs):
        raise OSError

    state = StreamStateStore(spark, tmp_path, ID_FIELDS)
    advance(spark, state, 0)
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(CommitFolder, "replace", raise_os_error)
        advance(spark, state, 2)

    restarted_state = StreamStateStore(spark, tmp_path, ID_FIELDS)
    assert ids(restarted_state.output()) == [0, 2]
    for batch_id in (4, 6, 8):
        advance(spark, restarted_state, batch_id)
    assert ids(restarted_state.output()) == [0, 2, 4, 6, 8]
    assert [commit.label for commit in restarted_state.folder.commits()] == [
        "batch-0",
        "batch-2",
        "batch-6",
        "batch-8",
    ]


def test_replaying_archived_batch_does_not_duplicate_change_feed_rows(
    spark, forest, tmp_path
):
    source = Inbox(tmp_path / "inbox")
    run_config = Run(str(tmp_path / "progress"), partitions=2)
    source.add(
        [make_message(1, 0, "a", **THREAT)], [make_message(2, 400, "b", **THREAT)]
    )
    await_queries(
        BlockChangeFeed(spark, tmp_path / "feed").start(
            source.stream(spark), forest, run_config
        )
    )
    for commit_file in (tmp_path / "progress").rglob("commits/*1*"):
        commit_file.unlink()

    feed = BlockChangeFeed(spark, tmp_path / "feed")
    await_queries(
        feed.start(
            source.add([make_message(3, 800, "c")]).stream(spark), forest, run_config
        )
    )
    assert rows(feed.settled(), "source_ip", "changed_at", "change_type") == [
        ("a", at(0), "block"),
        ("a", at(300), "expire"),
        ("b", at(400), "block"),
        ("b", at(700), "expire"),
    ]
