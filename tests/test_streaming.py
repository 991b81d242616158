"""Tests for streaming jobs, using hand-built micro-batches with stops and restarts between them."""

import math
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, roc_auc, rows, run_sql, to_pandas
from tests.made_up import (
    BORDERLINE,
    MILD_THREAT,
    THREAT,
    Inbox,
    at,
    generate_edge_case_tables,
    create_df,
    make_log,
    make_message,
    write,
)
from threatlens.blocklist.active import read_active_entries
from threatlens.blocklist.store import BlockStore
from threatlens.functions.codec import threat_from_json
from threatlens.ingest.publish import publish_events
from threatlens.plans import sql, streams
from threatlens.schemas import ARCHIVE_FIELDS, WRITE_FIELDS
from threatlens.sources import folding
from threatlens.sources.commits import CommitFolder
from threatlens.sources.tables import table_path
from threatlens.sources.topics import FolderTopic
from threatlens.streaming import windows
from threatlens.streaming.block_changes import BlockChangeFeed
from threatlens.streaming.dedup import Deduplicator
from threatlens.streaming.detector import BatchReport, Detector, VerdictLog
from threatlens.streaming.monitor import MonitorSettings, monitor_summary, run_monitor
from threatlens.streaming.report_matching import ReportMatcher
from threatlens.streaming.retraining import RollingRetrainer
from threatlens.streaming.runner import (
    STREAM_SETTINGS,
    Run,
    await_queries,
    console_sink,
    run_until_injected_failure,
)
from threatlens.streaming.sessions import SessionTracker


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "progress"), partitions=2)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def forget_last_batch(tmp_path):
    """Return a function that simulates a crash between the last batch's output and its checkpoint commit."""

    def delete_last_commit():
        for commits_dir in (tmp_path / "progress").rglob("commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return delete_last_commit


def blocks(store):
    return rows(threat_from_json(store.read()), "source_ip", "written_at", "ml_score")


def test_window_stats_emit_only_changed_groups_and_evict_old_state(
    spark, inbox, run, output, forget_last_batch
):
    table = windows.WindowUpdatesTable(spark, output)

    def process_batches(*batches):
        query = table.follow(
            windows.build_window_stats_stream(inbox.add(*batches).stream(spark)), run
        )
        await_queries(query)
        return query.lastProgress.stateOperators[0].numRowsTotal

    first_batch = [make_message(1, 2, "a", response_size=100), make_message(2, 2, "b")]
    assert (
        process_batches(first_batch, [make_message(3, 2, "a", response_size=200)]) == 4
    )
    forget_last_batch()
    assert (
        process_batches(
            [make_message(4, 6, "a", response_size=600)], [make_message(5, 100, "c")]
        )
        == 2
    )

    updates = table.versions().where("source_ip != 'c'")
    assert rows(
        updates, "commit_no", "source_ip", "window_start", "avg_response_size"
    ) == [
        (1, "a", at(-5), 100),
        (1, "a", at(0), 100),
        (1, "b", at(-5), 2000),
        (1, "b", at(0), 2000),
        (2, "a", at(-5), 150),
        (2, "a", at(0), 150),
        (3, "a", at(0), 300),
        (3, "a", at(5), 600),
    ]
    assert [spark.conf.get(name, None) for name in STREAM_SETTINGS] == [None] * len(
        STREAM_SETTINGS
    )


def test_window_table_compacts_commits(
    spark, inbox, run, output, forget_last_batch, monkeypatch
):
    monkeypatch.setattr(folding, "COMMITS_PER_FOLD", 2)
    table = windows.WindowUpdatesTable(spark, output)
    for offsets in (range(2), range(2, 8)):
        inbox.add(*([make_message(offset, offset / 2)] for offset in offsets))
        await_queries(
            table.follow(windows.build_window_stats_stream(inbox.stream(spark)), run)
        )
        forget_last_batch()
        assert len(table.live_commits()) == 1
    assert rows(table.versions(), "window_start", "n_events") == [
        (at(-5), 8),
        (at(0), 8),
    ]


def test_rows_dropped_by_watermark_are_reported(spark, inbox, run, output):
    inbox.add([make_message(1, 100)], [make_message(2, 101)], [make_message(3, 0)])
    query = windows.WindowUpdatesTable(spark, output).follow(
        windows.build_window_stats_stream(inbox.stream(spark)), run
    )
    assert await_queries(query) == {"n_dropped_by_watermark": 2}


def test_consuming_one_file_per_batch_matches_single_batch(
    spark, forest, run, output, tmp_path
):
    logs = create_df(
        spark,
        [make_log(n, n * 37 % 100 * 20, f"ip{n % 7}", **THREAT) for n in range(100)],
        ARCHIVE_FIELDS,
    )
    topic = FolderTopic(str(tmp_path / "topic"), messages_per_file=25)
    publish_events(logs.repartition(4), topic)
    assert len(topic.read(spark).inputFiles()) == 4

    def consume(name, max_batch_files):
        messages = replace(topic, max_batch_files=max_batch_files).subscribe(
            spark, run.checkpoint
        )
        table = windows.WindowUpdatesTable(spark, output / f"{name} windows")
        feed = BlockChangeFeed(spark, output / name)
        stats_query = table.follow(
            windows.build_window_stats_stream(messages), run.branch(f"{name}-windows")
        )
        await_queries(stats_query, feed.start(messages, forest, run.branch(name)))
        return rows(table.read()), rows(feed.read())

    assert consume("single", 1) == consume("all", None)


def test_console_sink_receives_updated_rows(spark, inbox, run):
    query = console_sink(
        windows.build_window_stats_stream(
            inbox.add([make_message(1, 0)]).stream(spark)
        ),
        run,
    )
    await_queries(query)
    sink = query.recentProgress[0].sink
    assert "Console" in sink.description and sink.numOutputRows == 2


def test_lateness_is_evaluated_per_window_and_tolerates_clock_skew(
    spark, inbox, run, output
):
    def make_timed_message(offset, received_second, event_second):
        return make_message(
            offset, received_second, timestamp_text=at(event_second).isoformat()
        )

    inbox.add(
        [
            make_timed_message(1, 40, 40),
            make_timed_message(2, 40, 9000),
            make_message(3, 40, timestamp_text="soon"),
        ],
        [make_timed_message(4, 41, 41)],
        [make_timed_message(5, 41, 2), make_timed_message(6, 41, 27)],
    )
    table = windows.WindowUpdatesTable(spark, output)
    metrics = await_queries(
        table.follow(windows.build_event_time_stats_stream(inbox.stream(spark)), run)
    )

    assert rows(table.read(), "window_start", "n_events") == [
        (at(25), 1),
        (at(35), 2),
        (at(40), 2),
    ]
    assert metrics == {"n_set_aside": 2, "n_too_late": 1, "n_partly_late": 1}


def test_flood_alert_deduplicates_messages_across_batches(spark, inbox, run, output):
    inbox.add(
        [make_message(1, 4), make_message(2, 4)],
        [make_message(2, 4)],
        [make_message(3, 5, url_path="/", response_status=503)],
    )
    table = windows.WindowUpdatesTable(spark, output, windows.FLOOD_ALERT_FIELDS)
    await_queries(
        table.follow(
            windows.build_flood_alert_stream(inbox.stream(spark), min_requests=3), run
        )
    )
    assert rows(
        table.versions(), "window_start", "n_requests", "n_errors", "n_root_gets"
    ) == [(at(0), 3, 1, 1)]


def test_detector_recovers_from_crash_between_write_and_checkpoint(
    spark, forest, inbox, run, output
):
    reports = []
    verdicts = VerdictLog(spark, output / "log")
    store = BlockStore(spark, output / "store")
    audit = CommitFolder(spark, output / "audit")
    detector = Detector(
        forest, store, verdicts, audit, on_report=reports.append, compact_after=1
    )
    inbox.add(
        [
            make_message(1, 0, "a", **THREAT),
            make_message(2, 1, None, **THREAT),
            make_message(3, 2, "b", **BORDERLINE),
        ],
        [],
        [make_message(4, 200, "a", **MILD_THREAT)],
    )
    run_until_injected_failure(
        detector.score(inbox.stream(spark)), detector.process, run, after_batch=2
    )
    inbox.add(
        [make_message(5, 250, "a")],
        [make_message(6, 100, "a", **THREAT), make_message(1, 0, "a", **THREAT)],
    )
    await_queries(detector.start(inbox.stream(spark), run))

    assert reports == [
        BatchReport(*counts)
        for counts in [(0, 3, 2), (2, 1, 1), (2, 1, 1), (3, 1, 0), (4, 2, 2)]
    ]
    assert blocks(store) == [("a", at(200), 0.625)]
    assert rows(detector.verdicts.read(), "offset_no") == [(1,), (2,), (4,), (6,)]
    assert len(audit.commits()) == 3
    assert audit.read({"value": "string"}, file_format="text").count() == 5


def test_compaction_can_purge_expired_blocks(spark, forest, inbox, run, output):
    detector = Detector(
        forest, BlockStore(spark, output), compact_after=1, forget_expired=True
    )
    inbox.add(
        [make_message(1, 0, "a", **THREAT), make_message(2, 1, "b", **THREAT)],
        [make_message(3, 300, "c", **THREAT)],
    )
    await_queries(detector.start(inbox.stream(spark), run))
    assert [address for address, _, _ in blocks(detector.store)] == ["b", "c"]


def test_detector_with_new_checkpoint_writes_to_existing_store(
    spark, forest, tmp_path, output
):
    detector = Detector(forest, BlockStore(spark, output))
    for address in ("a", "b"):
        stream = (
            Inbox(tmp_path / address)
            .add([make_message(1, 0, address, **THREAT)])
            .stream(spark)
        )
        await_queries(
            detector.start(stream, Run(str(tmp_path / f"progress-{address}")))
        )
    assert [address for address, _, _ in blocks(detector.store)] == ["a", "b"]


def test_detector_restart_fails_when_store_is_missing(
    spark, forest, inbox, run, output
):
    await_queries(
        Detector(forest, BlockStore(spark, output)).start(
            inbox.add([make_message(1, 0)]).stream(spark), run
        )
    )
    with pytest.raises(FileNotFoundError):
        Detector(forest, BlockStore(spark, output / "unmounted")).start(
            inbox.stream(spark), run
        )


def monitor_settings(awkward_dir, inbox, run, output):
    model_path = table_path(awkward_dir, "forest_nodes")
    return MonitorSettings(
        FolderTopic(str(inbox.folder), 1),
        model_path,
        output / "store",
        run,
        output / "stats",
    )


def test_both_monitor_queries_resume_from_checkpoint(
    spark, awkward_dir, inbox, run, output
):
    settings = monitor_settings(awkward_dir, inbox, run, output)
    for batch in (
        [make_message(1, 0, "a", **THREAT)],
        [make_message(2, 1, "a", response_size=1000), make_message(3, 1, "b")],
    ):
        inbox.add(batch)
        run_monitor(spark, settings)
    assert rows(monitor_summary(spark, settings, at(299))) == [
        ("a", 2, 5000, 200, at(0), 0.9375, True),
        ("b", 2, 2000, 50, None, None, False),
    ]


def test_live_monitor_skips_earlier_messages_and_expires_blocks(
    spark, awkward_dir, inbox, run, output
):
    settings = monitor_settings(
        awkward_dir, inbox.add([make_message(1, 0, "earlier", **THREAT)]), run, output
    )
    settings = replace(
        settings,
        topic=replace(settings.topic, start_at_end=True),
        wall_clock=True,
        ttl_seconds=1,
    )
    run_monitor(spark, settings)
    inbox.add([make_message(2, 0, "later", **THREAT)])
    run_monitor(spark, settings)

    ((address, flagged_at),) = rows(
        monitor_summary(spark, settings, at(0)), "source_ip", "flagged_at"
    )
    assert (
        address == "later"
        and (datetime.now(timezone.utc) - flagged_at).total_seconds() < 600
    )
    assert rows(
        read_active_entries(spark, settings.store_location, flagged_at), "store_key"
    ) == [("threat:later",)]
    assert read_active_entries(
        spark, settings.store_location, flagged_at + timedelta(seconds=1)
    ).isEmpty()


@pytest.mark.parametrize("broken", ["store", "stats"])
def test_monitor_stops_when_either_query_fails(
    spark, awkward_dir, inbox, run, output, broken
):
    (output / broken).mkdir(parents=True)
    (output / broken / "commit_no=1").write_text("a file where a folder should be")
    inbox.add([make_message(1, 0, **THREAT)])
    with pytest.raises(StreamingQueryException):
        run_monitor(
            spark,
            monitor_settings(
                awkward_dir,
                inbox,
                Run(run.checkpoint, follow=True, partitions=2),
                output,
            ),
        )
    assert not spark.streams.active


def test_monitor_startup_failure_leaves_no_active_queries(
    spark, awkward_dir, inbox, run, output, tmp_path
):
    (tmp_path / "progress").mkdir()
    (tmp_path / "progress" / "detection").write_text("a file where a folder should be")
    with pytest.raises(Py4JJavaError):
        run_monitor(
            spark,
            monitor_settings(
                awkward_dir, inbox, Run(run.checkpoint, follow=True), output
            ),
        )
    assert not spark.streams.active


def test_change_feed_handles_ties_and_late_events(
    spark, forest, inbox, run, output, forget_last_batch
):
    def process_batches(*batches):
        feed = BlockChangeFeed(spark, output)
        await_queries(feed.start(inbox.add(*batches).stream(spark), forest, run))
        return feed

    process_batches(
        [make_message(1, 5, "a", **MILD_THREAT)],
        [make_message(2, 5, "a", **THREAT), make_message(3, 0, "a", **MILD_THREAT)],
    )
    forget_last_batch()
    expected_changes = [("a", at(0), "block", 0.625), ("a", at(5), "renew", 0.9375)]
    assert rows(process_batches([make_message(4, 315, "b")]).read()) == expected_changes

    feed = process_batches([make_message(5, 315.001, "b")])
    assert rows(feed.settled()) == [*expected_changes, ("a", at(305), "expire", None)]
    assert feed.state.carried().isEmpty()

    feed = process_batches([make_message(6, 6, "a", **THREAT)])
    assert rows(feed.late()) == [("a", at(6), 0.9375)] and len(rows(feed.read())) == 3


def test_dedup_writes_first_occurrence_once_and_evicts_old_state(
    spark, inbox, run, output, forget_last_batch
):
    def make_duplicate(offset, received_second):
        return {**make_message(offset, 0), "received_at": at(received_second)}

    deduplicator = Deduplicator(spark, output)
    await_queries(
        *deduplicator.start(
            inbox.add(
                [make_duplicate(3, 2), make_duplicate(2, 1), make_duplicate(1, -1)],
                [make_duplicate(4, 3)],
            ).stream(spark),
            run,
        )
    )
    forget_last_batch()
    inbox.add(
        [make_message(5, 600)],
        [make_duplicate(6, 600), make_duplicate(7, 601)],
        [make_message(8, 2000), make_message(9, 2000, timestamp_text="")],
    )
    events_query, quarantine_query = deduplicator.start(inbox.stream(spark), run)
    await_queries(events_query, quarantine_query)

    assert rows(deduplicator.events(), "offset_no") == [(2,), (5,), (8,)]
    assert rows(deduplicator.set_aside(), "offset_no", "reason") == [
        (1, "future"),
        (7, "stale"),
        (9, "no_time"),
    ]
    assert events_query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_sessions_survive_restart_and_close_after_inactivity_gap(
    spark, forest, inbox, run, output
):
    tracker = SessionTracker(spark, output, run)
    assert tracker.sessions().isEmpty()
    second_batch = [
        make_message(2, 60, "a"),
        make_message(3, 120.001, "a"),
        make_message(4, 131, "a"),
    ]
    for batch in ([make_message(1, 0, "a", **MILD_THREAT)], second_batch):
        await_queries(tracker.start(inbox.add(batch).stream(spark), forest))

    assert rows(tracker.closed_sessions()) == [("a", at(0), at(60), 2, 1, 1, 0.625)]
    assert rows(tracker.open_sessions()) == [("a", at(120.001), at(131), 2, 0, 0, 0.0)]


@pytest.mark.parametrize(("request_batches", "report_batches"), [(1, 4), (4, 1)])
def test_matching_is_independent_of_relative_stream_progress(
    spark, awkward_dir, inbox, run, output, tmp_path, request_batches, report_batches
):
    def split_into_batches(table, time_col, n_batches):
        sorted_rows = sorted(
            generate_edge_case_tables()[table], key=lambda row: row[time_col]
        )
        batch_size = math.ceil(len(sorted_rows) / n_batches)
        return [
            sorted_rows[start : start + batch_size]
            for start in range(0, len(sorted_rows), batch_size)
        ]

    inbox.add(*split_into_batches("log_messages", "received_at", request_batches))
    reports = Inbox(tmp_path / "reports", WRITE_FIELDS).add(
        *split_into_batches("store_writes", "written_at", report_batches)
    )
    matcher = ReportMatcher(spark, output)
    await_queries(matcher.start(inbox.stream(spark), reports.stream(spark), run))
    assert_same_rows(
        matcher.read(),
        run_sql(awkward_dir, sql.load_statement("stream_blocked_request_join")),
    )


def test_matching_writes_pending_rows_once_and_evicts_them_when_finalized(
    spark, inbox, run, output, tmp_path
):
    reports = Inbox(tmp_path / "reports", WRITE_FIELDS)
    matcher = ReportMatcher(spark, output)

    def run_and_count_state_rows():
        await_queries(matcher.start(inbox.stream(spark), reports.stream(spark), run))
        return [
            pq.read_table(state_dir).num_rows
            for state_dir in sorted(output.glob("*/*/part=state"))
        ]

    inbox.add(*([make_message(offset, 100 * offset, "a")] for offset in range(4)))
    assert run_and_count_state_rows() == [1, 1, 1, 1]
    reports.add([write(1, 150, "a"), write(2, 1000, "b")])
    inbox.add([make_message(4, 1000, "c")], [make_message(5, 1000, "c")])
    assert run_and_count_state_rows() == [3, 1]
    assert rows(matcher.state.output(), "offset_no", "n_reports") == [(2, 1), (3, 1)]


def test_matching_evicts_reports_that_can_no_longer_match(
    spark, inbox, run, output, tmp_path
):
    reports = Inbox(tmp_path / "reports", WRITE_FIELDS).add(
        [write(1, 0, "a")], [write(2, 400, "b")]
    )
    inbox.add(
        [make_message(1, 299, "a")],
        [
            make_message(1, 299, "a"),
            make_message(2, 300, "a"),
            make_message(3, 400, "c"),
        ],
    )
    matcher = ReportMatcher(spark, output)
    await_queries(matcher.start(inbox.stream(spark), reports.stream(spark), run))

    assert rows(matcher.read()) == [(0, 1, "a", at(299), 1, at(0))]
    assert rows(matcher.waiting(), "source_ip") == [("b",), ("c",)]


def test_retraining_requires_both_classes_and_resumes_from_saved_model(
    spark, inbox, run, output
):
    def process_batches(*batches):
        retrainer = RollingRetrainer(spark, output, period_seconds=100)
        await_queries(retrainer.start(inbox.add(*batches).stream(spark), run))
        return retrainer

    attack = make_message(3, 110, attack_type="DDoS", **THREAT)
    first_batch = [make_message(1, 0), make_message(2, 1, attack_type=None), attack]
    model_commits = process_batches(
        first_batch,
        [attack, make_message(4, 111, latency_ms=None), make_message(5, 200)],
    ).models.commits()
    retrainer = process_batches([make_message(6, 210)])

    scores = rows(retrainer.scores(), "offset_no", "label", "n_trained_on", "ml_score")
    assert scores[:3] == [(1, 0, 0, None), (2, None, 0, None), (3, 1, 1, None)]
    assert (
        scores[3:] == [(5, 0, 2, scores[3][3]), (6, 0, 2, scores[3][3])]
        and scores[3][3] < 0.5
    )
    assert retrainer.models.commits() == model_commits and len(model_commits) == 1


def test_bounded_training_history_still_counts_every_message(spark, inbox, run, output):
    attack_fields = {"attack_type": "DDoS", **THREAT}
    inbox.add(
        [
            make_message(n, n / 10, **(attack_fields if n % 2 else {}))
            for n in range(400)
        ],
        [make_message(400, 100, **attack_fields)],
    )
    retrainer = RollingRetrainer(spark, output, period_seconds=100, max_rows=50)
    await_queries(retrainer.start(inbox.stream(spark), run))

    assert rows(
        retrainer.scores().where("ml_score > 0.5"), "offset_no", "n_trained_on"
    ) == [(400, 400)]
    assert (
        CommitFolder(spark, output / "history").read_latest({"label": "int"}).count()
        < 80
    )


def test_rolling_retraining_meets_auc_threshold(spark, data_dir):
    result = streams.stream_rolling_retrain(spark, data_dir).toArrow()
    expected = run_sql(
        data_dir,
        """
        SELECT partition_no, offset_no, label,
               count(label) OVER (ORDER BY period RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_trained_on
        FROM (SELECT DISTINCT partition_no, offset_no, epoch_ms(received_at) // 1800000 AS period, {{label}} AS label
              FROM {{messages}} WHERE response_size IS NOT NULL AND latency_ms IS NOT NULL)
        """,
    )
    labeled_scores = result.drop_null()
    assert rows(result, *expected.column_names) == rows(expected)
    assert roc_auc(labeled_scores["label"], labeled_scores["ml_score"]) >= 0.72


def test_newly_trained_detector_flags_brute_force(spark, data_dir):
    result = to_pandas(streams.train_deploy_detect(spark, data_dir))
    unscored_sql = "SELECT DISTINCT partition_no, offset_no, response_size IS NULL OR latency_ms IS NULL FROM {{messages}}"
    expected = rows(run_sql(data_dir, unscored_sql))
    flag_rates = (
        result.dropna(subset="ml_score").groupby("attack_type").is_threat.mean()
    )

    assert (
        sorted(zip(result.partition_no, result.offset_no, result.ml_score.isna()))
        == expected
    )
    assert flag_rates["Brute Force"] >= 0.75
    assert flag_rates["Normal"] <= 0.12


def test_flagged_ips_remain_blocked_in_wall_clock_mode(spark, awkward_dir):
    live = streams.stream_live_topic_tail(spark, awkward_dir)
    replayed = rows(
        run_sql(awkward_dir, sql.load_statement("stream_threat_monitor")),
        "source_ip",
        "flagged_at",
    )
    assert rows(live, "source_ip", "is_blocked") == [
        (ip, flagged_at is not None) for ip, flagged_at in replayed
    ]
