from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import assert_same_rows, rows, run_sql
from tests.made_up import at, create_df, make_log
from threatlens.ingest.decode import with_event_time
from threatlens.plans import inputs, sql, traffic
from threatlens.schemas import ARCHIVE_FIELDS
from threatlens.sources import folding
from threatlens.traffic.networks import injection_crews
from threatlens.traffic.windows import WindowStatsTable, with_rolling_traffic_stats


@pytest.fixture(params=["awkward_dir", "data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_merge_is_idempotent_and_writes_only_affected_rows(spark, tmp_path):
    def make_events(*logs):
        return with_event_time(create_df(spark, logs, ARCHIVE_FIELDS))

    table = WindowStatsTable(spark, tmp_path)
    table.merge(
        make_events(
            make_log(1, 1, response_size=100),
            make_log(2, 2, response_size=None),
            make_log(3, 7210),
        ),
        "first",
    )
    for _ in range(2):
        WindowStatsTable(spark, tmp_path).merge(
            make_events(make_log(4, 6, response_size=400)), "second"
        )

    assert rows(
        table.read(), "window_start", "n_events", "avg_response_size", "merge_action"
    ) == [
        (at(-5), 2, 100, "kept"),
        (at(0), 3, 250, "updated"),
        (at(5), 1, 400, "inserted"),
        (at(7205), 1, 2000, "kept"),
        (at(7210), 1, 2000, "kept"),
    ]
    assert rows(table.versions().filter("commit_no = 2"), "window_start") == [
        (at(0),),
        (at(5),),
    ]


def test_loads_spanning_many_hours_write_few_files_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folding, "COMMITS_PER_FOLD", 2)
    events = with_event_time(
        create_df(
            spark, [make_log(hour, 3600 * hour) for hour in range(1500)], ARCHIVE_FIELDS
        )
    )
    table = WindowStatsTable(spark, tmp_path)
    for load_id in "abcdea":
        table.merge(events, load_id)

    assert rows(table.read(), "n_events", "merge_action") == [(5, "updated")] * 3000
    assert len(table.live_commits()) == 2 and len(table.read().inputFiles()) <= 16


def test_rolling_traffic_stats_match_range_join(spark, folder):
    expected = run_sql(
        folder,
        """
        SELECT a.log_id, count(*) AS n_recent, avg(b.response_size) AS avg_response_size,
               max(b.latency_ms) AS max_latency_ms
        FROM {{logs}} a JOIN {{logs}} b USING (source_ip)
        WHERE b.received_at <= a.received_at AND b.received_at > a.received_at - INTERVAL 10 SECOND
        GROUP BY ALL
        """,
    )
    assert_same_rows(
        with_rolling_traffic_stats(inputs.read_archive(spark, folder)).select(
            expected.column_names
        ),
        expected,
    )


def test_attacker_clusters_match_sql_when_graph_spans_many_tasks(spark, data_dir):
    clusters = injection_crews(inputs.read_archive(spark, data_dir), edges_per_task=20)
    assert_same_rows(clusters, run_sql(data_dir, sql.load_statement("injection_crews")))


def test_distinct_source_estimates_are_within_five_percent(spark, folder):
    exact_counts = run_sql(
        folder,
        """
        SELECT destination_ip, grain, timezone('UTC', coalesce(period, min(received_at))) AS period_start,
               count(*) AS n_requests, count(DISTINCT source_ip) AS n_sources
        FROM (SELECT *, unnest(['minute', 'hour', 'all']) AS grain,
                     unnest([date_trunc('minute', received_at), date_trunc('hour', received_at), NULL]) AS period
              FROM {{logs}} WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL)
        GROUP BY destination_ip, grain, period
        """,
    )
    assert rows(traffic.approx_distinct_sources(spark, folder)) == [
        (*group, pytest.approx(n_sources, rel=0.05))
        for *group, n_sources in rows(exact_counts)
    ]


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, folder):
    groups = run_sql(
        folder,
        """
        SELECT destination_ip, timezone('UTC', time_bucket(INTERVAL 5 MINUTE, received_at)) AS period_start,
               metric, count(*) AS n_values, list(value ORDER BY value) AS sorted
        FROM (UNPIVOT {{logs}} ON latency_ms, response_size INTO NAME metric VALUE value)
        GROUP BY ALL
        """,
    )
    for row, (*group, values) in zip(
        rows(traffic.approx_latency_quantiles(spark, folder)), rows(groups), strict=True
    ):
        assert list(row[:4]) == group
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99)):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.002
                <= quantile
                <= upper_rank / len(values) + 0.002
            )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, folder):
    heavy_hitters = rows(traffic.approx_heavy_hitters(spark, folder))
    for field in ("source_ip", "url_path", "user_agent"):
        counts = Counter(
            value
            for (value,) in rows(run_sql(folder, "FROM http_logs"), field)
            if value is not None
        )
        total = counts.total()
        estimates = {
            value: count
            for name, value, count, n_total in heavy_hitters
            if name == field and n_total == total
        }

        assert estimates.keys() >= {
            value for value, count in counts.items() if count >= 0.005 * total
        }
        assert all(counts[value] >= 0.004 * total for value in estimates)
        assert all(
            abs(count - counts[value]) <= 0.001 * total
            for value, count in estimates.items()
        )
