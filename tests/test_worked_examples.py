"""Tests that run jobs on small synthetic inputs and check hand-computed results."""

import math
from itertools import accumulate

import pytest

from tests.compare import rows
from tests.made_up import (
    BORDERLINE,
    MILD_THREAT,
    THREAT,
    as_json,
    at,
    make_log,
    make_message,
    write,
    write_tables,
)
from threatlens.plans.catalog import JOBS

LOGIN = {"http_method": "POST", "url_path": "/login"}


@pytest.fixture
def job(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, tables))


def make_sequential_logs(*requests):
    return [
        make_log(log_id, second, address, **fields)
        for log_id, (second, address, fields) in enumerate(requests)
    ]


def test_threat_board(job):
    records = {
        "a": {
            "timestamp": "2025-03-30T00:59:59.9Z",
            "attack_type": "SQLi",
            "http_method": "GET",
            "ml_score": 0.5625,
        },
        "b": {
            "timestamp": "2025-03-30T03:00:00+02:00",
            "attack_type": "sqli",
            "url_path": "/x",
            "ml_score": 0,
        },
        "c": {
            "timestamp": "2025-03-30T01:00:00Z",
            "source_ip": "z",
            "attack_type": "Brute Force",
            "ml_score": 1e17,
        },
        "d": {"timestamp": "soon"},
    }
    writes = [
        write(n, 300, key, store_value=as_json(record))
        for n, (key, record) in enumerate(records.items())
    ]
    writes += [
        write(7, 0, "expired"),
        write(8, 1, "lifted"),
        write(9, 1, "lifted", store_value=""),
    ]
    assert rows(job("threat_board", store_writes=writes)) == [
        ("threat:a", 3, "01:59:59", None, "SQLi", "sqli", "GET ", "56.3%"),
        ("threat:b", 1, "03:00:00", None, "sqli", "normal", " /x", "99.0%"),
        (
            "threat:c",
            2,
            "03:00:00",
            "z",
            "Brute Force",
            "brute",
            " ",
            "10000000000000000000.0%",
        ),
        ("threat:d", 4, None, None, None, "normal", " ", "99.0%"),
    ]


def test_string_fields_accept_only_json_strings_and_numbers(job):
    lines = [
        '{"source_ip": true, "method": ["GET"], "path": {"a": 1}, "user_agent": 1.5}',
        '{"source_ip": "true", "method": "[GET]", "path": "{\\"a\\":1}", "user_agent": false}',
    ]
    table = [{"line_id": n, "line_text": line} for n, line in enumerate(lines)]
    events = job("normalize_alt_logs", alt_log_lines=table)
    assert rows(
        events, "line_id", "source_ip", "http_method", "url_path", "user_agent"
    ) == [
        (0, None, None, None, "1.5"),
        (1, "true", "[GET]", '{"a":1}', None),
    ]


def test_json_with_trailing_content_parses_to_null(job):
    suffixes = [b" ", b",null] junk", b",{}]", b"]", b",{}", b" {}"]
    messages = [
        {**make_message(n, 0), "payload": b'{"source_ip": "a"}' + suffix}
        for n, suffix in enumerate(suffixes)
    ]
    parsed = job("parse_log_messages", log_messages=messages)
    assert rows(parsed, "offset_no", "source_ip") == [
        (0, "a"),
        *((n, None) for n in range(1, len(suffixes))),
    ]


def test_rejected_requests_do_not_renew_blocks(job):
    attack = {**THREAT, "attack_type": "DDoS"}
    logs = make_sequential_logs(
        *[
            (0, "a", {}),
            (0, "a", attack),
            (0, "a", {}),
            (200, "a", attack),
            (300, "a", attack),
            (599, "a", attack),
        ],
        *[
            (600, "a", {}),
            (900, "a", attack),
            (901, "a", attack),
            (0, "quiet", {}),
            (0, None, attack),
        ],
    )
    assert rows(job("inline_blocking_replay", http_logs=logs)) == [
        ("a", 9, 3, 4, 1, 3, at(900))
    ]


def test_longer_ttls_cover_later_requests(job):
    later_requests = [(second, "a", {}) for second in (0, 29, 30, 899, 3599, 3600)]
    logs = make_sequential_logs(
        (0, "a", {**THREAT, "attack_type": None}),
        *later_requests,
        (0, None, THREAT),
        (1, None, {}),
    )
    normal_traffic = job("block_lifetime_tradeoff", http_logs=logs).filter(
        "traffic_class = 'normal'"
    )
    covered_by_ttl = {30: 1, 60: 2, 300: 2, 900: 3, 3600: 4}
    assert rows(normal_traffic, "ttl_seconds", "n_events", "n_covered") == [
        (ttl, 8, n) for ttl, n in covered_by_ttl.items()
    ]


def test_login_is_flagged_after_five_recent_failures(job):
    failures = [
        (second, "a", {**LOGIN, "response_status": 401}) for second in (0, 1, 1, 2, 10)
    ]
    logs = make_sequential_logs(
        *failures,
        (10, "a", LOGIN),
        (300, "a", LOGIN),
        (300.001, "a", LOGIN),
        (11, "b", LOGIN),
    )
    assert rows(job("login_after_failures", http_logs=logs)) == [
        (6, "a", at(300), 5, at(0), at(10))
    ]


def test_burst_ends_when_gap_exceeds_thirty_seconds(job):
    user_agents = {0: "x", 30: "y", 60: None, 61: "x", 91: "x", 121.001: "z", 122: "z"}
    logs = make_sequential_logs(
        *(
            (s, "a", {**LOGIN, "response_status": 401, "user_agent": agent})
            for s, agent in user_agents.items()
        )
    )
    assert rows(job("brute_force_bursts", http_logs=logs)) == [
        ("a", at(0), at(91), 5, 2, 1)
    ]


def test_delta_feed_omits_renewals_and_transient_changes(job):
    writes = [write(1, 10, "a"), write(2, 320, "a"), write(3, 60, "b")]
    writes += [write(4, 70, "c"), write(5, 80, "c", store_value=None)]
    assert rows(
        job("firewall_delta_feed", store_writes=writes),
        "sync_time",
        "address",
        "list_action",
    ) == [
        (at(60), "a", "add"),
        (at(60), "b", "add"),
        (at(360), "b", "remove"),
    ]


def test_timeline_counts_active_threats_at_each_poll(job):
    writes = [
        write(1, 0, "a"),
        write(2, 1, "b"),
        write(3, 4, "b", store_value=""),
        write(4, 303, "c"),
    ]
    expected = [
        (at(second), {2: 2, 300: 0, 302: 0}.get(second, 1), second < 300)
        for second in range(0, 303, 2)
    ]
    assert rows(job("active_threat_timeline", store_writes=writes)) == expected


def test_spike_must_exceed_twice_the_five_minute_baseline(job):
    logs = make_sequential_logs(
        *[(0, "a", {})] * 150,
        *[(300, "a", {})] * 10,
        *[(310, "a", {})] * 10,
        *[(320, "a", {})] * 9,
    )
    assert rows(
        job("traffic_spike_alerts", http_logs=logs),
        "bucket_start",
        "n_requests",
        "baseline",
        "is_spike",
    ) == [
        (at(0), 150, None, False),
        (at(300), 10, 5, False),
        (at(310), 10, pytest.approx(1 / 3), True),
        (at(320), 9, pytest.approx(2 / 3), False),
    ]


def test_ranking_quality_gives_ties_half_credit(job):
    attacks = [
        (0, "a", {**features, "attack_type": "SQLi"})
        for features in (THREAT, BORDERLINE)
    ]
    logs = make_sequential_logs(
        *attacks, (0, "b", MILD_THREAT), (0, "b", BORDERLINE), (0, "b", {})
    )
    live_metrics = job("score_ranking_quality", http_logs=logs).filter(
        "model_name = 'live' AND attack_kind IN ('SQLi', 'DDoS')"
    )
    assert rows(live_metrics) == [
        ("live", "DDoS", 0, 3, None, None),
        ("live", "SQLi", 2, 3, (3 + 1.5) / 6, (1 + 2 / 4) / 2),
    ]


def test_feature_drift_computes_psi_from_smoothed_proportions(job):
    samples = [
        {"sample_id": n, "response_size": 1, "latency_ms": n, "is_error": 0, "label": 0}
        for n in (10, 20)
    ]
    logs = make_sequential_logs(
        (0, "a", {"latency_ms": 21}), (1, "a", {"latency_ms": None})
    )
    drift = job("feature_drift", http_logs=logs, training_samples=samples).filter(
        "feature = 'latency_ms'"
    )
    psi = 2 * (1 / 4 - 2 / 5) * math.log(5 / 8) + (2 / 4 - 1 / 5) * math.log(5 / 2)
    assert rows(drift) == [("latency_ms", at(0), 1, 1, pytest.approx(psi))]


def test_suspicion_propagates_through_shared_user_agent(job):
    logs = make_sequential_logs(
        (0, "a", {"attack_type": "DDoS"}),
        (0, "b", {}),
        (1, "b", {}),
        (0, "c", {"user_agent": "own"}),
    )
    assert rows(job("suspicion_propagation", http_logs=logs)) == [
        ("a", True, 1, pytest.approx(0.15 + 0.85 / 2)),
        ("b", False, 1, pytest.approx(0.85 / 2)),
        ("c", False, 1, 0),
    ]


def test_rule_audit_finds_shadowed_and_unused_rules(job):
    conditions = [
        {"http_method": "GET"},
        {"path_equals": "/home"},
        {"agent_prefix": "nobody"},
    ]
    rules = [
        {"rule_id": n, "priority": n, "signature": "s", **condition}
        for n, condition in enumerate(conditions)
    ]
    logs = make_sequential_logs(
        (0, "a", {}), (0, "a", {"url_path": "/", "attack_type": "DDoS"})
    )
    assert rows(job("signature_rule_audit", http_logs=logs, signature_rules=rules)) == [
        (0, "s", 2, 2, 1, 1, "active"),
        (1, "s", 1, 0, 0, 0, "shadowed"),
        (2, "s", 0, 0, 0, 0, "unused"),
    ]


def test_reconciliation_reports_block_source_per_ip(job):
    logs = make_sequential_logs(
        (0, "expired", THREAT),
        (10, "a", THREAT),
        (20, "b", THREAT),
        (301, "too early to know", THREAT),
    )
    writes = [write(1, 100, "b"), write(2, 300, "c")]
    assert rows(
        job("block_list_reconciliation", http_logs=logs, store_writes=writes)
    ) == [
        ("a", at(310), None, "own"),
        ("b", at(320), at(400), "both"),
        ("c", None, at(600), "shared"),
    ]


def test_block_interval_ends_exactly_one_ttl_after_last_threat(job):
    logs = make_sequential_logs(
        (0, "a", MILD_THREAT),
        (299, "a", THREAT),
        (400, "a", {}),
        (599, "a", MILD_THREAT),
    )
    assert rows(job("block_episodes", http_logs=logs)) == [
        ("a", 1, at(0), at(599), 2, 0.9375),
        ("a", 2, at(599), at(899), 1, 0.625),
    ]


def test_time_to_detect(job):
    ddos = {"attack_type": "DDoS"}
    sqli = {"attack_type": "SQLi"}
    logs = make_sequential_logs(
        (1, "a", ddos),
        (2.5, "a", ddos),
        (2.5, "a", ddos | THREAT),
        (0, "a", THREAT),
        (3, "a", sqli),
    )
    assert rows(job("time_to_detect", http_logs=logs)) == [
        ("a", "DDoS", 3, at(1), at(2.5), 1500, 1),
        ("a", "SQLi", 1, at(3), None, None, 1),
    ]


def test_entropy_ignores_nulls(job):
    logs = make_sequential_logs(
        *((1, address, {}) for address in ("a", "a", "b", "c", None))
    )
    expected = [(at(start), 5, 3, pytest.approx(1.5), 0) for start in (-5, 0)]
    assert rows(job("network_entropy", http_logs=logs)) == expected


def test_periodicity_allows_10_percent_jitter_and_25_percent_outliers(job):
    gaps_by_ip = {"steady": [100, 110, 0, 90, 100, 89.999, 100, 100, 700]}
    gaps_by_ip |= {"erratic": [100, 100, 100, 50, 150], "fast": [0.5] * 9}
    requests = (
        (second, address)
        for address, gaps in gaps_by_ip.items()
        for second in accumulate(gaps, initial=0)
    )
    logs = make_sequential_logs(
        *(
            (second, address, {"url_path": f"/poll?at={second}", **THREAT})
            for second, address in requests
        )
    )
    expected = (
        "steady",
        "10.0.0.1",
        "/poll",
        100_000,
        8,
        6,
        at(0),
        at(1389.999),
        10,
        10,
    )
    assert rows(job("find_periodic_clients", http_logs=logs)) == [expected]


def test_rule_mining_proposes_only_most_general_qualifying_rules(job):
    def make_requests(n, user_agent, attack_type, **fields):
        return [
            (0, "a", {"user_agent": user_agent, "attack_type": attack_type, **fields})
        ] * n

    logs = make_sequential_logs(
        *make_requests(8, "tool", "SQLi"),
        *make_requests(10, "tool/2", "SQLi"),
        *make_requests(2, "toolbar", "Normal"),
        *make_requests(30, "Browser", "Normal"),
        *make_requests(
            10, "Browser", "Brute Force", http_method="POST", response_status=401
        ),
        *make_requests(2, "Browser", "Normal", http_method="POST"),
        *make_requests(2, "Browser", "Normal", response_status=401),
    )
    existing_rules = [
        {"rule_id": 1, "priority": 1, "signature": "Tool", "agent_prefix": "tool/"}
    ]
    assert rows(
        job("mine_signature_rules", http_logs=logs, signature_rules=existing_rules)
    ) == [
        ("Brute Force", "POST", None, None, 401, 10, 10, 10),
        ("SQLi", None, None, "tool", None, 20, 18, 8),
    ]


def test_firewall_export_reflects_published_threats_and_expiry(job):
    renewal_requests = [(3400, "b", THREAT), (3450, "b", MILD_THREAT)]
    logs = make_sequential_logs(
        (0, "a", THREAT), *renewal_requests, (3500, None, THREAT), (3600, "c", THREAT)
    )
    assert rows(job("publish_detect_export", http_logs=logs)) == [
        (at(0), "a", at(300), 0.9375, 1, 1, 1, 1),
        (at(3450), "b", at(3750), 0.625, 3, 3, 3, 1),
        (at(3600), "b", at(3750), 0.625, 5, 5, 5, 2),
        (at(3600), "c", at(3900), 0.9375, 5, 5, 5, 2),
        (at(3750), "c", at(3900), 0.9375, 5, 5, 5, 1),
    ]
