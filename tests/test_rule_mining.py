"""Test on synthetic traffic that rule mining prunes candidates without missing any qualifying rule."""

from contextlib import nullcontext

import pytest

from tests.compare import rows
from tests.made_up import create_df, make_log
from tests.scale import planned_as_large
from threatlens.detection import rule_mining
from threatlens.schemas import ARCHIVE_FIELDS, RULE_FIELDS


def make_duplicate_requests(n, path, kind, **fields):
    """Return ``n`` identical log records, all with the same ``log_id``."""
    return [make_log(1, 0, url_path=path, attack_type=kind, **fields)] * n


def run_rule_mining(spark, logs, existing_rules=(), **thresholds):
    return rows(
        rule_mining.mine_rules(
            create_df(spark, logs, ARCHIVE_FIELDS),
            create_df(spark, existing_rules, RULE_FIELDS),
            **thresholds,
        )
    )


def test_prunes_candidate_paths_with_too_few_attacks(spark, monkeypatch):
    original_with_matched_rules = rule_mining._with_matched_rules
    candidate_paths = set()

    def spy_with_matched_rules(*args):
        matched_df = original_with_matched_rules(*args)
        candidate_paths.update(
            path for (path,) in rows(matched_df.select("rule.path_equals"))
        )
        return matched_df

    monkeypatch.setattr(rule_mining, "_with_matched_rules", spy_with_matched_rules)
    logs = [
        *(make_log(n, 0, url_path=f"/item/{n % 50}") for n in range(1000)),
        *make_duplicate_requests(9, "/mixed", "SQLi"),
        *make_duplicate_requests(9, "/mixed", "DDoS"),
        *make_duplicate_requests(10, "/target", "SQLi"),
    ]
    assert run_rule_mining(spark, logs) == [
        ("SQLi", None, "/target", None, None, 10, 10, 10)
    ]
    assert candidate_paths == {None, "/target"}


@pytest.mark.parametrize("planned", [nullcontext, planned_as_large])
def test_counts_include_rare_null_and_empty_values(spark, planned):
    null_fields = {"http_method": None, "user_agent": None, "response_status": None}
    logs = [
        *make_duplicate_requests(100, "/home", "Normal"),
        *(
            make_log(
                n, 0, url_path=f"/probe/{n}", user_agent="tool", attack_type="SQLi"
            )
            for n in range(8)
        ),
        *make_duplicate_requests(2, None, "SQLi", user_agent="tool/2"),
        *make_duplicate_requests(1, "/elsewhere", "Normal", user_agent="toolbar"),
        *make_duplicate_requests(5, "", "DDoS"),
        *make_duplicate_requests(5, "", "DDoS", **null_fields),
        *make_duplicate_requests(1, "", "Normal"),
        *make_duplicate_requests(5, "", None),
        *make_duplicate_requests(20, None, "Brute Force", **null_fields),
    ]
    existing_rules = [
        {"rule_id": 1, "priority": 1, "signature": "Probe", "path_contains": "probe/3"}
    ]
    with planned(spark):
        assert run_rule_mining(spark, logs, existing_rules) == [
            ("DDoS", None, "", None, None, 11, 10, 10),
            ("SQLi", None, None, "tool", None, 11, 10, 9),
        ]


def test_lower_min_hits_includes_rarer_paths(spark):
    logs = [
        *make_duplicate_requests(20, "/home", "Normal"),
        *make_duplicate_requests(2, "/twice", "SQLi"),
        *make_duplicate_requests(1, "/once", "SQLi"),
    ]
    assert run_rule_mining(spark, logs, min_hits=2) == [
        ("SQLi", None, "/twice", None, None, 2, 2, 2)
    ]
