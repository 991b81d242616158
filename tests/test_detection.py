import random
from pathlib import Path

import pytest

from tests.compare import get_query_plan, rows
from tests.made_up import (
    FOREST_NODES,
    MILD_THREAT,
    RULES,
    THREAT,
    create_df,
    make_log,
    build_tree_nodes,
)
from threatlens.defaults import FEATURES
from threatlens.detection import forest as forest_module
from threatlens.detection.forest import CONTRIBUTION_COLUMNS, Forest, ModelNotFoundError
from threatlens.detection.scoring import filter_threats, score_events, write_audit_lines
from threatlens.detection.signatures import Rule, apply_rules, tag_attack_signature
from threatlens.plans import detection, inputs
from threatlens.schemas import ARCHIVE_FIELDS, NODE_FIELDS, RULE_FIELDS, SAMPLE_FIELDS
from threatlens.sources.commits import CommitFolder
from threatlens.sources.models import load_forest


def random_tree(rng, depth):
    probability = rng.randrange(1025) / 1024
    if not depth or rng.random() < 0.1:
        return probability
    children = (random_tree(rng, depth - 1) for _ in range(2))
    return (rng.choice(FEATURES), rng.randrange(-12, 12) / 2, probability, *children)


def traverse_tree(tree, sample):
    """Return the sample's leaf probability and each feature's contribution along the decision path."""
    contributions = dict.fromkeys(FEATURES, 0.0)
    while isinstance(tree, tuple):
        feature, threshold, probability, left, right = tree
        tree = left if sample[feature] <= threshold else right
        contributions[feature] += (
            tree[2] if isinstance(tree, tuple) else tree
        ) - probability
    return tree, *contributions.values()


@pytest.mark.parametrize(
    ("max_grid_cells", "max_broadcast_cells"),
    [(10**6, 10**6), (3_000, 10**6), (3_000, 0)],
)
def test_grid_lookup_matches_tree_traversal(
    spark, monkeypatch, max_grid_cells, max_broadcast_cells
):
    monkeypatch.setattr(forest_module, "MAX_BROADCAST_CELLS", max_broadcast_cells)
    rng = random.Random(3)
    trees = [random_tree(rng, 4) for _ in range(7)]
    values = [*range(-7, 8), 2**31 - 1, -(2**31)]
    samples = [
        {"sample_id": sample_id, **{name: rng.choice(values) for name in FEATURES}}
        for sample_id in range(500)
    ]
    forest = Forest(
        "test",
        create_df(spark, build_tree_nodes({"test": trees}), NODE_FIELDS).collect(),
        max_grid_cells,
    )

    result = forest.explain(create_df(spark, samples, SAMPLE_FIELDS))
    expected = [
        (
            sample["sample_id"],
            *(
                sum(tree_values) / 7
                for tree_values in zip(*(traverse_tree(tree, sample) for tree in trees))
            ),
        )
        for sample in samples
    ]
    assert ("BroadcastHashJoin" in get_query_plan(result)) == bool(max_broadcast_cells)
    assert rows(result, "sample_id", "ml_score", *CONTRIBUTION_COLUMNS) == expected


def test_null_feature_yields_null_score_even_if_unused_by_trees(spark):
    stump = Forest.from_nodes(
        create_df(spark, build_tree_nodes({"stump": [0.75]}), NODE_FIELDS), "stump"
    )
    logs_df = create_df(
        spark,
        [
            make_log(1, 0),
            make_log(2, 0, latency_ms=None),
            make_log(3, 0, response_status=None),
        ],
        ARCHIVE_FIELDS,
    )
    scored_df = score_events(logs_df, stump)
    assert rows(scored_df, "log_id", "ml_score", "is_threat") == [
        (1, 0.75, 1),
        (2, None, 0),
        (3, 0.75, 1),
    ]


def test_missing_model_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(ModelNotFoundError):
        inputs.forest(spark, awkward_dir, "retired")
    with pytest.raises(ModelNotFoundError):
        load_forest(spark, tmp_path / "nothing")


def test_rejects_model_exceeding_node_limit(spark, monkeypatch):
    monkeypatch.setattr(forest_module, "MAX_FOREST_NODES", 5)
    with pytest.raises(ValueError, match="at most 5 nodes"):
        Forest.from_nodes(create_df(spark, FOREST_NODES, NODE_FIELDS), "live")


def test_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(spark, data_dir):
    plan = get_query_plan(detection.score_events(spark, data_dir))
    assert (
        "ReadSchema: struct<log_id:bigint,response_status:int,response_size:int,latency_ms:int>"
        in plan
    )
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


def test_audit_lines_are_escaped_against_log_injection(spark, forest, tmp_path):
    # The first source IP simulates log injection: it mimics the end of one audit line and the start of another.
    logs = [
        make_log(1, 0, "a\n  [BLOCKED] IP: b", **THREAT),
        make_log(2, 0, None, attack_type=None, **MILD_THREAT),
        make_log(3, 0),
    ]
    folder = CommitFolder(spark, tmp_path)
    write_audit_lines(
        filter_threats(score_events(create_df(spark, logs, ARCHIVE_FIELDS), forest)),
        folder,
    )

    files = Path(folder.path(folder.latest())).glob("*.txt")
    assert sorted(line for file in files for line in file.read_text().splitlines()) == [
        "  [BLOCKED] IP: None | Type: None | Score: 0.63",
        r"  [BLOCKED] IP: a\n  [BLOCKED] IP: b | Type: Normal | Score: 0.94",
    ]


def test_multi_pass_rule_evaluation_matches_single_pass(spark, awkward_dir):
    logs_df = inputs.read_archive(spark, awkward_dir)
    rules_df = create_df(
        spark,
        [*RULES, {"rule_id": 0, "priority": 100, "signature": "Rest"}],
        RULE_FIELDS,
    )
    single_pass, multi_pass = (
        rows(
            apply_rules(logs_df, rules_df, rules_per_pass),
            "log_id",
            "n_matches",
            "rule_id",
            "signature",
        )
        for rules_per_pass in (99, 2)
    )
    assert single_pass == multi_pass
    assert all(n_matches > 0 for _, n_matches, _, _ in single_pass)


def test_every_rule_in_large_rule_set_can_match(spark):
    rules = [
        {"rule_id": n, "priority": n, "signature": f"s{n}", "response_status": n}
        for n in range(70)
    ]
    logs_df = create_df(
        spark, (make_log(n, 0, response_status=n) for n in range(71)), ARCHIVE_FIELDS
    )
    result = rows(
        apply_rules(logs_df, create_df(spark, rules, RULE_FIELDS)),
        "log_id",
        "n_matches",
        "rule_id",
        "signature",
    )
    assert result == [*((n, 1, n, f"s{n}") for n in range(70)), (70, 0, None, "Normal")]


def test_empty_rule_set_defaults_to_normal(spark):
    matched_df = apply_rules(
        create_df(spark, [make_log(1, 0)], ARCHIVE_FIELDS),
        create_df(spark, [], RULE_FIELDS),
    )
    assert rows(matched_df, "n_matches", "rule_id", "signature") == [
        (0, None, "Normal")
    ]


def test_tagging_applies_custom_rules_in_order(spark):
    logs_df = create_df(
        spark,
        [make_log(1, 0, url_path="/admin/ping"), make_log(2, 0, url_path="/admin")],
        ARCHIVE_FIELDS,
    )
    rules = [Rule("Normal", path_contains="ping"), Rule("Scan", path_contains="admin")]
    tagged_df = tag_attack_signature(logs_df, rules)
    assert rows(tagged_df, "log_id", "signature", "is_attack") == [
        (1, "Normal", 0),
        (2, "Scan", 1),
    ]
