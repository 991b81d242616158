import logging
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.compare import roc_auc, rows, run_sql, to_pandas
from tests.made_up import TREES, create_df, make_log
from threatlens.defaults import FEATURES
from threatlens.learning.traits import ADD_TOKENS_SQL, ADD_FEATURES_SQL
from threatlens.plans import inputs, learning
from threatlens.schemas import ARCHIVE_FIELDS, SAMPLE_FIELDS

TEST_SET_SQL = "FROM {{logs}} WHERE label IS NOT NULL AND received_at > {{last_log_time}} - INTERVAL 1800 SECOND"
NON_NULL_FEATURES_SQL = " AND response_size IS NOT NULL AND latency_ms IS NOT NULL"


def assert_holdout_fraction(holdout_mask):
    assert holdout_mask.mean() == pytest.approx(
        0.2, abs=2 / math.sqrt(len(holdout_mask))
    )


def compute_accuracy(predictions, score_col):
    return ((predictions[score_col] > 0.5) == predictions.label).mean()


def test_training_table_holds_out_20_percent_per_label(spark, data_dir):
    features_pdf = to_pandas(learning.labelled_feature_table(spark, data_dir))
    dedup_sql = "SELECT * EXCLUDE (log_id, received_at), min(log_id) AS log_id FROM {{logs}} WHERE label IS NOT NULL"
    expected = run_sql(data_dir, dedup_sql + NON_NULL_FEATURES_SQL + " GROUP BY ALL")
    assert sorted(features_pdf.log_id) == sorted(expected["log_id"].to_pylist())
    for _, label_group in features_pdf.groupby("label"):
        assert_holdout_fraction(label_group.held_out)


def test_request_tokens_cover_full_query_string_and_user_agent(spark):
    # The SQL injection payload is synthetic test data.
    benign_log = make_log(
        1, 0, url_path="/search?q=a&page=2", user_agent="Mozilla/5.0 (Windows)"
    )
    sqli_log = make_log(
        2,
        0,
        url_path="/search?q=' UNION SELECT pw FROM users --",
        user_agent="Mozilla/5.0 sqlmap/1.7",
    )
    pipeline = PipelineModel(
        [
            SQLTransformer(statement=ADD_FEATURES_SQL),
            SQLTransformer(statement=ADD_TOKENS_SQL),
        ]
    )
    encoded_df = pipeline.transform(
        create_df(spark, [benign_log, sqli_log], ARCHIVE_FIELDS)
    )
    (_, benign_tokens), (_, sqli_tokens) = rows(encoded_df, "log_id", "tokens")
    assert {"client has sqlmap", "query_string has union", "query_string has '"} <= set(
        sqli_tokens
    ) - set(benign_tokens)


def test_threat_forest_meets_holdout_accuracy_threshold(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "threatlens"):
        result = to_pandas(learning.train_threat_forest(spark, data_dir))
    accuracy = compute_accuracy(result[result.held_out], "ml_score")

    assert (
        result.sample_id.nunique()
        == len(result)
        == inputs.samples(spark, data_dir).count()
    )
    assert_holdout_fraction(result.held_out)
    assert (result.prediction == (result.ml_score > 0.5)).all()
    assert result.holdout_accuracy.unique() == pytest.approx([accuracy])
    assert accuracy >= 0.95
    assert f"{accuracy:.2%}" in caplog.text


@pytest.mark.parametrize(
    ("job", "condition", "least_auc"),
    [
        (learning.retrain_on_live_logs, NON_NULL_FEATURES_SQL, 0.72),
        (
            learning.train_with_window_features,
            NON_NULL_FEATURES_SQL + " AND source_ip IS NOT NULL",
            0.9,
        ),
    ],
)
def test_forests_trained_on_logs_meet_test_set_auc_threshold(
    spark, data_dir, job, condition, least_auc
):
    result = job(spark, data_dir).toArrow()
    assert rows(result, "log_id", "label") == rows(
        run_sql(data_dir, TEST_SET_SQL + condition), "log_id", "label"
    )
    assert roc_auc(result["label"], result["ml_score"]) >= least_auc


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (learning.retrain_on_live_logs, NON_NULL_FEATURES_SQL),
        (
            learning.train_with_window_features,
            NON_NULL_FEATURES_SQL + " AND source_ip IS NOT NULL",
        ),
    ],
)
def test_forests_trained_on_logs_score_all_edge_case_test_rows(
    spark, awkward_dir, job, condition
):
    result = to_pandas(job(spark, awkward_dir))
    expected = rows(run_sql(awkward_dir, TEST_SET_SQL + condition), "log_id", "label")
    assert sorted(zip(result.log_id, result.label)) == expected
    assert result.ml_score.between(0, 1).all()


def test_attack_type_classifier_meets_accuracy_thresholds(spark, data_dir):
    result = to_pandas(learning.classify_attack_type(spark, data_dir))
    is_correct = result.attack_type == result.predicted_type
    assert is_correct.mean() >= 0.94
    assert is_correct.groupby(result.attack_type).mean().mean() >= 0.78
    assert result.confidence.between(0.25, 1).all()


def test_alt_log_detector_meets_holdout_auc_threshold(spark, data_dir):
    result = to_pandas(learning.train_alt_log_detector(spark, data_dir))
    assert_holdout_fraction(result.held_out)
    assert (
        roc_auc(result[result.held_out].is_attack, result[result.held_out].ml_score)
        >= 0.93
    )


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    result = to_pandas(learning.cluster_source_behaviour(spark, data_dir))
    features = result.filter(like="_share").assign(volume=np.log(result.n_requests))
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(result.cluster_id).transform("mean")

    assert result.cluster_id.between(0, 7).all()
    assert (residuals**2).to_numpy().sum() <= 0.45 * (features**2).to_numpy().sum()


def test_source_behaviour_treats_nulls_as_non_matching(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        """
        SELECT source_ip, count(*) AS n, count(*) FILTER (response_status >= 400) / n AS errors,
               count(*) FILTER (http_method = 'POST') / n AS posts, count(*) FILTER (url_path = '/') / n AS roots,
               count(*) FILTER (latency_ms > 100) / n AS slow
        FROM http_logs WHERE source_ip IS NOT NULL GROUP BY source_ip
        """,
    )
    assert rows(
        learning.cluster_source_behaviour(spark, awkward_dir).drop("cluster_id")
    ) == rows(expected)


@pytest.mark.parametrize(
    ("tables", "least_auc"), [("awkward_dir", 0), ("data_dir", 0.7)]
)
def test_flags_top_5_percent_as_anomalies(spark, request, tables, least_auc):
    tables_dir = request.getfixturevalue(tables)
    logs_pdf = run_sql(tables_dir, "FROM {{logs}}").to_pandas()
    result = to_pandas(learning.rank_unlabelled_anomalies(spark, tables_dir)).merge(
        logs_pdf, validate="1:1"
    )
    n_higher = result.anomaly_score.rank(method="min", ascending=False) - 1
    feature_cols = [
        "http_method",
        "url_path",
        "user_agent",
        "response_status",
        "response_size",
        "latency_ms",
    ]
    labelled_pdf = result.dropna(subset="label")

    assert len(result) == len(logs_pdf) and np.isfinite(result.anomaly_score).all()
    assert (result.is_anomaly == (n_higher * 20 < len(result))).all()
    assert result.groupby(feature_cols, dropna=False).anomaly_score.nunique().max() == 1
    assert roc_auc(labelled_pdf.label, labelled_pdf.anomaly_score) >= least_auc


def test_permutation_accuracy_approximates_all_pairs_mean(spark, awkward_dir):
    samples_pdf = to_pandas(inputs.samples(spark, awkward_dir))
    columns = {
        name: samples_pdf[name].to_numpy()[:, None] for name in (*FEATURES, "label")
    }

    def predict_proba(tree, values):
        if not isinstance(tree, tuple):
            return tree
        return np.where(
            values[tree[0]] <= tree[1],
            predict_proba(tree[3], values),
            predict_proba(tree[4], values),
        )

    def compute_model_accuracy(model, values):
        scores = sum(predict_proba(tree, values) for tree in TREES[model]) / len(
            TREES[model]
        )
        return ((scores > 0.5) == columns["label"]).mean()

    result = rows(learning.feature_importance(spark, awkward_dir))
    assert result == rows(learning.feature_importance(spark, awkward_dir))
    assert len(result) == 6
    for model, feature, baseline_accuracy, permuted_accuracy, importance in result:
        all_pairs_accuracy = compute_model_accuracy(
            model, {**columns, feature: columns[feature].T}
        )
        assert baseline_accuracy == pytest.approx(
            compute_model_accuracy(model, columns)
        )
        assert permuted_accuracy == pytest.approx(
            all_pairs_accuracy, abs=1.5 / math.sqrt(len(samples_pdf))
        )
        assert importance == baseline_accuracy - permuted_accuracy
