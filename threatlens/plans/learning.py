"""Jobs for model training and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.functions.requests import threat_flag
from threatlens.learning import (
    evaluation,
    features,
    request_models,
    training,
    unsupervised,
)
from threatlens.learning.samples import training_table
from threatlens.plans import inputs
from threatlens.sources.workspace import new_folder


def labelled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and holdout tables from the labelled logs using a deterministic split."""
    return training_table(
        inputs.read_archive(spark, data_dir), new_folder(spark, "samples")
    ).samples


def train_threat_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest model, and return each sample's prediction and the holdout accuracy."""
    result = training.train_threat_model(
        inputs.samples(spark, data_dir), new_folder(spark, "model")
    )
    return result.scored.select(
        "sample_id",
        "label",
        "held_out",
        "ml_score",
        threat_flag().alias("prediction"),
        F.lit(result.holdout_accuracy).cast("double").alias("holdout_accuracy"),
    )


def retrain_on_live_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the forest on the labelled archive, and score the last 30 minutes as the holdout set."""
    result = training.retrain_on_logs(
        inputs.read_archive(spark, data_dir), new_folder(spark, "model")
    )
    return result.scored.filter("held_out").select(
        "log_id", "label", "ml_score", threat_flag().alias("is_threat")
    )


def train_with_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with additional per-IP window features, to detect floods of otherwise normal requests."""
    scored = training.train_on_recent_traffic(
        inputs.read_archive(spark, data_dir), new_folder(spark, "model")
    )
    return scored.select(
        "log_id", "label", "n_recent", "avg_response_size", "max_latency_ms", "ml_score"
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's tree count and depth with three-fold cross-validation, and save the best model."""
    return training.cross_validate_forest(
        inputs.samples(spark, data_dir), new_folder(spark, "model")
    )


def boosted_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gradient-boosted trees with the forest on the same holdout set, and save the better model."""
    scored = training.challenge_with_boosting(
        inputs.samples(spark, data_dir), new_folder(spark, "model")
    )
    return scored.select(
        "sample_id", "label", "held_out", "forest_score", "boosted_score"
    )


def classify_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an attack type classifier on request features only, and predict on the last 30 minutes."""
    predictions = request_models.train_attack_classifier(
        inputs.read_archive(spark, data_dir), new_folder(spark, "model")
    )
    return predictions.select("log_id", "attack_type", "predicted_type", "confidence")


def train_alt_log_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector for the alternate log format, which lacks the latency feature the forest requires."""
    scored = request_models.train_alt_detector(
        inputs.read_alt_lines(spark, data_dir), new_folder(spark, "model")
    )
    return scored.select("event_id", "line_id", "is_attack", "held_out", "ml_score")


def cluster_source_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster source IPs by behaviour, to separate browsers from floods, brute-force attackers and scanners."""
    return unsupervised.cluster_sources(inputs.read_archive(spark, data_dir))


def rank_unlabelled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each request, for sites without labelled data."""
    return unsupervised.rank_anomalies(inputs.read_archive(spark, data_dir))


def model_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the confusion matrix and accuracy of each saved forest on the labelled samples."""
    return evaluation.accuracy_report(
        inputs.samples(spark, data_dir), inputs.read_forests(spark, data_dir)
    )


def detection_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detection coverage per attack type for the live model and the default signatures."""
    return evaluation.detection_coverage(inputs.read_scored_archive(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the live model's precision, recall and blocked IPs at each score threshold."""
    return evaluation.sweep_thresholds(
        inputs.read_archive(spark, data_dir), inputs.forest(spark, data_dir)
    )


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each saved model ranks each attack type above normal traffic."""
    return evaluation.ranking_quality(
        inputs.read_archive(spark, data_dir), inputs.read_forests(spark, data_dir)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's calibration by comparing its scores with observed attack rates."""
    return evaluation.calibration(
        inputs.read_archive(spark, data_dir), inputs.read_forests(spark, data_dir)
    )


def time_to_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the live model's time to first detection for each attacker."""
    return evaluation.detection_delay(inputs.read_scored_archive(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from the training data per feature and ten-minute window."""
    return features.feature_drift(
        inputs.read_archive(spark, data_dir), inputs.samples(spark, data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for each saved model, measured as the drop in accuracy."""
    return features.permutation_importance(
        inputs.samples(spark, data_dir), inputs.read_forests(spark, data_dir)
    )
