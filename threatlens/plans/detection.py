"""Jobs for model-based and signature-based threat detection on recorded traffic."""

from pyspark.sql import DataFrame, SparkSession

from threatlens.detection import rule_mining, scoring, signatures
from threatlens.detection.forest import CONTRIBUTION_COLUMNS
from threatlens.functions.display import format_alert_line
from threatlens.ingest.decode import parse_log_json
from threatlens.plans import inputs
from threatlens.sources.commits import CommitFolder
from threatlens.sources.workspace import materialize, new_folder


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score archived events with the live model, returning their features, score and threat flag."""
    scored = inputs.read_scored_archive(spark, data_dir)
    return scored.select(
        "log_id", "response_size", "latency_ms", "is_error", "ml_score", "is_threat"
    )


def explain_threat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each threat's score into a base score and three feature contributions."""
    threats = scoring.explain_threats(
        inputs.read_archive(spark, data_dir), inputs.forest(spark, data_dir)
    )
    return threats.select("log_id", "ml_score", "base_score", *CONTRIBUTION_COLUMNS)


def batch_threat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and threats per five-second batch of the raw topic."""
    events = parse_log_json(inputs.messages(spark, data_dir), scoring.SCORED_FIELDS)
    return scoring.count_threats_per_batch(
        scoring.score_events(events, inputs.forest(spark, data_dir))
    )


def blocked_audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a readable audit line for every event that triggers a block, and return the lines."""
    threats = scoring.filter_threats(inputs.read_scored_archive(spark, data_dir))
    threats = materialize(
        threats.select("log_id", "source_ip", "attack_type", "ml_score")
    )
    scoring.write_audit_lines(threats, CommitFolder(spark, new_folder(spark, "audit")))
    return threats.select("log_id", format_alert_line().alias("audit_line"))


def shadow_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the blocking decisions of the candidate and live models per IP."""
    live_model = inputs.forest(spark, data_dir)
    candidate_model = inputs.forest(spark, data_dir, inputs.CANDIDATE_MODEL)
    return scoring.compare_models(
        inputs.read_archive(spark, data_dir), live_model, candidate_model
    )


def tag_attack_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each request as injection, brute force, flood or normal using the default rules."""
    return signatures.tag_attack_signature(inputs.read_archive(spark, data_dir)).select(
        "log_id", "signature", "is_attack"
    )


def apply_signature_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request against the user-defined rules and label it with the highest-priority match."""
    requests = inputs.read_archive(spark, data_dir).select(
        "log_id", *signatures.TESTED_FIELDS
    )
    matched = signatures.apply_rules(requests, inputs.read_rules(spark, data_dir))
    return matched.select("log_id", "n_matches", "rule_id", "signature")


def signature_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which user-defined rules never match, are always shadowed, or mostly match normal traffic."""
    return signatures.audit_rules(
        inputs.read_archive(spark, data_dir), inputs.read_rules(spark, data_dir)
    )


def mine_signature_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate rules from labelled traffic, with the attack coverage each adds to the user-defined rules."""
    rules = inputs.read_rules(spark, data_dir)
    mined_rules = materialize(
        rule_mining.mine_rules(inputs.read_archive(spark, data_dir), rules)
    )
    rule_mining.propose_rules(mined_rules, rules, new_folder(spark, "proposed-rules"))
    return mined_rules


def encoded_injection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with injection payloads, including those obfuscated by percent-encoding or letter case."""
    injections = signatures.scan_injections(inputs.read_archive(spark, data_dir))
    return injections.select(
        "log_id", "source_ip", "decoded_path", "fragment", "was_hidden"
    )
