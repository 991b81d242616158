"""Score events, filter threats and report on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.defaults import BLOCK_TTL_SECONDS, THREAT_THRESHOLD
from threatlens.detection.forest import Forest
from threatlens.functions.display import format_alert_line
from threatlens.functions.requests import error_flag, threat_flag
from threatlens.functions.times import floor_time, is_recent, get_max_timestamp
from threatlens.sources.commits import CommitFolder

# The log fields that a score depends on.
SCORED_FIELDS = ("response_status", "response_size", "latency_ms")


def with_features(events: DataFrame) -> DataFrame:
    """Add ``is_error``, the only model feature that is not a log field."""
    return events.withColumn("is_error", error_flag())


def score_events(
    events: DataFrame, forest: Forest, threshold: float = THREAT_THRESHOLD
) -> DataFrame:
    """Add ``is_error``, ``ml_score`` and ``is_threat``. The score is null if size or latency is missing."""
    return forest.score(with_features(events)).withColumn(
        "is_threat", threat_flag(threshold=threshold)
    )


def filter_threats(scored: DataFrame) -> DataFrame:
    """Return the events flagged as threats."""
    return scored.filter("is_threat = 1")


def filter_blockable_threats(scored: DataFrame) -> DataFrame:
    """Return the flagged events that have a source IP to block."""
    return scored.filter("is_threat = 1 AND source_ip IS NOT NULL")


def explain_threats(
    events: DataFrame, forest: Forest, threshold: float = THREAT_THRESHOLD
) -> DataFrame:
    """Return flagged events with each score decomposed into the model's base rate and feature contributions."""
    return forest.explain(with_features(events)).filter(F.col("ml_score") > threshold)


def count_threats_per_batch(scored: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Count records and threats per arrival interval. ``any_threat`` is false for intervals without threats."""
    return (
        scored.groupBy(floor_time("received_at", batch_seconds).alias("batch_start"))
        .agg(F.count("*").alias("n_records"), F.sum("is_threat").alias("n_threats"))
        .withColumn("any_threat", F.col("n_threats") > 0)
    )


def write_audit_lines(
    threats: DataFrame, folder: CommitFolder, label: str | None = None
) -> None:
    """Append one line per threat to the audit log.

    Line breaks in sender-controlled fields are escaped to prevent log injection.
    """
    line = format_alert_line()
    for character, escape in (("\n", r"\n"), ("\r", r"\r")):
        line = F.replace(line, F.lit(character), F.lit(escape))
    folder.commit(threats.select(line.alias("value")).write.text, label)


def compare_models(
    events: DataFrame,
    live: Forest,
    candidate: Forest,
    threshold: float = THREAT_THRESHOLD,
    ttl_seconds: int = BLOCK_TTL_SECONDS,
) -> DataFrame:
    """Compare predictions and current block decisions for each source IP flagged by either model."""
    features = with_features(events.filter(F.isnotnull("source_ip")))
    live_flagged = F.col("live_score") > threshold
    candidate_flagged = F.col("candidate_score") > threshold
    return (
        candidate.score(live.score(features, "live_score"), "candidate_score")
        .filter(F.isnotnull("live_score"))
        .withColumn(
            "is_recent",
            is_recent("received_at", ttl_seconds, get_max_timestamp(events)),
        )
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(live_flagged & candidate_flagged).alias("n_both"),
            F.count_if(live_flagged & ~candidate_flagged).alias("n_live_only"),
            F.count_if(~live_flagged & candidate_flagged).alias("n_candidate_only"),
            F.expr("max(abs(live_score - candidate_score))").alias("max_score_gap"),
            F.bool_or(live_flagged & F.col("is_recent")).alias("blocked_live"),
            F.bool_or(candidate_flagged & F.col("is_recent")).alias(
                "blocked_candidate"
            ),
        )
        .filter("n_both + n_live_only + n_candidate_only > 0")
    )
