"""Score document quality from text and source site using hierarchical empirical Bayes.

Each host's rate of good documents is drawn around the corpus-wide rate, and each path's rate around
its host's. The variance at each level is estimated from grouped sums over all documents. A document's
prior is the leave-one-out posterior of its path, given the path's other documents and the host's other
paths, so sites with few documents shrink towards the parent level. The text classifier's evidence
then updates that prior.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.functions.sampling import uniform_draw
from threatlens.llm.batches import map_texts
from threatlens.llm.text_classifier import (
    CHARACTER_CLASSES,
    TextClassifier,
    text_features,
)
from threatlens.llm.texts import build_char_class_table
from threatlens.llm.vectors import as_matrix
from threatlens.operators.lookup import Lookup
from threatlens.sources.workspace import materialize

MAX_LABELLED_ROWS = 20_000
KEEP_THRESHOLD = 0.5

# Minimum and maximum prior strength at each level, as a pseudo-count of documents.
_PRIOR_STRENGTH_RANGE = (2.0, 1e6)

# Cap the confidence of site priors so that text evidence can always override them.
_MAX_CONFIDENCE = 0.995

_OUTPUT_COLUMNS = ("evidence", "site_prior", "quality_score", "kept")


def url_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading "www.", or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Return the first directory of the URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), r"^/([^/]*)/", 1)


class QualityModel:
    """Quality model fitted on a table with ``doc_id`` and ``text``, with sites defined by ``host`` and ``path``.

    The text classifier is trained on at most ``max_labelled_rows`` documents, sampled by id hash from
    ``labels`` (``doc_id``, ``quality``). Null labels are ignored and duplicate labels are averaged.
    Unless both classes are present, texts provide no evidence and all non-blank documents are kept.
    All other steps use every document and its full text.

    Null or blank texts score 0 and are excluded from site statistics. A null host or path is treated as
    a regular site. Every row is scored, including duplicates and null ids; empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        host: Column,
        path: Column,
        max_labelled_rows: int = MAX_LABELLED_ROWS,
        keep_threshold: float = KEEP_THRESHOLD,
    ) -> None:
        self._keep_from = keep_threshold
        self._classes = build_char_class_table(*CHARACTER_CLASSES)
        self._classifier = _fit_classifier(
            docs, labels, self._classes, max_labelled_rows
        )
        self._site = [F.xxhash64(host).alias("host"), F.xxhash64(path).alias("path")]
        self._judged = materialize(
            self._with_evidence(docs.select("doc_id", "text", *self._site))
        )
        self._sites = Lookup(
            site_posteriors(self._judged.filter("chance IS NOT NULL")), size="n"
        )

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``evidence``, ``site_prior``, ``quality_score`` and ``kept`` for each row.

        ``kept`` is true if the score is at least ``keep_threshold``.
        """
        return self._with_scores(self._judged).select("doc_id", *_OUTPUT_COLUMNS)

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter the fitted table to the rows that meet the threshold, leaving all columns unchanged."""
        packed = docs.select(F.struct("*").alias("row"), "doc_id", "text", *self._site)
        return (
            self._with_scores(self._with_evidence(packed))
            .filter("kept")
            .select("row.*")
        )

    def _with_evidence(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``evidence`` and ``chance``, the text-only probability of good quality."""
        classifier = self._classifier
        char_classes = self._classes

        def compute_evidence(texts: pa.Array) -> list[pa.Array]:
            features = text_features(texts, char_classes)
            evidence = (
                classifier.evidence(features) if classifier else np.zeros(len(features))
            )
            return [pa.array(evidence, mask=features[:, 0] == 0)]

        probability = _sigmoid(
            F.col("evidence") + (classifier.prior_log_odds if classifier else 0)
        )
        return map_texts(df, compute_evidence, "evidence double").withColumn(
            "chance", probability
        )

    def _with_scores(self, evidence_df: DataFrame) -> DataFrame:
        leave_one_out = F.expr("(good - chance) / (total - 1)")
        prior = F.when(
            F.isnotnull("chance"),
            F.greatest(
                F.lit(1 - _MAX_CONFIDENCE),
                F.least(F.lit(_MAX_CONFIDENCE), leave_one_out),
            ),
        )
        score = _sigmoid(F.expr("evidence + ln(site_prior / (1 - site_prior))"))
        return (
            self._sites.join(evidence_df, ["host", "path"], "left", spread_by="doc_id")
            .withColumn("site_prior", F.round(prior, 9))
            .withColumn("quality_score", F.coalesce(score, F.lit(0.0)))
            .withColumn("kept", F.col("quality_score") >= self._keep_from)
        )


def site_posteriors(evidence_df: DataFrame) -> DataFrame:
    """Compute the beta posterior for each ``host`` and ``path`` from the ``chance`` of its ``n`` documents.

    The posterior is returned as pseudo-counts: ``good`` out of ``total``.
    """
    aggregates = map(
        F.expr,
        (
            "double(count(*)) AS n",
            "sum(chance) AS sum",
            "sum(chance * chance) AS squares",
        ),
    )
    path_stats = materialize(evidence_df.groupBy("host", "path").agg(*aggregates))
    mean, host_strength, path_strength = _estimate_hyperparameters(path_stats)

    # A path is a single draw around its host's rate, so its weight is bounded regardless of its size.
    weight = F.col("n") * (path_strength + 1) / (F.col("n") + path_strength)
    weighted = path_stats.withColumn("weight", weight).withColumn(
        "vote", F.expr("weight * sum / n")
    )
    host_stats = Lookup(
        weighted.groupBy("host").agg(
            F.sum("weight").alias("host_weight"), F.sum("vote").alias("host_vote")
        )
    )
    host_rate = (host_strength * mean + F.expr("host_vote - vote")) / (
        host_strength + F.expr("host_weight - weight")
    )
    return host_stats.join(weighted, ["host"], spread_by="path").select(
        "host",
        "path",
        "n",
        (path_strength * host_rate + F.col("sum")).alias("good"),
        (path_strength + F.col("n")).alias("total"),
    )


def _estimate_hyperparameters(path_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths by the method of moments.

    The covariance of two documents on the same host but different paths is the between-host variance.
    On the same path, it also includes the between-path variance. Each group's pair sums are divided by
    its size, so that a hot site's weight grows linearly with its document count, not quadratically.
    """
    mean = path_stats.agg(F.try_divide(F.sum("sum"), F.sum("n"))).first()[0] or 0.0
    residual = F.col("sum") - mean * F.col("n")
    squared_deviations = (
        F.col("squares") - 2 * mean * F.col("sum") + mean**2 * F.col("n")
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum((residual**2 - squared_deviations) / F.col("n")).alias("within"),
        F.sum(F.col("n") - 1).alias("within_pairs"),
        ((F.sum(residual) ** 2 - F.sum(residual**2)) / F.sum("n")).alias("across"),
        (F.sum("n") - F.sum(F.col("n") ** 2) / F.sum("n")).alias("across_pairs"),
    )
    covariances = (
        F.try_divide(F.sum(name), F.sum(f"{name}_pairs"))
        for name in ("within", "across")
    )
    same_path_cov, same_host_cov = (
        max(value or 0.0, 0.0) for value in host_stats.agg(*covariances).first()
    )

    def to_prior_strength(variance: float) -> float:
        return float(
            np.clip(
                mean * (1 - mean) / variance - 1 if variance > 0 else math.inf,
                *_PRIOR_STRENGTH_RANGE,
            )
        )

    return (
        mean,
        to_prior_strength(same_host_cov),
        to_prior_strength(same_path_cov - same_host_cov),
    )


def _fit_classifier(
    docs: DataFrame, labels: DataFrame, char_classes: np.ndarray, max_rows: int
) -> TextClassifier | None:
    sample = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("boolean").cast("int")).alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(uniform_draw("doc_id", "labelled"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sample)), "doc_id"
    )
    features_df = map_texts(
        texts,
        lambda batch: [pa.array(list(text_features(batch, char_classes)))],
        "features array<double>",
    )
    examples = (
        features_df.filter("features[0] > 0")
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
    )
    examples = examples.toArrow().sort_by("doc_id")
    quality = examples["quality"].to_numpy()
    if not 0 < quality.sum() < len(quality):
        return None
    return TextClassifier.fit(as_matrix(examples["features"]), quality)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
