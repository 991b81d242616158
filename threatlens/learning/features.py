"""Permutation importance and drift metrics for the three model features."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.defaults import FEATURES, SEED
from threatlens.detection.forest import Forest, bin_values
from threatlens.detection.scoring import with_features
from threatlens.functions.sampling import uniform_draw
from threatlens.functions.times import floor_time
from threatlens.learning.evaluation import accuracy, score_under_each
from threatlens.operators.quantiles import exact_quantiles

_DECILES = {f"p{percent}": percent for percent in range(10, 100, 10)}


def feature_drift(
    events: DataFrame, samples: DataFrame, period_seconds: int = 600
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and period against the training samples.

    Bin edges are the training deciles. Add-one smoothing keeps every bin proportion above zero.
    """
    values = samples.unpivot([], list(FEATURES), "feature", "value")
    deciles = {
        row.feature: row[1:]
        for row in exact_quantiles(values, ["feature"], "value", _DECILES).collect()
    }
    edges = {feature: sorted(set(deciles.get(feature, ()))) for feature in FEATURES}

    baseline = _compute_bin_proportions(samples, edges).select(
        "feature", F.col("shares").alias("trained_shares")
    )
    period = floor_time("received_at", period_seconds).alias("period_start")
    psi = "aggregate(zip_with(shares, trained_shares, (p, q) -> (p - q) * ln(p / q)), 0D, (sum, term) -> sum + term)"
    return (
        _compute_bin_proportions(with_features(events), edges, period)
        .join(F.broadcast(baseline), "feature")
        .select(
            "feature", "period_start", "n_values", "n_null", F.expr(psi).alias("psi")
        )
    )


def _compute_bin_proportions(
    df: DataFrame, edges: Mapping[str, Sequence[int]], *group_cols: Column
) -> DataFrame:
    """Return one histogram row per group and feature."""
    histograms = F.array(
        *(
            _histogram(feature, feature_edges)
            for feature, feature_edges in edges.items()
        )
    )
    aggregated = df.groupBy(*group_cols).agg(histograms.alias("histograms"))
    return aggregated.select("*", F.inline("histograms")).drop("histograms")


def _histogram(feature: str, edges: Sequence[int]) -> Column:
    """Build an aggregate of smoothed bin proportions (including empty bins) and non-null and null counts."""
    n_values = f"count({feature})"
    n_bins = len(edges) + 1
    cumulative_counts = [
        "0",
        *(f"count_if({feature} <= {edge})" for edge in edges),
        n_values,
    ]
    proportions = (
        F.expr(f"({upper} - {lower} + 1) / ({n_values} + {n_bins})")
        for lower, upper in pairwise(cumulative_counts)
    )
    return F.struct(
        F.lit(feature).alias("feature"),
        F.count(feature).alias("n_values"),
        F.count_if(F.isnull(feature)).alias("n_null"),
        F.array(*proportions).alias("shares"),
    )


def permutation_importance(
    samples: DataFrame, forests: Sequence[Forest], seed: int = SEED
) -> DataFrame:
    """Compute each forest's drop in accuracy when a feature is replaced with a random sample's value."""
    variants = [F.struct(F.lit("none").alias("shuffled"), *FEATURES)]
    for feature in FEATURES:
        thresholds = np.unique(
            np.concatenate([forest.thresholds[feature] for forest in forests])
        )
        samples = _with_resampled_feature(samples, feature, thresholds, seed)
        feature_cols = (
            F.col(f"drawn_{name}" if name == feature else name).alias(name)
            for name in FEATURES
        )
        variants.append(F.struct(F.lit(feature).alias("shuffled"), *feature_cols))
    return (
        score_under_each(samples.select("label", F.inline(F.array(*variants))), forests)
        .groupBy("model_name")
        .pivot("shuffled", ["none", *FEATURES])
        .agg(accuracy())
        .withColumnRenamed("none", "base_accuracy")
        .unpivot(
            ["model_name", "base_accuracy"],
            list(FEATURES),
            "feature",
            "shuffled_accuracy",
        )
        .select("model_name", "feature", "base_accuracy", "shuffled_accuracy")
        .withColumn("importance", F.col("base_accuracy") - F.col("shuffled_accuracy"))
    )


def _with_resampled_feature(
    samples: DataFrame, feature: str, thresholds: np.ndarray, seed: int
) -> DataFrame:
    """Add ``drawn_<feature>``, which the forests score the same as a randomly sampled value.

    Predictions depend only on which bin between split thresholds a value falls into. Sampling bins
    by frequency therefore avoids a shuffle. Only one row per bin is collected to the driver, so the
    result is bounded by the number of thresholds.
    """
    binned = bin_values(samples, [feature], [thresholds], ["interval"])
    bin_stats = sorted(
        binned.groupBy("interval").agg(F.min(feature), F.count("*")).collect()
    )
    if not bin_stats:
        return samples.withColumn(f"drawn_{feature}", F.col(feature))

    _, min_values, counts = zip(*bin_stats)
    with_draw = samples.withColumn(
        "draw", uniform_draw("sample_id", f"shuffle {feature}", seed)
    )
    return (
        bin_values(with_draw, ["draw"], [np.cumsum(counts) / sum(counts)], ["pick"])
        .withColumn(
            f"drawn_{feature}",
            F.expr(f"array({', '.join(map(str, min_values))})[int(pick)]"),
        )
        .drop("draw", "pick")
    )
