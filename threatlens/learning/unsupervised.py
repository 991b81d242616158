"""Unsupervised learning: source IP clustering and request anomaly detection."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.defaults import SEED
from threatlens.functions.requests import as_flag, error_flag
from threatlens.learning.traits import CATEGORICAL_FEATURES
from threatlens.operators.quantiles import exact_quantiles
from threatlens.sources.workspace import materialize

SLOW_LATENCY_MS = 100
KMEANS_ITERATIONS = 15

# Number of hash buckets for counting feature values. Bounds the size of the broadcast table.
FEATURE_HASH_BUCKETS = 2**20

# Surprisal is summed in integer thousandths of a bit so that identical requests tie exactly.
_UNITS_PER_BIT = 1_000


def aggregate_source_behaviour(events: DataFrame) -> DataFrame:
    """Compute each source IP's request count and its fractions of error, POST, root-path and slow requests."""
    return (
        events.filter(F.isnotnull("source_ip"))
        .groupBy("source_ip")
        .agg(
            F.count("*").alias("n_requests"),
            F.avg(error_flag()).alias("error_share"),
            F.avg(as_flag(F.col("http_method") == "POST")).alias("post_share"),
            F.avg(as_flag(F.col("url_path") == "/")).alias("root_share"),
            F.avg(as_flag(F.col("latency_ms") > SLOW_LATENCY_MS)).alias("slow_share"),
        )
    )


def cluster_sources(
    events: DataFrame, n_clusters: int = 8, seed: int = SEED
) -> DataFrame:
    """Return each source IP's metrics and k-means ``cluster_id``, using standardised log counts and fractions."""
    sources = materialize(aggregate_source_behaviour(events))
    features = [
        "ln(n_requests)",
        "error_share",
        "post_share",
        "root_share",
        "slow_share",
    ]
    stats = sources.selectExpr(
        *(f"struct(avg({feature}), stddev_pop({feature}))" for feature in features)
    ).first()
    if stats[0][0] is None:
        return sources.withColumn("cluster_id", F.lit(0))

    standardised = {
        f"axis_{i}": (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for i, (feature, (mean, stddev)) in enumerate(zip(features, stats))
    }
    scaled_df = sources.withColumns(standardised)
    stages = [
        VectorAssembler(inputCols=list(standardised), outputCol="features"),
        KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=KMEANS_ITERATIONS,
            tol=0.01,
            predictionCol="cluster_id",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(scaled_df)
        .transform(scaled_df)
        .select(*sources.columns, "cluster_id")
    )


def rank_anomalies(logs: DataFrame, top_percent: int = 5) -> DataFrame:
    """Compute each event's ``anomaly_score`` and flag it if fewer than ``top_percent`` percent of events score higher.

    The score is the total surprisal of the request's categorical features, in bits: the sum of ``-log2``
    of each value's relative frequency (the histogram-based outlier score of Goldstein and Dengel).
    """
    buckets = (
        f"pmod(hash('{name}', {expression}), {FEATURE_HASH_BUCKETS}) AS {name}"
        for name, expression in CATEGORICAL_FEATURES.items()
    )
    requests = materialize(logs.selectExpr("log_id", *buckets))

    counts = materialize(
        requests.select(F.explode(F.array(*CATEGORICAL_FEATURES)).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    n_requests = (counts.agg(F.sum("count")).first()[0] or 0) // len(
        CATEGORICAL_FEATURES
    )
    surprisal = counts.select(
        "bucket", F.floor(_UNITS_PER_BIT * F.log2(n_requests / F.col("count")))
    )
    for name in CATEGORICAL_FEATURES:
        requests = requests.join(
            F.broadcast(surprisal.toDF(name, f"{name}_surprise")), name, "left"
        )
    scored = requests.selectExpr(
        "log_id",
        f"-({' + '.join(f'{name}_surprise' for name in CATEGORICAL_FEATURES)}) AS usualness",
    )

    threshold = exact_quantiles(scored, [], "usualness", {"cut": top_percent}).first()[
        "cut"
    ]
    return scored.select(
        "log_id",
        (-F.col("usualness") / _UNITS_PER_BIT).alias("anomaly_score"),
        (F.col("usualness") <= F.lit(threshold)).alias("is_anomaly"),
    )
