"""Classifiers trained on request content (method, path and user agent) as well as response fields."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.defaults import ATTACK_TYPES, MAX_TRAINING_ROWS, NORMAL
from threatlens.ingest.decode import parse_alt_log
from threatlens.learning.estimators import LogisticRegression
from threatlens.learning.samples import hold_out_latest, train_test_split
from threatlens.learning.training_sets import training_set
from threatlens.learning.traits import (
    ADD_TOKENS_SQL,
    ADD_FEATURES_SQL,
    CATEGORICAL_FEATURES,
)
from threatlens.learning.trees import with_probability
from threatlens.operators.keyed import latest_per_key
from threatlens.sources.models import save_model
from threatlens.sources.workspace import materialize

CLASSES = (NORMAL, *ATTACK_TYPES)
HASHED_FEATURES = 2**14
MAX_ITERATIONS = 20
REGULARIZATION = 1e-3


def fit_request_model(
    requests: DataFrame, key_col: str, n_classes: int, max_rows: int
) -> PipelineModel:
    """Fit a logistic regression pipeline that predicts ``label`` from the log fields.

    Categorical features and words are hashed, so no vocabulary is needed and unseen or high-cardinality text is safe.
    """
    feature_transformer = SQLTransformer(statement=ADD_FEATURES_SQL)
    samples = training_set(
        feature_transformer.transform(requests),
        key_col,
        list(CATEGORICAL_FEATURES),
        max_rows,
        n_classes,
    )
    stages = [
        SQLTransformer(statement=ADD_TOKENS_SQL),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(maxIter=MAX_ITERATIONS, regParam=REGULARIZATION),
    ]
    return PipelineModel(
        [feature_transformer, *Pipeline(stages=stages).fit(samples).stages]
    )


def predict_attack_types(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the most probable ``predicted_type`` and its probability as ``confidence``."""
    return model.transform(events).select(
        *events.columns,
        F.array(*map(F.lit, CLASSES))[F.col("prediction").cast("int")].alias(
            "predicted_type"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def train_attack_classifier(
    logs: DataFrame, model_location: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train and save an attack type classifier, then return predictions for the held-out last 30 minutes."""
    labelled = hold_out_latest(logs).filter(F.col("attack_type").isin(*CLASSES))
    label = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("attack_type")) - 1
    train_df = labelled.filter("NOT held_out").withColumn("label", label)
    model = fit_request_model(train_df, "log_id", len(CLASSES), max_rows)
    save_model(logs.sparkSession, model, model_location)
    return predict_attack_types(labelled.filter("held_out"), model)


def train_alt_detector(
    lines: DataFrame, model_location: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train an ``is_attack`` classifier on 80% of the alternate-format events, save it and score all events.

    Events are deduplicated by ``event_id``, keeping the first line. The saved pipeline expects the
    output of ``normalize_alt_log``.
    """
    valid_df = parse_alt_log(lines).filter(
        "event_id IS NOT NULL AND is_attack IN (0, 1)"
    )
    requests = valid_df.drop("timestamp_text", "source_ip", "attack_type").withColumn(
        "earliness", F.expr("~line_id")
    )
    events = materialize(
        latest_per_key(requests, ["event_id"], ["earliness"]).drop("earliness")
    )
    events = train_test_split(events, "event_id").withColumn(
        "latency_ms", F.expr("int(NULL)")
    )
    train_df = events.filter("NOT held_out").withColumn("label", F.col("is_attack"))
    model = fit_request_model(train_df, "event_id", n_classes=2, max_rows=max_rows)
    save_model(lines.sparkSession, model, model_location)
    return with_probability(events, model)
