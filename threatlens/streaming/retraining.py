"""Streaming detector that periodically retrains on past labelled traffic."""

import logging
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threatlens.defaults import FEATURES, MAX_TRAINING_ROWS
from threatlens.detection.forest import Forest
from threatlens.detection.scoring import SCORED_FIELDS, with_features
from threatlens.functions.requests import attack_label
from threatlens.functions.times import floor_time
from threatlens.ingest.decode import parse_log_json
from threatlens.learning.samples import HAS_FEATURES
from threatlens.learning.training_sets import training_draw, training_set
from threatlens.learning.trees import fit_forest
from threatlens.operators.lookup import Lookup
from threatlens.schemas import MESSAGE_ORDER, MESSAGE_POSITION
from threatlens.sources.commits import CommitFolder
from threatlens.sources.folding import CompactedLog
from threatlens.sources.models import load_forest, save_model
from threatlens.sources.workspace import cached
from threatlens.streaming.runner import (
    Batch,
    Run,
    start_foreach_batch_query,
    apply_watermark,
)

log = logging.getLogger(__name__)

RETRAIN_SECONDS = 1_800

SCORE_FIELDS = {
    "partition_no": "bigint",
    "offset_no": "bigint",
    "period_start": "timestamp",
    "label": "int",
    "n_trained_on": "bigint",
    "ml_score": "double",
}

# A history row is either one message or, if its position and features are null, a count of unsampled messages.
_SAMPLE_FIELDS = {
    **dict.fromkeys(MESSAGE_POSITION, "bigint"),
    **dict.fromkeys(FEATURES, "int"),
}
_HISTORY_FIELDS = {
    "period": "bigint",
    "label": "int",
    **_SAMPLE_FIELDS,
    "n_messages": "bigint",
}


class RollingRetrainer:
    """Scores each period's messages with a forest trained on the labelled messages of all earlier periods.

    Training data larger than ``max_rows`` is downsampled to roughly that size, and the history retains
    only messages that can still be sampled. Each period's model is saved under ``<location>/models`` as
    ``period-<epoch seconds>`` and reloaded after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        period_seconds: int = RETRAIN_SECONDS,
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> None:
        self.models = CommitFolder(spark, f"{location}/models")
        self._history = CommitFolder(spark, f"{location}/history")
        self._scores = CompactedLog(spark, f"{location}/scores", SCORE_FIELDS)
        self._period_seconds = period_seconds
        self._max_rows = max_rows
        self._model_for = lru_cache(maxsize=2)(self._fit_or_load)

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start the scoring and retraining query, skipping messages with missing features."""
        period = F.unix_seconds(floor_time("received_at", self._period_seconds))
        samples = (
            with_features(
                parse_log_json(
                    apply_watermark(messages), (*SCORED_FIELDS, "attack_type")
                )
            )
            .filter(HAS_FEATURES)
            .select(
                *MESSAGE_ORDER,
                *FEATURES,
                attack_label().alias("label"),
                period.alias("period"),
            )
            .dropDuplicates(list(MESSAGE_ORDER))
        )
        return start_foreach_batch_query(samples, self._process, run)

    def scores(self) -> DataFrame:
        """Return all messages processed so far. The score is null unless earlier periods contain both classes."""
        return self._scores.read()

    def _process(self, batch: Batch) -> None:
        with cached(batch.rows) as samples:
            period, last_period = samples.agg(F.min("period"), F.max("period")).first()
            if period is None:
                return
            self._remember(samples, period, batch.label)
            while True:
                scored = self._score(samples.filter(F.col("period") == period), period)
                self._scores.folder.append(scored, f"{batch.label}-{period}")
                if period == last_period:
                    break
                period = (
                    samples.filter(F.col("period") > period)
                    .agg(F.min("period"))
                    .first()[0]
                )
        self._scores.fold_recent()

    def _remember(
        self, samples: DataFrame, first_period: int, commit_label: str
    ) -> None:
        """Add labelled samples to the history and merge the periods that can no longer receive messages."""
        new_rows = (
            samples.filter(F.isnotnull("label"))
            .withColumn("n_messages", F.lit(1))
            .select(*_HISTORY_FIELDS)
        )
        clamped_period = F.greatest(
            "period", F.lit(first_period - 2 * self._period_seconds)
        )
        combined = (
            self._history.read_latest(_HISTORY_FIELDS)
            .unionByName(new_rows)
            .withColumn("period", clamped_period)
        )

        # Training samples from whole periods, so max_rows / n_in_period is an upper bound on the sampling fraction.
        period_counts = Lookup(
            combined.groupBy("period").agg(F.sum("n_messages").alias("n_in_period"))
        )
        is_candidate = training_draw(
            F.struct(*MESSAGE_POSITION)
        ) < self._max_rows / F.col("n_in_period")
        history = (
            period_counts.join(combined, ["period"], spread_by="offset_no")
            .groupBy(
                "period",
                "label",
                *(
                    F.when(is_candidate, F.col(name)).alias(name)
                    for name in _SAMPLE_FIELDS
                ),
            )
            .agg(F.sum("n_messages").alias("n_messages"))
        )
        prev_commit = self._history.latest()
        if self._history.replace(history, label=commit_label) and prev_commit:
            self._history.release(prev_commit)

    def _score(self, samples: DataFrame, period: int) -> DataFrame:
        forest, n_trained_on = self._model_for(period)
        scored = (
            forest.score(samples)
            if forest
            else samples.withColumn("ml_score", F.expr("double(NULL)"))
        )
        return scored.select(
            *MESSAGE_POSITION,
            F.timestamp_seconds("period").alias("period_start"),
            "label",
            F.lit(n_trained_on).cast("bigint").alias("n_trained_on"),
            "ml_score",
        )

    def _fit_or_load(self, period: int) -> tuple[Forest | None, int]:
        """Return the period's forest (None unless earlier periods have both classes) and the prior sample count."""
        history = self._history.read_latest(_HISTORY_FIELDS).filter(
            F.col("period") < period
        )
        label_counts = dict(history.groupBy("label").sum("n_messages").collect())
        n_samples = sum(label_counts.values())
        version = f"period-{period}"
        spark = self.models.spark
        if len(label_counts) < 2:
            return None, n_samples
        if not self.models.find(version):
            sampling_key = F.struct(*MESSAGE_POSITION)
            sampled = history.dropna().filter(
                training_draw(sampling_key) < self._max_rows / n_samples
            )
            model = fit_forest(
                training_set(sampled, sampling_key, max_rows=self._max_rows)
            )
            save_model(spark, model, self.models.location, version)
            log.info("Fitted %s to %d messages", version, n_samples)
        return load_forest(spark, self.models.location, version), n_samples
