"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from threatlens.blocklist.active import get_active_entries
from threatlens.blocklist.store import scan_store
from threatlens.defaults import LIVE_MODEL
from threatlens.detection.forest import Forest
from threatlens.detection.scoring import score_events
from threatlens.functions.times import get_max_timestamp
from threatlens.sources.models import load_forest
from threatlens.sources.tables import read_table, table_path

# The model under evaluation, and the display time zone for reports.
CANDIDATE_MODEL = "candidate"
VIEWER_ZONE = "Europe/Berlin"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of typed log events."""
    return read_table(spark, data_dir, "http_logs")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages captured from the raw topic."""
    return read_table(spark, data_dir, "log_messages")


def read_alt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log lines in the alternate format."""
    return read_table(spark, data_dir, "alt_log_lines")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled training samples."""
    return read_table(spark, data_dir, "training_samples")


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-defined signature rules."""
    return read_table(spark, data_dir, "signature_rules")


def store_writes(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    """Read the write log of the shared block store."""
    return scan_store(spark, table_path(data_dir, "store_writes"), missing_ok)


def forest(spark: SparkSession, data_dir: str, model_name: str = LIVE_MODEL) -> Forest:
    """Load a saved forest model by name."""
    return load_forest(spark, table_path(data_dir, "forest_nodes"), model_name)


def read_forests(spark: SparkSession, data_dir: str) -> list[Forest]:
    """Load all saved forest models."""
    return Forest.all_from_nodes(read_table(spark, data_dir, "forest_nodes"))


def read_scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive and score it with the live model."""
    return score_events(read_archive(spark, data_dir), forest(spark, data_dir))


def read_active_entries(
    spark: SparkSession, data_dir: str, missing_ok: bool = False
) -> DataFrame:
    """Read the block store's active entries as of its latest write."""
    writes = store_writes(spark, data_dir, missing_ok)
    return get_active_entries(writes, get_max_timestamp(writes, "written_at"))
