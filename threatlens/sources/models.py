"""Versioned model storage. The model saved most recently to a location is its current version."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.defaults import FEATURES, LIVE_MODEL
from threatlens.detection.forest import MAX_FOREST_NODES, Forest, ModelNotFoundError
from threatlens.schemas import NODE_FIELDS
from threatlens.sources.commits import CommitFolder
from threatlens.sources.files import StoragePath
from threatlens.sources.tables import read_parquet

# The subset of MLlib's tree node schema needed to load a forest.
_MLLIB_NODES = """
    treeID int,
    nodeData struct<
        id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>
"""


def save_model(
    spark: SparkSession, model: PipelineModel, location: str, version: str | None = None
) -> None:
    """Save a fitted pipeline in MLlib format. It becomes the current version only once the write completes."""
    CommitFolder(spark, location).commit(model.save, version)


def load_model(
    spark: SparkSession, location: str, version: str | None = None
) -> PipelineModel:
    """Load the given pipeline version, defaulting to the latest."""
    return PipelineModel.load(
        _resolve_version(CommitFolder(spark, location), version)[1]
    )


def load_forest(spark: SparkSession, location: str, name: str | None = None) -> Forest:
    """Load a forest for the detector. Raises ``ModelNotFoundError`` if none is found.

    ``location`` is either a ``save_model`` directory, where ``name`` selects a version (default: the
    latest), or a Parquet table of tree nodes, where ``name`` selects a model (default: ``live``).
    """
    folder = CommitFolder(spark, location)
    if folder.is_in_use():
        version, path = _resolve_version(folder, name)
        return Forest.from_nodes(
            _read_mllib_nodes(spark, path).withColumn("model_name", F.lit(version)),
            version,
        )
    if not StoragePath(spark, location).exists():
        raise ModelNotFoundError(f"No model is saved at {location}")
    return Forest.from_nodes(
        read_parquet(spark, location, NODE_FIELDS), name or LIVE_MODEL
    )


def _resolve_version(folder: CommitFolder, version: str | None) -> tuple[str, str]:
    commit = folder.find(version) if version else folder.latest()
    if commit is None:
        raise ModelNotFoundError(
            f"No {version or 'model'} is saved at {folder.location}"
        )
    return commit.label, folder.path(commit)


def _read_mllib_nodes(spark: SparkSession, pipeline_path: str) -> DataFrame:
    stages = StoragePath(spark, f"{pipeline_path}/stages").list_names()
    forest_stage = next(
        (name for name in stages if "RandomForestClassifier" in name), None
    )
    if forest_stage is None:
        raise ModelNotFoundError(f"The model at {pipeline_path} is not a random forest")
    node_id_offset = F.col("treeID").cast("bigint") * MAX_FOREST_NODES
    feature = F.get(F.array(*map(F.lit, FEATURES)), "split.featureIndex")
    nodes_df = spark.read.schema(_MLLIB_NODES).parquet(
        f"{pipeline_path}/stages/{forest_stage}/data"
    )
    return nodes_df.select("treeID", "nodeData.*").select(
        (node_id_offset + F.col("id")).alias("node_id"),
        F.col("treeID").alias("tree_id"),
        F.when(F.col("id") == 0, 0).alias("node_depth"),
        F.when(F.col("leftChild") < 0, "leaf").otherwise(feature).alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        (node_id_offset + F.col("leftChild")).alias("left_id"),
        (node_id_offset + F.col("rightChild")).alias("right_id"),
        F.expr(
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0)"
        ).alias("threat_share"),
    )
