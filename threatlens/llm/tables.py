"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from threatlens.sources.tables import read_parquet, table_path

DOCUMENT_FIELDS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents, with their language and source."""
    return read_parquet(spark, table_path(data_dir, "documents"), DOCUMENT_FIELDS)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: ``vec_id`` and ``embedding`` (a numeric array)."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))
