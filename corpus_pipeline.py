"""Convert raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its output is
written to Parquet and read back, so losing an executor does not recompute earlier stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.batches import SLICE_SIZE
from threatlens.llm.bpe import ByteBpe, read_ranks
from threatlens.llm.mixing import MixPlan, round_robin_weights
from threatlens.llm.near_duplicates import drop_near_duplicates
from threatlens.llm.pii import PiiModel
from threatlens.llm.queries import (
    BPE_RANKS,
    SOURCE_WEIGHTS,
    fit_quality_model,
    tokenizer_file,
)
from threatlens.llm.tables import DOCUMENT_FIELDS, read_documents
from threatlens.session import build_session
from threatlens.sources.workspace import new_folder

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to the Python workers' slice size, unless it is already configured.

    Both the JVM and the Python worker hold each batch off-heap, and Spark's default is 64 MiB.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, SLICE_SIZE)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality model rejects, including null and blank texts. Duplicate rows get the same prediction."""
    configure_arrow_batch_size(spark)
    docs = docs.select(*DOCUMENT_FIELDS)
    return fit_quality_model(docs, sf_dir).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity of five-word shingles, keeping one row with the lowest ID per group.

    Rows with a null ID or no words are never treated as duplicates and are retained.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_FIELDS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. Retain all rows and recompute ``n_chars`` only where the text changed."""
    docs = docs.select(*DOCUMENT_FIELDS, F.col("text").alias("original"))
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        PiiModel.fit(docs)
        .redact(docs)
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_FIELDS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, then shuffle. Null counts as its own source."""
    docs = docs.select(*DOCUMENT_FIELDS)
    return (
        MixPlan(docs, round_robin_weights(SOURCE_WEIGHTS))
        .apply(docs)
        .select(*DOCUMENT_FIELDS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``n_tokens`` and a round-trip check for each row. Null text is treated as empty."""
    configure_arrow_batch_size(spark)
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    docs = docs.select("doc_id", "lang", "source", "text", digest.alias("digest"))
    encoded_df = ByteBpe(spark, read_ranks(tokenizer_file(BPE_RANKS))).round_trip(docs)
    check_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trips": digest == F.col("digest"),
    }
    return encoded_df.withColumns(check_columns).drop("text", "digest")


# Every stage reads texts without truncation, ignores extra columns, and returns empty output for empty input.
STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each writes to a new ``<output_dir>/<stage name>`` directory."""
    base_dir = output_dir or new_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{base_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
