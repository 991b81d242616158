"""Queries that run each corpus operator with default settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm import tables
from threatlens.llm.bpe import ByteBpe, read_ranks
from threatlens.llm.exact_search import exact_top_k
from threatlens.llm.graph_search import build_index, search_index
from threatlens.llm.licenses import scan_licenses
from threatlens.llm.mixing import MixPlan, round_robin_weights
from threatlens.llm.near_duplicates import near_duplicate_groups
from threatlens.llm.pii import PiiModel
from threatlens.llm.quality import QualityModel
from threatlens.llm.token_counts import count_tokens, read_word_pieces
from threatlens.llm.vectors import filter_valid_vectors
from threatlens.llm.warc import payload_index, read_warc, write_warc
from threatlens.sources.workspace import new_folder

SOURCE_WEIGHTS = (1, 2, 3)
SHINGLE_WORDS = 2

# Query the 20 nearest neighbours of every 20th vector. Exact search quantises values to steps of 1/64.
QUERY_EVERY = 20
NEIGHBOURS = 20
STEPS_PER_UNIT = 64

# Vocabulary files in the directory given by the TOKENIZER_DIR environment variable.
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their category and the matching sentences."""
    scanned = scan_licenses(tables.read_documents(spark, data_dir))
    list_columns = (
        F.array_join(name, ",").alias(name)
        for name in ("licenses", "license_sentences")
    )
    return scanned.select("doc_id", "license_category", *list_columns)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's exact top-k neighbours by inner product, after quantising the vectors to integers."""
    quantised = F.transform("embedding", lambda x: F.floor(STEPS_PER_UNIT * x))
    vectors = filter_valid_vectors(tables.read_embeddings(spark, data_dir)).withColumn(
        "embedding", quantised
    )
    return exact_top_k(_select_query_vectors(vectors), vectors, NEIGHBOURS)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's approximate nearest neighbours by inner product, using a graph index of all vectors."""
    vectors = tables.read_embeddings(spark, data_dir)
    return search_index(
        build_index(vectors), _select_query_vectors(vectors), NEIGHBOURS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix of the same size as the corpus."""
    report = MixPlan(
        tables.read_documents(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    ).report()
    return report.withColumn(
        "shards", F.array_join(F.col("shards").cast("array<string>"), ",")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, word-piece tokens and unknown words in each document."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, read_word_pieces(tokenizer_file(WORD_PIECES)))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's payload metadata."""
    archive_dir = new_folder(spark, "archives")
    write_warc(tables.read_pages(spark, data_dir), archive_dir)
    index = payload_index(read_warc(spark, archive_dir))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "text")
    round_trip_df = ByteBpe(spark, read_ranks(tokenizer_file(BPE_RANKS))).round_trip(
        docs
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, and all its PII spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = tables.read_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span["is_base"])
    model = PiiModel.fit(docs)
    return model.find(docs).select(
        "doc_id",
        *(count_base_spans(finder.kind) for finder in model.finders if finder.is_base),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    return near_duplicate_groups(tables.read_documents(spark, data_dir), SHINGLE_WORDS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    return fit_quality_model(tables.read_documents(spark, data_dir), data_dir).scores()


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model with the source as host and the language as path, since documents have no URL."""
    return QualityModel(
        docs,
        tables.read_labels(docs.sparkSession, data_dir),
        host=F.col("source"),
        path=F.col("lang"),
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
