"""Test helpers for building small synthetic corpora and computing reference results."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_SHORT_WORDS = "the of and to in a is it".split()


def create_df(spark: SparkSession, records: Sequence[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in records], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def create_text_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), TEXT_SCHEMA)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_duckdb_query(data_dir: str, table_name: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        )
        return connection.sql(query).to_arrow_table()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""

    def generate_word() -> str:
        return (
            rng.choice(_SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
