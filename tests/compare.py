"""Fetch results and compare them with DuckDB's, regardless of row order."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from threatlens.plans import sql
from threatlens.sources.tables import TABLE_FIELDS, table_path


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows, or some of their columns, as sorted tuples. Nulls come last and times carry their zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = zip(
        *(table[column].to_pylist() for column in columns or table.column_names)
    )
    return sorted(values, key=lambda row: [(value is None, value) for value in row])


def to_pandas(result: DataFrame) -> pd.DataFrame:
    return result.toArrow().to_pandas()


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """The share of positive-negative pairs in which the positive scores higher, ties counting half."""
    ranks = pd.Series(np.asarray(scores)).rank()
    is_positive = np.asarray(labels) == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def get_query_plan(result: DataFrame) -> str:
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement, which may use the library's shared parts, on the tables of a folder."""
    with duckdb.connect() as connection:
        for name in TABLE_FIELDS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql.expand_fragments(statement)).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """The same columns, types and multiset of rows. Floating-point values may differ by rounding."""
    got = _normalize_table(actual.toArrow())
    wanted = _normalize_table(expected)
    assert got.schema == wanted.schema, f"{got.schema} instead of {wanted.schema}"
    assert (
        got.num_rows == wanted.num_rows
    ), f"{got.num_rows} rows instead of {wanted.num_rows}"
    for got_row, wanted_row in zip(got.to_pylist(), wanted.to_pylist()):
        assert all(
            map(_is_close, got_row.values(), wanted_row.values())
        ), f"{got_row} instead of {wanted_row}"


def _normalize_table(table: pa.Table) -> pa.Table:
    kinds = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    exact_first = sorted(kinds, key=lambda name: pa.types.is_floating(kinds[name]))
    return table.cast(pa.schema(kinds)).sort_by(
        [(name, "ascending") for name in exact_first]
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
