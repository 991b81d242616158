"""Apply an Arrow array function to a column in batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatlens.operators.tasks import ships_with_task

# Target input size per call, in text bytes or array elements. Working memory is a small multiple of this.
SLICE_SIZE = 2 * 2**20


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_values(
    df: DataFrame,
    values: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to a string, binary or array column and add the columns declared in ``output_ddl``.

    Output columns replace existing columns of the same name. Columns in ``drop`` are not returned from Python.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(*output_schema.names, *drop).schema
    result_schema = StructType([*passthrough_schema, *output_schema])
    names = result_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch):
                *passthrough_cols, input_col = batch_slice.columns
                yield pa.record_batch([*passthrough_cols, *func(input_col)], names)
                pa.default_memory_pool().release_unused()

    inputs = [
        *(
            F.col("`" + name.replace("`", "``") + "`")
            for name in passthrough_schema.names
        ),
        values,
    ]
    return df.select(
        *(column.alias(f"c{i}") for i, column in enumerate(inputs))
    ).mapInArrow(process_batches, result_schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence[pa.Array]], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to the ``text`` column and replace it with the output columns."""
    return map_values(df, sanitize_text(), func, output_ddl, drop=["text"])


@ships_with_task
def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about ``SLICE_SIZE``, measured on the last column."""
    values = batch.columns[-1]
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    sizes = sizes.fill_null(0).to_numpy()
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // SLICE_SIZE, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, counts)
