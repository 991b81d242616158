"""Array column expressions that have no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over an integer array, with an initial value of 0.

    Appending to an array copies it, so values are processed in chunks to limit the cost on long arrays.
    """

    def scan_chunk(chunk: Column, initial: Column) -> Column:
        return F.aggregate(
            chunk,
            F.array(initial),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
            lambda acc: F.slice(acc, 2, _CHUNK_SIZE),
        )

    def scan_array(array: Column) -> Column:
        def append_chunk(chunks: Column, offset: Column) -> Column:
            carry = F.element_at(F.element_at(chunks, -1), -1)
            return F.array_append(
                chunks, scan_chunk(F.slice(array, offset + 1, _CHUNK_SIZE), carry)
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.size(array), F.lit(_CHUNK_SIZE)),
            F.expr("array(array(0L))"),
            append_chunk,
            lambda chunks: F.flatten(F.slice(chunks, 2, F.size(chunks))),
        )

    return let(values, scan_array)
