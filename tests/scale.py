"""Helpers for exercising large-table code paths with small test data."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from threatlens.operators import lookup, salting
from threatlens.session import session_settings


@contextmanager
def planned_as_large(*sessions: SparkSession) -> Iterator[None]:
    """Force salting of small groups, and disable shuffle partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with patch.object(salting, "ROWS_PER_SALT", 4), ExitStack() as stack:
        stack.enter_context(patch.object(lookup, "MAX_BROADCAST_BYTES", 0))
        for session in sessions:
            stack.enter_context(session_settings(session, settings))
        yield
