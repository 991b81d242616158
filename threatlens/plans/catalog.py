"""Registry of built-in jobs, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threatlens.plans import blocklist, detection, ingest, learning, streams, traffic

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (ingest, detection, blocklist, traffic, learning, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
