"""Named queries: functions that take a SparkSession and a data directory with one Parquet file per table."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from vacansift.plans import learning, loads, monitoring, postings, stages

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: member
        for module in (loads, stages, monitoring, postings, learning)
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
