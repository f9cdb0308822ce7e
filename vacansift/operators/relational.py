"""Helpers for applying SQL expressions to DataFrames and selecting rows per key."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacansift.functions.syntax import struct_of


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the DDL `schema` that the optimizer knows is empty, so it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def with_columns(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return frame.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def with_columns_no_pushdown(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Like `with_columns`, but block predicate pushdown for expensive columns that are filtered on later.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    re-evaluate all the cleaning behind a validation result. It leaves the filter above a generator, so the
    columns come from a single-row generator. Filters on other columns are still pushed down to the scan.
    """
    temp_names = [f"_{name}" for name in columns]
    struct_fields = ", ".join(
        f"'_{name}', {expression}" for name, expression in columns.items()
    )
    passthrough_cols = [f"`{name}`" for name in frame.columns if name not in columns]
    aliased_cols = [
        f"{temp_name} AS {name}"
        for temp_name, name in zip(temp_names, columns, strict=True)
    ]
    return frame.selectExpr(
        "*", f"inline(array(named_struct({struct_fields})))"
    ).selectExpr(*passthrough_cols, *aliased_cols)


def aggregate(frame: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by `keys` and compute columns, given as SQL aggregate expressions."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{expression} AS `{name}`") for name, expression in columns.items())
    )


def latest_by_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **extra_aggs: str
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, along with any `extra_aggs`.

    This uses an aggregate rather than a window to handle skew: with map-side partial aggregation,
    a hot key reaches its reducer as one row per task.
    """
    value_struct = struct_of(f"`{name}`" for name in frame.columns if name not in keys)
    latest = aggregate(
        frame,
        keys,
        _latest=f"max_by({value_struct}, {struct_of(order_by)})",
        **extra_aggs,
    )
    return latest.selectExpr(*keys, "_latest.*", *extra_aggs)


def top_per_group(
    frame: DataFrame, keys: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group by the SQL `order_by` clause, numbered in `rank`.

    For limits up to 1,000, Spark trims each task's rows to `limit` per group before the shuffle.
    """
    ranked = with_columns(
        frame,
        rank=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})",
    )
    return ranked.filter(f"rank <= {limit:d}")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Blocks lost with an executor are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
