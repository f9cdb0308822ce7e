"""Avoid name collisions between caller and operator columns, and identify rows across shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacansift.operators.joins import size_in_bytes
from vacansift.operators.relational import with_columns
from vacansift.session import broadcast_bytes

# Sentinel for null IDs, so that they sort last in comparisons.
MAX_DOC_ID = (1 << 63) - 1
ROW_KEY = ("_id", "_variant")


class AliasedFrame:
    """Wraps a DataFrame, giving all columns except `required_cols` internal aliases until `restore` is called."""

    def __init__(
        self, docs: DataFrame, required_cols: Sequence[str] = ("doc_id", "text")
    ):
        if missing := [name for name in required_cols if name not in docs.columns]:
            raise ValueError(f"the documents lack the columns {missing}")
        self._names = {
            (
                name
                if name in required_cols and docs.columns.index(name) == i
                else f"_carried_{i}"
            ): name
            for i, name in enumerate(docs.columns)
        }
        self.frame = docs.toDF(*self._names)

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original column names and append `added_cols`, which replace any columns of the same name."""
        original_cols = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_cols
        ]
        return df.select(*original_cols, *added_cols)


def with_row_key(
    docs: DataFrame, content_cols: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Add the non-null `ROW_KEY` columns, which distinguish rows that share an ID but differ in `content_cols`."""
    return with_columns(
        docs,
        _id=f"coalesce(bigint(doc_id), {MAX_DOC_ID})",
        _variant=f"xxhash64({', '.join(content_cols)})",
    )


def join_on_row_key(
    keyed_docs: DataFrame, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the documents to a materialized `lookup` table with one row per `ROW_KEY`.

    A table within the broadcast threshold is broadcast to avoid shuffling the texts. Otherwise, only
    duplicate rows can skew the join, and Spark splits such skewed partitions automatically.
    """
    can_broadcast = size_in_bytes(lookup) <= broadcast_bytes(lookup.sparkSession)
    return keyed_docs.join(
        F.broadcast(lookup) if can_broadcast else lookup, list(ROW_KEY), how
    )
