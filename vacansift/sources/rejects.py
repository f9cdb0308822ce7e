"""Storage for rejected cards, pages and items, with their raw values and rejection reasons."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import aggregate
from vacansift.sources.versioned import Table


def _current_rejects(rows: DataFrame) -> DataFrame:
    # A row with a null stage is a tombstone: its commit supersedes the crawl's earlier rejects.
    tombstones_df = aggregate(
        rows.filter("stage IS NULL"), ["crawl_id"], _since="max(commit_no)"
    )
    current_df = lookup_join(rows, tombstones_df, ["crawl_id"], "left").filter(
        "commit_no >= coalesce(_since, 0)"
    )
    return current_df.select(*rows.columns).drop("commit_no").distinct()


def _partition_by_crawl(rows: DataFrame) -> DataFrame:
    # Include the record IDs so that a crawl with many rejects can span multiple files.
    sort_columns = [
        name
        for name in ("crawl_id", "page_id", "item_id", "card_pos")
        if name in rows.columns
    ]
    return rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


class RejectsTable:
    """The table of rejected records at `path`. Redelivered rejects are deduplicated.

    Each write is range-partitioned by crawl, so reading a single crawl skips most files.
    A directory per crawl would create millions of small files.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "crawl_id bigint, stage string, errors string"
        self.table = Table(
            spark,
            path,
            schema,
            fold=_current_rejects,
            keys=["crawl_id"],
            arrange=_partition_by_crawl,
        )

    def read(self) -> DataFrame:
        """Return all current rejects."""
        return self.table.read().filter("stage IS NOT NULL")

    def add(self, rejects_df: DataFrame, label: str | None = None) -> None:
        """Deduplicate `rejects_df` and append it to the table."""
        self.table.append(rejects_df.distinct(), label)

    def replace_crawls(self, rejects_df: DataFrame, crawls_df: DataFrame) -> None:
        """Replace the rejects for each `crawl_id` in `crawls_df` with `rejects_df`, leaving other crawls unchanged."""
        self.add(
            rejects_df.unionByName(
                crawls_df.select("crawl_id"), allowMissingColumns=True
            )
        )

    def replace(self, rejects_df: DataFrame) -> None:
        """Overwrite the table with the distinct rows of `rejects_df`."""
        self.table.replace(rejects_df.distinct())
