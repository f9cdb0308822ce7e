"""Archive raw page snapshots as Parquet, deduplicated and partitioned by capture day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacansift.functions.dates import utc_day
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    empty_frame,
    top_per_group,
    union_all,
)
from vacansift.schemas import TABLE_SCHEMAS
from vacansift.sources.files import Folder
from vacansift.sources.pages import read_page_lines
from vacansift.sources.scratch import materialize_as_parquet
from vacansift.sources.versioned import Table

_ARCHIVE_SCHEMA = f"{TABLE_SCHEMAS['result_pages']}, capture_day date"
_HTML_BYTES_PER_FILE = 512 << 20


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived pages, or return an empty DataFrame if the archive does not exist."""
    if not Folder(spark, archive).exists():
        return empty_frame(spark, _ARCHIVE_SCHEMA)
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(archive)


def archive_pages(
    spark: SparkSession, *, delivery: str, archive: str, unreadable: str
) -> dict[str, int]:
    """Append pages from a JSON Lines folder to the archive and quarantine unreadable lines.

    Already archived pages are skipped, so a rerun completes an interrupted run. Duplicates of a
    page share a capture day, so only the page IDs in the delivered days' partitions are read.
    The HTML is shuffled once, to the task that writes its file, and deduplicated in that task.
    Returns the counts of readable and unreadable lines.
    """
    capture_day_expr = f"IF(unreadable IS NULL, {utc_day('captured_at')}, NULL)"
    lines_df = with_columns(
        read_page_lines(spark, delivery), capture_day=capture_day_expr
    )
    file_count_expr = (
        f"1 + coalesce(sum(octet_length(html)), 0) DIV {_HTML_BYTES_PER_FILE}"
    )
    daily_stats_df = materialize_as_parquet(
        aggregate(lines_df, ["capture_day"], lines="count(*)", _files=file_count_expr)
    )
    line_counts_by_day = dict(daily_stats_df.drop("_files").collect())
    unreadable_count = line_counts_by_day.pop(None, 0)

    quarantine_table = Table(spark, unreadable, "line string")
    unreadable_df = lines_df.filter(
        "unreadable IS NOT NULL" if unreadable_count else "false"
    ).selectExpr("unreadable AS line")
    quarantine_table.append(unreadable_df.subtract(quarantine_table.read()))

    # Archived pages enter the union with a null site_id, so they rank first and incoming duplicates are dropped.
    archived_df = read_archive(spark, archive).filter(
        F.col("capture_day").isin(list(line_counts_by_day))
    )
    pages_df = lines_df.filter("unreadable IS NULL").drop("unreadable")
    combined_df = lookup_join(
        union_all(pages_df, archived_df.select("page_id", "capture_day")),
        daily_stats_df,
        ["capture_day"],
    )
    partitioned_df = with_columns(
        combined_df, _file="pmod(xxhash64(page_id), _files)"
    ).repartition("capture_day", "_file")
    deduplicated_df = top_per_group(
        partitioned_df, ["capture_day", "_file", "page_id"], "site_id NULLS FIRST", 1
    )
    new_pages_df = deduplicated_df.filter("site_id IS NOT NULL").select(
        *pages_df.columns
    )
    new_pages_df.write.partitionBy("capture_day").parquet(
        archive, mode="append", compression="zstd"
    )
    return {
        "readable": sum(line_counts_by_day.values()),
        "unreadable": unreadable_count,
    }
