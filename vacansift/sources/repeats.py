"""Deduplicate records across batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vacansift.functions.dates import utc_day
from vacansift.operators.joins import split_by_key_bitmap
from vacansift.operators.relational import aggregate
from vacansift.schemas import CARD_KEY
from vacansift.session import num_partitions_for
from vacansift.sources.versioned import Table


def drop_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `batch_df`, which has few rows per key, against the much larger `existing_df`.

    All of `existing_df` is scanned, but only rows that may match the batch's keys are shuffled.
    """
    candidates_df, _ = split_by_key_bitmap(existing_df.select(*keys), batch_df, keys)
    return batch_df.join(candidates_df.distinct(), list(keys), "left_anti")


def filter_unseen_records(
    batch_df: DataFrame,
    seen_table: Table,
    label: str | None = None,
    keys: Sequence[str] = CARD_KEY,
) -> tuple[DataFrame, dict]:
    """Return the distinct records that earlier batches did not add to `seen_table`, along with commit metadata.

    Pass the metadata as the commit notes when appending to `seen_table`. It lists the batch's capture days
    and the latest day so far. Duplicates share a capture time, so a later batch reads only the commits
    that overlap its capture days and stops searching at the first commit that predates them all.

    Full rows are shuffled only for keys that may be duplicated. The batch is scanned multiple times.
    """
    stats = aggregate(
        batch_df,
        [],
        days=f"collect_set(unix_date({utc_day('captured_at')}))",
        records="count(*)",
    ).first()
    days = set(stats.days)
    existing_df = seen_table.read(
        before=label,
        only=lambda commit: not days.isdisjoint(commit.notes["days"]),
        back_to=lambda commit: all(commit.notes["latest_day"] < day for day in days),
    )
    latest_day = (
        last_commit.notes["latest_day"]
        if (last_commit := seen_table.last_commit())
        else 0
    )

    existing_keys_df, _ = split_by_key_bitmap(existing_df.select(*keys), batch_df, keys)
    keys_df = (
        batch_df.select(*keys)
        .union(existing_keys_df)
        .repartition(num_partitions_for(batch_df.sparkSession, stats.records), *keys)
    )
    candidates_df, unique_df = split_by_key_bitmap(
        batch_df,
        aggregate(keys_df, keys, _copies="count(*)").filter("_copies > 1"),
        keys,
    )
    unseen_df = (
        drop_existing_keys(candidates_df, existing_df, keys)
        .distinct()
        .unionByName(unique_df)
    )
    return unseen_df, {"days": sorted(days), "latest_day": max([latest_day, *days])}
