"""Streaming ingestion into the posting store and the cards table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vacansift.jobs.ingest import store_cards
from vacansift.layouts import JOB_CARD, Layout
from vacansift.operators.cards import validate_pages, count_outcomes
from vacansift.operators.extraction import extract_cards
from vacansift.operators.items import (
    check_items,
    item_updates,
    items_from_lines,
    rejected_items,
)
from vacansift.operators.relational import cached
from vacansift.schemas import TABLE_SCHEMAS
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.repeats import filter_unseen_records
from vacansift.sources.scratch import temporary_table
from vacansift.sources.store import PostingStore
from vacansift.sources.tables import read_input
from vacansift.sources.versioned import DATA_DIR_GLOB, Table
from vacansift.streaming.runner import StreamRun

log = logging.getLogger(__name__)


def pages_to_store(
    spark: SparkSession,
    run: StreamRun,
    *,
    pages: str,
    profiles: str,
    store: str,
    rejects: str,
    layout: Layout = JOB_CARD,
) -> StreamingQuery:
    """Upsert valid cards from incoming pages into the store. A late page never overwrites a newer card.

    Each batch logs its saved and rejected card counts and records them in the store's commit metadata.
    """
    posting_store = PostingStore(spark, store)
    rejects_table = RejectsTable(spark, rejects)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        store_cards(batch_df, posting_store, rejects_table, "pages", label)

    profiles_df = read_input(spark, profiles, "site_profiles")
    return run.start(
        validate_pages(run.read(spark, pages, "result_pages"), profiles_df, layout),
        write_batch,
    )


def items_to_store(
    spark: SparkSession,
    run: StreamRun,
    *,
    queue: str,
    profiles: str,
    store: str,
    quarantine: str,
    json_lines: bool = False,
) -> StreamingQuery:
    """Apply queued records to the store as partial upserts, and quarantine invalid records.

    The queue is a directory of `queued_items` files or, with `json_lines`, the output of `queue_items`.
    Batches report counts as in `pages_to_store`; a record that is not a JSON object counts as broken.
    """
    posting_store = PostingStore(spark, store)
    rejects_table = RejectsTable(spark, quarantine)
    if json_lines:
        items_df, delivery = (
            items_from_lines(run.reader(spark).text(f"{queue}/{DATA_DIR_GLOB}")),
            "pages",
        )
    else:
        items_df, delivery = run.read(spark, queue, "queued_items"), "items"

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as validated_df:
            counts = count_outcomes(validated_df)
            rejects_table.add(rejected_items(validated_df), label)
            posting_store.upsert_partial(
                item_updates(validated_df, delivery), label, counts
            )
        log.info("upserted items into %s: %s", store, counts)

    profiles_df = read_input(spark, profiles, "site_profiles")
    return run.start(check_items(items_df, profiles_df), write_batch)


def cards_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `pages_to_cards`, which uses the `raw_cards` schema."""
    return Table(spark, path, TABLE_SCHEMAS["raw_cards"])


def pages_to_cards(
    spark: SparkSession,
    run: StreamRun,
    *,
    pages: str,
    cards: str,
    layout: Layout = JOB_CARD,
) -> StreamingQuery:
    """Append raw cards from incoming pages to a table, deduplicating redelivered pages."""
    table = cards_table(spark, cards)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_table(batch_df) as staged_df:
            unseen_df, notes = filter_unseen_records(staged_df, table, label)
            table.append(unseen_df, label, notes)

    return run.start(
        extract_cards(run.read(spark, pages, "result_pages").drop("url"), layout),
        write_batch,
    )
