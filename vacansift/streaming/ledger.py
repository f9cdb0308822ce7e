"""Combined stream of pages, cards and queued items, with an audit ledger covering every record."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vacansift.layouts import JOB_CARD, Layout
from vacansift.operators.cards import (
    accepted_cards,
    validate_cards,
    cache_validated_cards,
    rejected_cards,
    reject_missing_profiles,
)
from vacansift.operators.extraction import extract_cards
from vacansift.operators.items import check_items, item_updates, rejected_items
from vacansift.operators.merge import FIELD_SEQ_TYPE, to_full_updates
from vacansift.operators.relational import (
    aggregate,
    cached,
    with_columns,
    latest_by_key,
    union_all,
)
from vacansift.schemas import RAW_FIELDS
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.repeats import filter_unseen_records
from vacansift.sources.scratch import partition_reads_by_row_count, temporary_table
from vacansift.sources.store import PostingStore
from vacansift.sources.tables import read_input
from vacansift.sources.versioned import Table
from vacansift.streaming.runner import StreamRun

log = logging.getLogger(__name__)

_OUTCOME_CONDITIONS = {
    "records": "true",
    "saved": "stage IS NULL",
    "broken": "stage = 'extract' AND errors != 'bad_json'",
    "invalid": "stage = 'validate'",
    "unreadable": "errors IN ('bad_page', 'bad_json')",
    "unprofiled": "stage = 'profile'",
}
_OUTCOME_COUNT_EXPRS = {
    outcome: f"count_if({condition})"
    for outcome, condition in _OUTCOME_CONDITIONS.items()
}
_OUTCOME_TOTAL_EXPRS = {
    outcome: f"coalesce(sum({outcome}), 0)" for outcome in _OUTCOME_CONDITIONS
}
_CRAWL_KEY = ("delivery", "crawl_id")
_RECORD_KEY = ("delivery", "record_id", "position")


def ledger_table(spark: SparkSession, path: str) -> Table:
    """Return the ledger maintained by `deliveries_to_store`, with outcome counts per delivery and crawl."""
    schema = ", ".join(
        [
            "delivery string",
            *(f"{name} bigint" for name in ("crawl_id", *_OUTCOME_CONDITIONS)),
        ]
    )
    return Table(
        spark,
        path,
        schema,
        fold=lambda df: aggregate(df, _CRAWL_KEY, **_OUTCOME_TOTAL_EXPRS),
        keys=_CRAWL_KEY,
    )


def deliveries_to_store(
    spark: SparkSession,
    run: StreamRun,
    *,
    pages: str,
    cards: str,
    items: str,
    profiles: str,
    store: str,
    rejects: str,
    ledger: str,
    counted: str,
    layout: Layout = JOB_CARD,
) -> StreamingQuery:
    """Upsert incoming pages, cards and queued items into one store without silently dropping records.

    Each record is either upserted in full or written to the rejects table with its raw values. The
    `ledger` counts both outcomes, and each batch logs its own counts. The `counted` table tracks
    processed record keys to deduplicate redeliveries.
    """
    posting_store = PostingStore(spark, store)
    rejects_table = RejectsTable(spark, rejects)
    totals_table = ledger_table(spark, ledger)
    dedup_table = Table(
        spark, counted, "delivery string, record_id bigint, position int"
    )
    profiles_df = read_input(spark, profiles, "site_profiles")

    def write_records(df: DataFrame, label: str) -> None:
        with (
            cache_validated_cards(
                validate_cards(df.filter("delivery != 'items'"), profiles_df)
            ) as cards_df,
            cached(
                check_items(
                    df.filter("delivery = 'items'").drop(*RAW_FIELDS), profiles_df
                )
            ) as items_df,
        ):
            missing_profile_df = reject_missing_profiles(df, profiles_df)
            outcome_dfs = (
                result_df.select(*_CRAWL_KEY, "stage", "errors")
                for result_df in (cards_df, items_df, missing_profile_df)
            )
            counts_df = aggregate(
                union_all(*outcome_dfs), _CRAWL_KEY, **_OUTCOME_COUNT_EXPRS
            )
            summary = aggregate(counts_df, [], **_OUTCOME_TOTAL_EXPRS).first().asDict()
            rejects_table.add(
                union_all(
                    rejected_cards(cards_df),
                    rejected_items(items_df),
                    missing_profile_df,
                ),
                label,
            )
            posting_store.upsert_combined(
                _get_latest_updates(cards_df, items_df), label, summary
            )
            totals_table.append(counts_df, label, summary)
        log.info("upserted deliveries into %s: %s", store, summary)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_table(batch_df) as staged_df:
            unseen_df, notes = filter_unseen_records(
                staged_df, dedup_table, label, _RECORD_KEY
            )
            with (
                temporary_table(unseen_df) as new_records_df,
                partition_reads_by_row_count(new_records_df),
            ):
                write_records(new_records_df.drop("record_id", "position"), label)
                dedup_table.append(new_records_df.select(*_RECORD_KEY), label, notes)

    pages_df = run.read(spark, pages, "result_pages").drop(
        "step_no", "landed_at", "url"
    )
    records_df = union_all(
        with_columns(
            extract_cards(pages_df, layout, mark_bad_pages=True), delivery="'pages'"
        ),
        with_columns(
            run.read(spark, cards, "raw_cards").drop("step_no", "landed_at"),
            delivery="'cards'",
        ),
        with_columns(
            run.read(spark, items, "queued_items").drop("landed_at"), delivery="'items'"
        ),
    )
    keyed_df = with_columns(
        records_df,
        record_id="coalesce(page_id, item_id)",
        position="coalesce(card_pos, -1)",
    )
    return run.start(keyed_df, write_batch)


def _get_latest_updates(
    validated_cards_df: DataFrame, validated_items_df: DataFrame
) -> DataFrame:
    accepted_df = accepted_cards(validated_cards_df)
    updates_df = union_all(
        *(
            to_full_updates(accepted_df.filter(f"delivery = '{delivery}'"), delivery)
            for delivery in ("pages", "cards")
        ),
        with_columns(
            item_updates(validated_items_df),
            field_seq=f"CAST(NULL AS {FIELD_SEQ_TYPE})",
        ),
    )
    return latest_by_key(updates_df, ["job_link"], ["seq"])
