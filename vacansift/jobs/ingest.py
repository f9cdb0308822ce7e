"""Jobs that ingest crawler output into postings and rejects."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacansift.layouts import JOB_CARD, Layout
from vacansift.operators.cards import (
    accepted_cards,
    validate_cards,
    validate_pages,
    count_outcomes,
    cache_validated_cards,
    rejected_cards,
    reject_missing_profiles,
)
from vacansift.operators.items import check_items, item_updates, rejected_items
from vacansift.operators.merge import DELIVERIES, to_full_updates
from vacansift.operators.relational import (
    aggregate,
    cached,
    with_columns,
    latest_by_key,
)
from vacansift.operators.site_layouts import extract_site_cards
from vacansift.schemas import CARD_KEY, CARD_ORDER, RAW_FIELDS, VALUE_FIELDS
from vacansift.sources.pages import read_html_folder
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.repeats import filter_unseen_records
from vacansift.sources.store import PostingStore
from vacansift.sources.tables import read_input
from vacansift.sources.versioned import Table

log = logging.getLogger(__name__)

SIGHTING_COLUMNS = ("job_link", *VALUE_FIELDS, *CARD_ORDER)


def _read_and_check_pages(
    spark: SparkSession, pages: str, profiles: str, layout: Layout
) -> DataFrame:
    profiles_df = read_input(spark, profiles, "site_profiles")
    return validate_pages(read_input(spark, pages, "result_pages"), profiles_df, layout)


def _read_and_check_cards(spark: SparkSession, cards: str, profiles: str) -> DataFrame:
    profiles_df = read_input(spark, profiles, "site_profiles")
    return validate_cards(
        read_input(spark, cards, "raw_cards").drop("step_no", "landed_at"), profiles_df
    )


def _get_latest_with_count(
    sightings_df: DataFrame, count_column: str, distinct_columns: Sequence[str]
) -> DataFrame:
    """Return the latest sighting per link, with the distinct count of `distinct_columns` as `count_column`.

    Counting separately shuffles only IDs; a single aggregation would shuffle every full row.
    """
    counts_df = aggregate(
        sightings_df,
        ["job_link"],
        **{count_column: f"count(DISTINCT {', '.join(distinct_columns)})"},
    )
    return latest_by_key(sightings_df, ["job_link"], CARD_ORDER).join(
        counts_df, "job_link"
    )


def store_cards(
    validated_df: DataFrame,
    store: PostingStore,
    rejects: RejectsTable,
    delivery: str,
    label: str | None = None,
) -> dict[str, int]:
    """Upsert accepted cards and record rejected ones. Outcome counts are logged and committed with the upsert."""
    with cache_validated_cards(validated_df) as cards_df:
        counts = count_outcomes(cards_df)
        rejects.add(rejected_cards(cards_df), label)
        store.upsert(accepted_cards(cards_df), delivery, label, counts)
    log.info("upserted %s into %s: %s", delivery, store.table.path, counts)
    return counts


def crawl_to_store(
    spark: SparkSession,
    *,
    pages: str,
    profiles: str,
    store: str,
    rejects: str,
    layout: Layout = JOB_CARD,
) -> dict[str, int]:
    """Upsert valid cards from result pages into the posting store.

    Returns the counts of saved, broken and invalid cards and of unreadable pages. Duplicate pages
    are counted once, as in the rejects table.
    """
    validated_df = _read_and_check_pages(spark, pages, profiles, layout)
    return store_cards(
        validated_df, PostingStore(spark, store), RejectsTable(spark, rejects), "pages"
    )


def format_load_label(cutoff: datetime) -> str:
    """Return the commit label for the load with the given timezone-aware cutoff."""
    return f"load-{cutoff.astimezone(UTC).isoformat()}"


def load_cards(
    spark: SparkSession,
    *,
    cards: str,
    profiles: str,
    store: str,
    rejects: str,
    cutoff: datetime | None = None,
) -> dict[str, int]:
    """Upsert extracted cards into the posting store and return the same counts as `crawl_to_store`.

    If `cutoff` is set, only cards that landed before it are loaded. The load is applied once per
    cutoff, and `export_changes` can later publish the changes made since.
    """
    raw_cards_df = read_input(spark, cards, "raw_cards")
    if cutoff is not None:
        raw_cards_df = raw_cards_df.filter(F.col("landed_at") < cutoff)
    validated_df = validate_cards(
        raw_cards_df.drop("step_no", "landed_at"),
        read_input(spark, profiles, "site_profiles"),
    )
    label = cutoff and format_load_label(cutoff)
    return store_cards(
        validated_df,
        PostingStore(spark, store),
        RejectsTable(spark, rejects),
        "cards",
        label,
    )


def ingest_site_layouts(
    spark: SparkSession,
    *,
    pages: str,
    layouts: str,
    profiles: str,
    postings: str,
    rejects: str,
) -> dict[str, int]:
    """Rebuild the postings table from pages whose markup varies by site and over time.

    Each page is parsed with the `layouts` row in effect for its site at capture time, so supporting
    a new site or markup only requires new rows. A page that yields no cards is rejected as
    'no_profile', 'no_layout', 'bad_page' or 'no_cards'. Returns the counts of saved, broken and
    invalid cards and of rejected pages (`set_aside`).
    """
    profiles_df = read_input(spark, profiles, "site_profiles")
    pages_df = with_columns(
        read_input(spark, pages, "layout_pages").drop("landed_at", "url"),
        crawl_id="bigint(NULL)",
    )
    missing_profile_df = reject_missing_profiles(
        pages_df.drop("html"), profiles_df
    ).distinct()
    cards_df = validate_cards(
        extract_site_cards(pages_df, read_input(spark, layouts, "site_layouts")),
        profiles_df,
    )
    with_page_errors_df = with_columns(
        cards_df, errors="IF(stage = 'page', page_fault, errors)"
    ).drop("page_fault")
    with cache_validated_cards(with_page_errors_df) as validated_df:
        counts = count_outcomes(validated_df)
        RejectsTable(spark, rejects).replace(
            rejected_cards(validated_df).unionByName(
                missing_profile_df, allowMissingColumns=True
            )
        )
        sightings_df = accepted_cards(validated_df).selectExpr(
            *SIGHTING_COLUMNS, "layout_id"
        )
        Table(spark, postings).replace(
            latest_by_key(sightings_df, ["job_link"], CARD_ORDER)
        )
    counts["set_aside"] = counts.pop("bad_page") + missing_profile_df.count()
    log.info("ingested %s into %s: %s", pages, postings, counts)
    return counts


def ingest_pages(
    spark: SparkSession,
    *,
    pages: str,
    profiles: str,
    postings: str,
    rejects: str,
    layout: Layout = JOB_CARD,
) -> None:
    """Rebuild the postings table from result pages, keeping the latest valid card per link."""
    with cache_validated_cards(
        _read_and_check_pages(spark, pages, profiles, layout)
    ) as validated_df:
        RejectsTable(spark, rejects).replace(rejected_cards(validated_df))
        sightings_df = accepted_cards(validated_df).selectExpr(*SIGHTING_COLUMNS)
        Table(spark, postings).replace(
            latest_by_key(sightings_df, ["job_link"], CARD_ORDER)
        )


def ingest_cards(
    spark: SparkSession, *, cards: str, profiles: str, postings: str, rejects: str
) -> None:
    """Rebuild the postings table from extracted cards, counting the sightings per link."""
    with cache_validated_cards(
        _read_and_check_cards(spark, cards, profiles)
    ) as validated_df:
        RejectsTable(spark, rejects).replace(rejected_cards(validated_df))
        sightings_df = accepted_cards(validated_df).selectExpr(*SIGHTING_COLUMNS)
        Table(spark, postings).replace(
            _get_latest_with_count(sightings_df, "sightings", CARD_KEY)
        )


def split_cards(
    spark: SparkSession, *, cards: str, profiles: str, split: str
) -> DataFrame:
    """Validate raw cards and write them to `verdict=accepted` and `verdict=rejected` partitions in one pass.

    The `split` path must not exist yet. Returns the cards from both partitions, with `stage` and `errors`.
    """
    raw_cards_df = read_input(spark, cards, "raw_cards")
    validated_df = validate_cards(
        raw_cards_df, read_input(spark, profiles, "site_profiles")
    ).selectExpr(
        *(
            f"raw.{name}" if name in RAW_FIELDS else name
            for name in raw_cards_df.columns
        ),
        "stage",
        "errors",
        "IF(stage IS NULL, 'accepted', 'rejected') AS verdict",
    )
    validated_df.write.partitionBy("verdict").parquet(split)
    return spark.read.schema(validated_df.schema).parquet(split)


def ingest_html_folder(
    spark: SparkSession,
    *,
    folder: str,
    profiles: str,
    postings: str,
    rejects: str,
    layout: Layout = JOB_CARD,
) -> None:
    """Rebuild the postings table from saved HTML files, counting the files that contain each link.

    A file is rejected as 'bad_file_name' if its site, page or capture time cannot be parsed from its path.
    """
    files_df = with_columns(read_html_folder(spark, folder), crawl_id="bigint(NULL)")
    has_valid_name = (
        "site_id IS NOT NULL AND page_id IS NOT NULL AND captured_at IS NOT NULL"
    )
    invalid_name_df = files_df.filter(f"NOT ({has_valid_name})").selectExpr(
        "file", "'page' AS stage", "'bad_file_name' AS errors"
    )
    profiles_df = read_input(spark, profiles, "site_profiles")
    with cache_validated_cards(
        validate_pages(files_df.filter(has_valid_name), profiles_df, layout)
    ) as validated_df:
        RejectsTable(spark, rejects).replace(
            rejected_cards(validated_df).unionByName(
                invalid_name_df, allowMissingColumns=True
            )
        )
        sightings_df = accepted_cards(validated_df).selectExpr(*SIGHTING_COLUMNS)
        Table(spark, postings).replace(
            _get_latest_with_count(sightings_df, "files", ["page_id"])
        )


def record_rejects(
    spark: SparkSession,
    *,
    pages: str,
    profiles: str,
    rejects: str,
    layout: Layout = JOB_CARD,
) -> None:
    """Record the rejects of complete crawls. Retrying a crawl overwrites only that crawl's rejects."""
    pages_df = read_input(spark, pages, "result_pages", verify=False)
    RejectsTable(spark, rejects).replace_crawls(
        rejected_cards(_read_and_check_pages(spark, pages, profiles, layout)), pages_df
    )


def queue_items(
    spark: SparkSession,
    *,
    pages: str,
    profiles: str,
    queue: str,
    rejects: str,
    layout: Layout = JOB_CARD,
) -> None:
    """Append records from result pages to a JSON Lines queue after a single cleaning pass.

    Records are queued even if they fail validation. Cards that cannot be converted to a record are
    rejected, and cards that were already queued are skipped.
    """
    queue_table = Table(
        spark, queue, "page_id bigint, card_pos int", file_format="json"
    )
    with cache_validated_cards(
        _read_and_check_pages(spark, pages, profiles, layout)
    ) as validated_df:
        RejectsTable(spark, rejects).add(
            rejected_cards(validated_df).filter("stage != 'validate'")
        )
        parsed_df = validated_df.filter("stage IS NULL OR stage = 'validate'")
        records_df = parsed_df.selectExpr(
            *CARD_KEY, "crawl_id", "site_id", "captured_at", "job_link", *VALUE_FIELDS
        )
        new_records_df, notes = filter_unseen_records(records_df, queue_table)
        queue_table.append(new_records_df, notes=notes)


def merge_cards(
    spark: SparkSession, *, cards: str, profiles: str, store: str, rejects: str
) -> DataFrame:
    """Merge a large batch of cards into the store and return its rows with the merge outcome per link."""
    with cache_validated_cards(
        _read_and_check_cards(spark, cards, profiles)
    ) as validated_df:
        RejectsTable(spark, rejects).add(rejected_cards(validated_df))
        merged_df = PostingStore(spark, store).merge(
            accepted_cards(validated_df), "cards"
        )
        log.info("merged %s into %s: %s", cards, store, count_outcomes(validated_df))
    return merged_df


def _get_latest_across_deliveries(updates_df: DataFrame) -> DataFrame:
    delivery_type_count_expr = "bit_count(bit_or(shiftleft(1, seq.delivery)))"
    latest_df = latest_by_key(
        updates_df.drop("field_seq"),
        ["job_link"],
        ["seq"],
        deliveries=delivery_type_count_expr,
    )
    delivery_literals = ", ".join(f"'{name}'" for name in DELIVERIES)
    return latest_df.selectExpr(
        "job_link",
        *VALUE_FIELDS,
        "captured_at",
        f"array({delivery_literals})[seq.delivery] AS delivery",
        "deliveries",
    )


def merge_all_deliveries(
    spark: SparkSession,
    *,
    pages: str,
    cards: str,
    items: str,
    profiles: str,
    postings: str,
    rejects: str,
    layout: Layout = JOB_CARD,
) -> None:
    """Rebuild the postings and rejects tables from the union of pages, cards and queued items."""
    profiles_df = read_input(spark, profiles, "site_profiles")
    with (
        cache_validated_cards(
            _read_and_check_pages(spark, pages, profiles, layout)
        ) as page_cards_df,
        cache_validated_cards(
            _read_and_check_cards(spark, cards, profiles)
        ) as cards_df,
        cached(
            check_items(read_input(spark, items, "queued_items"), profiles_df)
        ) as items_df,
    ):
        RejectsTable(spark, rejects).replace(
            with_columns(rejected_cards(page_cards_df), delivery="'pages'")
            .unionByName(
                with_columns(rejected_cards(cards_df), delivery="'cards'"),
                allowMissingColumns=True,
            )
            .unionByName(
                with_columns(rejected_items(items_df), delivery="'items'"),
                allowMissingColumns=True,
            )
        )
        updates_df = (
            to_full_updates(accepted_cards(page_cards_df), "pages")
            .unionByName(to_full_updates(accepted_cards(cards_df), "cards"))
            .unionByName(item_updates(items_df))
        )
        Table(spark, postings).replace(_get_latest_across_deliveries(updates_df))
