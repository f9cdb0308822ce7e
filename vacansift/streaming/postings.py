"""Streams that track postings from incoming cards: new links, content changes and listing spells."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vacansift.functions.dates import MICROS_PER_DAY, micros_between
from vacansift.functions.syntax import changed_fields, struct_of
from vacansift.operators.cards import accepted_cards, validate_cards
from vacansift.operators.joins import split_by_key_bitmap
from vacansift.operators.relational import aggregate, with_columns, latest_by_key
from vacansift.schemas import CARD_KEY, CARD_ORDER, CONTENT_FIELDS, DOCUMENT_ORDER
from vacansift.sources.repeats import filter_unseen_records, drop_existing_keys
from vacansift.sources.scratch import temporary_table
from vacansift.sources.tables import read_input
from vacansift.sources.versioned import Table, keep_all
from vacansift.streaming.runner import StreamRun

SPELL_GAP_DAYS = 10


def _read_sightings(
    spark: SparkSession, run: StreamRun, cards: str, profiles: str
) -> DataFrame:
    profiles_df = read_input(spark, profiles, "site_profiles")
    return accepted_cards(
        validate_cards(run.read(spark, cards, "raw_cards"), profiles_df)
    )


def announcements_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `new_links`."""
    schema = "job_link string, page_id bigint, card_pos int, title string, business string, captured_at timestamp"
    return Table(spark, path, schema, fold=keep_all)


def new_links(
    spark: SparkSession,
    run: StreamRun,
    *,
    cards: str,
    profiles: str,
    documents: str,
    announcements: str,
) -> StreamingQuery:
    """Emit each link missing from the stored documents once, when its first valid card arrives."""
    table = announcements_table(spark, announcements)
    stored_links_df = read_input(spark, documents, "stored_postings").select("job_link")
    card_cols = ("page_id", "card_pos", "title", "business", "captured_at")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        earliest_df = aggregate(
            batch_df,
            ["job_link"],
            card=f"min_by({struct_of(card_cols)}, {struct_of(CARD_ORDER)})",
        )
        existing_links_df = stored_links_df.unionByName(table.read().select("job_link"))
        with temporary_table(earliest_df.selectExpr("job_link", "card.*")) as staged_df:
            table.append(
                drop_existing_keys(staged_df, existing_links_df, ["job_link"]), label
            )

    return run.start(
        _read_sightings(spark, run, cards, profiles).select("job_link", *card_cols),
        write_batch,
    )


def _latest_sightings_table(spark: SparkSession, path: str) -> Table:
    schema = (
        "job_link string, changed string, old_salary string, new_salary string, "
        "captured_at timestamp, page_id bigint, card_pos int"
    )
    keys = ["job_link"]
    return Table(
        spark,
        path,
        schema,
        fold=lambda df: latest_by_key(df, keys, CARD_ORDER),
        keys=keys,
    )


def read_store_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `store_changes`: links whose latest sighting differs from the stored posting."""
    return (
        _latest_sightings_table(spark, path)
        .read()
        .filter("changed IS NOT NULL")
        .drop(*CARD_KEY)
    )


def store_changes(
    spark: SparkSession,
    run: StreamRun,
    *,
    cards: str,
    profiles: str,
    documents: str,
    changes: str,
) -> StreamingQuery:
    """Maintain a table of stored postings whose content differs from incoming cards.

    A sighting that matches the store is also written, with null `changed`. It acts as a tombstone,
    removing the link from the results and preventing an older, late-arriving card from restoring it.
    """
    table = _latest_sightings_table(spark, changes)
    content_expr = struct_of(CONTENT_FIELDS)
    documents_df = read_input(spark, documents, "stored_postings").selectExpr(
        "job_link", *DOCUMENT_ORDER, f"{content_expr} AS old"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_table(
            latest_by_key(batch_df, ["job_link"], CARD_ORDER)
        ) as latest_cards_df:
            candidates_df, _ = split_by_key_bitmap(
                documents_df, latest_cards_df, ["job_link"]
            )
            latest_documents_df = latest_by_key(
                candidates_df, ["job_link"], DOCUMENT_ORDER
            )
            stored_df = latest_documents_df.selectExpr(
                "job_link", "captured_at AS stored_at", "old"
            )
            joined_df = latest_cards_df.join(stored_df, "job_link").filter(
                "captured_at >= stored_at"
            )
            changes_df = joined_df.selectExpr(
                "job_link",
                f"{changed_fields('old', 'new', CONTENT_FIELDS)} AS changed",
                "old.salary AS old_salary",
                "new.salary AS new_salary",
                *CARD_ORDER,
            )
            table.append(changes_df, label)

    sightings_df = _read_sightings(spark, run, cards, profiles)
    return run.start(
        sightings_df.selectExpr("job_link", *CARD_ORDER, f"{content_expr} AS new"),
        write_batch,
    )


def merge_spells(spells: DataFrame, gap_days: int = SPELL_GAP_DAYS) -> DataFrame:
    """Merge each link's spells (listing intervals) that overlap or are at most `gap_days` apart.

    Spells that start in the same `gap_days`-wide time bucket always merge, so they are pre-aggregated.
    The window then processes one row per link and bucket, regardless of the number of sightings.
    """
    gap_micros = gap_days * MICROS_PER_DAY
    agg_exprs = {
        "first_seen": "min(first_seen)",
        "last_seen": "max(last_seen)",
        "sightings": "sum(sightings)",
    }
    bucket_expr = (
        f"unix_micros(first_seen) - pmod(unix_micros(first_seen), {gap_micros})"
    )
    buckets_df = aggregate(
        with_columns(spells, stretch=bucket_expr), ["job_link", "stretch"], **agg_exprs
    )

    window_prefix = (
        "PARTITION BY job_link ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    with_prev_end_df = with_columns(
        buckets_df, reach=f"max(last_seen) OVER ({window_prefix} 1 PRECEDING)"
    )
    exceeds_gap = f"{micros_between('reach', 'first_seen')} > {gap_micros}"
    numbered_df = with_columns(
        with_prev_end_df,
        spell=f"count_if({exceeds_gap}) OVER ({window_prefix} CURRENT ROW)",
    )
    return aggregate(numbered_df, ["job_link", "spell"], **agg_exprs).drop("spell")


def spells_table(
    spark: SparkSession, path: str, gap_days: int = SPELL_GAP_DAYS
) -> Table:
    """Return the output table of `listing_spells`. `gap_days` must match the value used to write it."""
    schema = (
        "job_link string, first_seen timestamp, last_seen timestamp, sightings bigint"
    )
    return Table(
        spark,
        path,
        schema,
        fold=partial(merge_spells, gap_days=gap_days),
        keys=["job_link"],
    )


def listing_spells(
    spark: SparkSession,
    run: StreamRun,
    *,
    cards: str,
    profiles: str,
    spells: str,
    counted: str,
    gap_days: int = SPELL_GAP_DAYS,
) -> StreamingQuery:
    """Sessionize each posting's sightings into continuous listing intervals (spells).

    A late-arriving card can extend a spell or merge two. The `counted` table tracks processed
    card keys to deduplicate redeliveries.
    """
    table = spells_table(spark, spells, gap_days)
    dedup_table = Table(spark, counted, "page_id bigint, card_pos int")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with temporary_table(batch_df.distinct()) as staged_df:
            unseen_df, notes = filter_unseen_records(staged_df, dedup_table, label)
            intervals_df = unseen_df.selectExpr(
                "job_link",
                "captured_at AS first_seen",
                "captured_at AS last_seen",
                "1L AS sightings",
            )
            table.append(merge_spells(intervals_df, gap_days), label)
            dedup_table.append(staged_df.select(*CARD_KEY), label, notes)

    sightings_df = _read_sightings(spark, run, cards, profiles).select(
        *CARD_KEY, "job_link", "captured_at"
    )
    return run.start(sightings_df, write_batch)
