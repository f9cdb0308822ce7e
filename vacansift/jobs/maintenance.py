"""Jobs that import, repair, backfill and export stored postings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vacansift.functions.dates import parse_lenient_date
from vacansift.functions.syntax import changed_fields, struct_of
from vacansift.functions.text import clean_title
from vacansift.jobs.ingest import SIGHTING_COLUMNS, format_load_label
from vacansift.operators.cards import accepted_cards, validate_cards
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    latest_by_key,
)
from vacansift.schemas import (
    CARD_KEY,
    CARD_ORDER,
    DOCUMENT_ORDER,
    POSTING_SCHEMA,
    VALUE_FIELDS,
    check_schema,
)
from vacansift.sources.documents import export_changed_documents, export_documents
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.scratch import materialize
from vacansift.sources.store import PostingStore
from vacansift.sources.tables import read_input
from vacansift.sources.versioned import Table

_BACKFILL_COLUMNS = ("title", "logo", "country")


def _read_dump(spark: SparkSession, documents: str) -> DataFrame:
    """Read a document dump and validate its schema, preserving columns added by other applications."""
    documents_df = spark.read.parquet(documents)
    check_schema(documents_df, f"{POSTING_SCHEMA}, doc_id bigint")
    return documents_df


def import_store(spark: SparkSession, *, documents: str, store: str) -> None:
    """Initialize the posting store from a Parquet dump of stored documents."""
    PostingStore(spark, store).import_documents(_read_dump(spark, documents))


def dump_store(spark: SparkSession, *, store: str, documents: str) -> None:
    """Write the posting store to a new folder in the `stored_postings` schema used by the reports."""
    PostingStore(spark, store).dump_documents().write.parquet(documents)


def export_store(
    spark: SparkSession, *, store: str, export: str, tidy_links: bool = False
) -> str:
    """Export the posting store as JSON documents and return the output folder."""
    return export_documents(
        PostingStore(spark, store).read(), export, tidy_links=tidy_links
    )


def export_changes(
    spark: SparkSession, *, store: str, since: datetime, export: str
) -> str:
    """Export the documents inserted or changed after the load whose cutoff is `since`.

    Upserting them by link into an export taken right after that load reproduces an export of the current
    store. Returns the output folder, partitioned into `action=inserted` and `action=changed`.
    """
    return export_changed_documents(
        PostingStore(spark, store).changes_since(format_load_label(since)), export
    )


def consolidate_store(spark: SparkSession, *, store: str) -> list[str]:
    """Compact the store's recent upserts into one folder and return the superseded folders."""
    table = PostingStore(spark, store).table
    table.compact()
    return table.superseded_folders()


def compact_documents(
    spark: SparkSession, *, documents: str, compacted: str, removed: str
) -> None:
    """Deduplicate documents by link, keeping the latest with a `copies` count and writing the rest to `removed`."""
    documents_df = _read_dump(spark, documents)
    compacted_table = Table(spark, compacted)
    compacted_table.replace(
        latest_by_key(
            documents_df.drop("copies"), ["job_link"], DOCUMENT_ORDER, copies="count(*)"
        )
    )
    Table(spark, removed).replace(
        documents_df.join(compacted_table.read(), "doc_id", "left_anti")
    )


def reapply_profiles(
    spark: SparkSession, *, documents: str, profiles: str, updated: str
) -> DataFrame:
    """Reapply title cleaning and backfill logo and country from the profile of each `source`.

    Writes all documents and returns the new values of those that changed.
    """
    documents_df = _read_dump(spark, documents)
    first_profile_expr = "min_by(struct(unwanted_text, logo, country), site_id)"
    source_profiles_df = aggregate(
        read_input(spark, profiles, "site_profiles"),
        ["source"],
        _site=first_profile_expr,
    )
    backfill_expr = f"struct({clean_title('title', '_site.unwanted_text')} AS title, _site.logo, _site.country)"
    comparison_df = with_columns_no_pushdown(
        lookup_join(documents_df, source_profiles_df, ["source"], "left"),
        _old=struct_of(_BACKFILL_COLUMNS),
        _new=f"IF(_site IS NULL, {struct_of(_BACKFILL_COLUMNS)}, {backfill_expr})",
    )
    Table(spark, updated).replace(
        with_columns(
            comparison_df, **{name: f"_new.{name}" for name in _BACKFILL_COLUMNS}
        ).select(*documents_df.columns)
    )
    changes_df = comparison_df.selectExpr(
        "doc_id",
        "_new.*",
        f"{changed_fields('_old', '_new', _BACKFILL_COLUMNS)} AS changed",
    )
    return changes_df.filter("changed IS NOT NULL")


def replay_date_rejects(
    spark: SparkSession, *, profiles: str, postings: str, rejects: str
) -> DataFrame:
    """Reprocess cards that `ingest_cards` rejected only for an invalid date, using lenient date parsing.

    Recovered cards are upserted into the postings table and removed from the rejects table. Returns
    the postings that were inserted (`is_new`) or updated.
    """
    postings_table = Table(spark, postings)
    rejects_table = RejectsTable(spark, rejects)
    rejected_df = rejects_table.read()
    # If the job fails between its two writes, this label prevents the rerun from double-counting cards.
    label = f"replay-{rejects_table.table.last_commit().folder}"

    date_rejects_df = rejected_df.filter("errors = 'invalid_date'").drop(
        "stage", "errors"
    )
    validated_df = validate_cards(
        date_rejects_df,
        read_input(spark, profiles, "site_profiles"),
        parse_lenient_date,
    )
    recovered_df = materialize(
        accepted_cards(validated_df).selectExpr(*SIGHTING_COLUMNS, "1L AS sightings")
    )

    existing_df = with_columns(postings_table.read(before=label), _recovered="false")
    combined_df = existing_df.unionByName(with_columns(recovered_df, _recovered="true"))
    latest_df = latest_by_key(
        combined_df,
        ["job_link"],
        CARD_ORDER,
        _sightings="sum(sightings)",
        is_new="every(_recovered)",
    )
    postings_table.replace(
        latest_df.selectExpr(*SIGHTING_COLUMNS, "_sightings AS sightings"), label
    )
    rejects_table.replace(rejected_df.join(recovered_df, list(CARD_KEY), "left_anti"))
    return latest_df.filter("_recovered").selectExpr(
        "job_link", *VALUE_FIELDS, "captured_at", "is_new"
    )
