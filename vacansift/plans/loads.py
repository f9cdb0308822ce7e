"""Queries that run the batch jobs on a data directory, write to scratch tables and return the output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vacansift.analytics.market import current_postings
from vacansift.jobs import ingest, maintenance, weekly
from vacansift.plans.inputs import (
    documents,
    input_paths,
    output,
    output_paths,
    create_seeded_store,
)
from vacansift.schemas import RAW_FIELDS, VALUE_FIELDS
from vacansift.sources import documents as exports
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.store import PostingStore
from vacansift.sources.tables import table_path
from vacansift.sources.versioned import Table

STORE_COLUMNS = ("job_link", *VALUE_FIELDS, "captured_at", "review_note")
PREVIOUS_LOAD_TIME = datetime(2024, 7, 1, tzinfo=UTC)


def crawl_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: upsert the valid cards from all result pages into the posting store and return its contents."""
    store_path = create_seeded_store(spark, data_dir)
    ingest.crawl_to_store(
        spark,
        **input_paths(data_dir, "pages", "profiles"),
        store=store_path,
        **output_paths(spark, "rejects")
    )
    return PostingStore(spark, store_path).read().selectExpr(*STORE_COLUMNS)


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the result pages and return the latest valid card per link."""
    paths = output_paths(spark, "postings", "rejects")
    ingest.ingest_pages(spark, **input_paths(data_dir, "pages", "profiles"), **paths)
    return Table(spark, paths["postings"]).read()


def ingest_site_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages using each site's recorded layout and return the latest valid card per link."""
    paths = output_paths(spark, "postings", "rejects")
    pages_path = table_path(data_dir, "layout_pages")
    ingest.ingest_site_layouts(
        spark, pages=pages_path, **input_paths(data_dir, "layouts", "profiles"), **paths
    )
    return Table(spark, paths["postings"]).read()


def ingest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extracted cards and return the latest valid version of each link with its sighting count."""
    paths = output_paths(spark, "postings", "rejects")
    ingest.ingest_cards(spark, **input_paths(data_dir, "cards", "profiles"), **paths)
    return Table(spark, paths["postings"]).read()


def pages_to_item_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue result page records as JSON for the store writers and return them, cleaned once but not validated."""
    paths = output_paths(spark, "queue", "rejects")
    ingest.queue_items(spark, **input_paths(data_dir, "pages", "profiles"), **paths)
    return (
        Table(spark, paths["queue"], file_format="json")
        .read()
        .drop("crawl_id", "site_id")
    )


def reject_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return all rejected cards and unparseable result pages with their raw values and errors."""
    paths = output_paths(spark, "rejects")
    ingest.record_rejects(spark, **input_paths(data_dir, "pages", "profiles"), **paths)
    rejects = RejectsTable(spark, paths["rejects"]).read()
    return rejects.selectExpr(
        "page_id", "card_pos", "crawl_id", "stage", "errors", *RAW_FIELDS
    )


def merge_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all extracted cards into the store and return its contents with the merge action for each link."""
    paths = {"store": create_seeded_store(spark, data_dir)} | output_paths(
        spark, "rejects"
    )
    merged = ingest.merge_cards(
        spark, **input_paths(data_dir, "cards", "profiles"), **paths
    )
    return merged.selectExpr(*STORE_COLUMNS, "doc_id", "action")


def merge_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pages, cards and queued items into one table of current postings, recording each row's source delivery."""
    paths = output_paths(spark, "postings", "rejects")
    ingest.merge_all_deliveries(
        spark, **input_paths(data_dir, "pages", "cards", "items", "profiles"), **paths
    )
    return Table(spark, paths["postings"]).read()


def weekly_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed cards into the store in weekly batches and report each week's inserts and updates."""
    store_path = create_seeded_store(spark, data_dir)
    weekly.refresh_weekly(
        spark,
        **input_paths(data_dir, "cards", "profiles"),
        store=store_path,
        **output_paths(spark, "rejects")
    )
    return weekly.load_ledger(spark, store_path)


def replay_date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess date rejects with more lenient parsing rules and return the inserted or updated postings."""
    paths = output_paths(spark, "postings", "rejects")
    ingest.ingest_cards(spark, **input_paths(data_dir, "cards", "profiles"), **paths)
    return maintenance.replay_date_rejects(
        spark, **input_paths(data_dir, "profiles"), **paths
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored documents, returning the latest per link and the number of copies left by concurrent writers."""
    paths = output_paths(spark, "compacted", "removed")
    maintenance.compact_documents(spark, **input_paths(data_dir, "documents"), **paths)
    return (
        Table(spark, paths["compacted"])
        .read()
        .selectExpr(*STORE_COLUMNS, "doc_id", "copies")
    )


def reapply_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the current site profiles and return the stored documents whose title, logo or country changes."""
    return maintenance.reapply_profiles(
        spark,
        **input_paths(data_dir, "documents", "profiles"),
        **output_paths(spark, "updated")
    )


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored postings as nine-field JSON documents and read them back."""
    export_path = output(spark, "export")
    exports.export_documents(
        current_postings(documents(spark, data_dir), *VALUE_FIELDS), export_path
    )
    return exports.read_documents(spark, export_path).selectExpr(
        "job_link", *VALUE_FIELDS, "null_fields"
    )


def export_changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return upserts for the documents inserted or updated by cards landed since `PREVIOUS_LOAD_TIME`."""
    store_path = create_seeded_store(spark, data_dir)
    export_path = output(spark, "export")
    job_paths = input_paths(data_dir, "cards", "profiles") | output_paths(
        spark, "rejects"
    )
    for cutoff in (PREVIOUS_LOAD_TIME, None):
        ingest.load_cards(spark, **job_paths, store=store_path, cutoff=cutoff)
    maintenance.export_changes(
        spark, store=store_path, since=PREVIOUS_LOAD_TIME, export=export_path
    )
    return exports.read_changed_documents(spark, export_path).selectExpr(
        "job_link", *VALUE_FIELDS, "action"
    )
