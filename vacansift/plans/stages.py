"""One named query per ingestion stage, for inspecting each rule in isolation."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.functions.dates import parse_long_date
from vacansift.functions.links import link_error_code, reserialize_link
from vacansift.functions.places import has_no_parts, join_location
from vacansift.functions.text import clean_title, collapse_whitespace
from vacansift.jobs.ingest import split_cards
from vacansift.layouts import Layout, all_text, attribute, first_text
from vacansift.operators import cards, extraction
from vacansift.operators.items import check_items, rejected_items
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.plans.inputs import input_paths, output, output_paths, sightings
from vacansift.schemas import CARD_KEY, RAW_FIELDS, VALUE_FIELDS
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.tables import load

ARTICLE_PAGE = Layout(
    container="body",
    fields={
        "heading": first_text("article h1"),
        "advert": first_text("div.ad"),
        "footer": first_text("footer"),
        "menu": all_text("nav li a"),
        "first_href": attribute("nav li a", "href"),
    },
)


def _load_built_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.build_postings(
        load(spark, data_dir, "raw_cards"), load(spark, data_dir, "site_profiles")
    )


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row of raw, untrimmed values per job card from each distinct result page."""
    page_columns = ("crawl_id", "site_id", "captured_at")
    cards_df = extraction.extract_cards(
        load(spark, data_dir, "result_pages").select("page_id", *page_columns, "html")
    )
    return cards_df.selectExpr(*CARD_KEY, *page_columns, *RAW_FIELDS).distinct()


def extract_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one record from each page's first body element, using only the `ARTICLE_PAGE` layout."""
    records_df = extraction.extract_records(
        load(spark, data_dir, "pages").select("page_id", "html"), ARTICLE_PAGE
    )
    return records_df.filter("position = 0").drop("position")


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse and trim Unicode whitespace in each card's title, employer and salary."""
    normalized_exprs = (
        f"{collapse_whitespace(name)} AS {name}"
        for name in ("title", "business", "salary")
    )
    return load(spark, data_dir, "raw_cards").selectExpr(*CARD_KEY, *normalized_exprs)


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's title after each of the two passes that remove its site's promotional phrase."""
    second_pass = clean_title("title", "site.unwanted_text")
    return _load_built_postings(spark, data_dir).selectExpr(
        *CARD_KEY, "title AS first_pass", f"{second_pass} AS second_pass"
    )


def assemble_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each card's location parts, flagging cards that have none and use the default."""
    return load(spark, data_dir, "raw_cards").selectExpr(
        *CARD_KEY,
        f"{join_location('location_parts')} AS location",
        f"{has_no_parts('location_parts')} AS defaulted",
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's posting date, reporting failures as 'no_date', 'missing_date' or 'invalid_date'."""
    cards_df = with_columns(
        load(spark, data_dir, "raw_cards"), text=collapse_whitespace("date")
    )
    error = """CASE WHEN text IS NULL THEN 'no_date' WHEN text = '' THEN 'missing_date'
        WHEN date IS NULL THEN 'invalid_date' END"""
    return with_columns(cards_df, date=parse_long_date("text")).selectExpr(
        *CARD_KEY, "date", f"{error} AS error"
    )


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each card's link against its site's base URL, reporting an error code on failure."""
    return _load_built_postings(spark, data_dir).selectExpr(
        *CARD_KEY, "job_link", f"{cards.LINK_ERROR} AS error"
    )


def _card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_columns_no_pushdown(
        _load_built_postings(spark, data_dir).select(*CARD_KEY, "job_link"),
        job_link="job_link",
    )


def check_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct resolved link as a web URL and count the distinct cards that use it."""
    card_links_df = _card_links(spark, data_dir).filter("job_link != ''").distinct()
    links_df = with_columns(
        aggregate(card_links_df, ["job_link"], cards="count(*)"),
        fault=link_error_code("job_link"),
    )
    return links_df.selectExpr("job_link", "fault IS NULL AS valid", "fault", "cards")


def reserialize_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct valid link with the normalized form used in feeds. The stored key is unchanged."""
    valid_df = _card_links(spark, data_dir).filter(
        f"job_link != '' AND {link_error_code('job_link')} IS NULL"
    )
    normalized_df = with_columns(
        valid_df.select("job_link").distinct(), export_link=reserialize_link("job_link")
    )
    return with_columns(normalized_df, changed="export_link != job_link")


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an unvalidated nine-field record from each well-formed card (first cleaning pass)."""
    flagged_df = with_columns_no_pushdown(
        _load_built_postings(spark, data_dir), error=cards.CARD_ERROR
    )
    return flagged_df.filter("error IS NULL").selectExpr(
        *CARD_KEY, "job_link", *VALUE_FIELDS
    )


def broken_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that cannot be converted to records, each with its first error."""
    flagged_df = with_columns_no_pushdown(
        _load_built_postings(spark, data_dir), error=cards.CARD_ERROR
    )
    return flagged_df.filter("error IS NOT NULL").selectExpr(
        *CARD_KEY, "site_id", "href", "error"
    )


def validate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's validation result and error codes, writing accepted and rejected cards separately."""
    validated_df = split_cards(
        spark,
        **input_paths(data_dir, "cards", "profiles"),
        **output_paths(spark, "split"),
    )
    return validated_df.selectExpr(
        *CARD_KEY, "verdict = 'accepted' AS accepted", "stage", "errors"
    )


def validate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct queued item's validation result, writing rejected items with their payloads."""
    items_df = load(spark, data_dir, "queued_items")
    profiles_df = load(spark, data_dir, "site_profiles")
    rejects = RejectsTable(spark, output(spark, "rejects"))
    rejects.replace(rejected_items(check_items(items_df, profiles_df)))
    ids_df = cards.join_profiles(items_df, profiles_df).select("item_id").distinct()
    return ids_df.join(rejects.read(), "item_id", "left").selectExpr(
        "item_id", "errors IS NULL AS accepted", "errors"
    )


def normalize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted card with its final title and parsed date (second cleaning pass)."""
    metadata_columns = (*CARD_KEY, "crawl_id", "site_id", "captured_at", "landed_at")
    return sightings(spark, data_dir).selectExpr(
        *metadata_columns, "job_link", *VALUE_FIELDS
    )
