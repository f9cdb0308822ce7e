"""The shape of a posting and the declared schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

POSTING_FIELDS = (
    "title",
    "date",
    "business",
    "location",
    "salary",
    "job_link",
    "logo",
    "source",
    "country",
)
REQUIRED_FIELDS = ("title", "date", "business", "location", "job_link")
OPTIONAL_FIELDS = ("salary", "logo", "source", "country")

# What the advertiser wrote, and what the site's profile stamps on it. `job_link` is the key.
CONTENT_FIELDS = ("title", "date", "business", "location", "salary")
PROVENANCE_FIELDS = ("logo", "source", "country")
VALUE_FIELDS = CONTENT_FIELDS + PROVENANCE_FIELDS

RAW_FIELDS = ("title", "date", "business", "location_parts", "salary", "href")
CARD_KEY = ("page_id", "card_pos")

# Recency always comes from the data, never from row order or the clock.
CARD_ORDER = ("captured_at", "page_id", "card_pos")
DOCUMENT_ORDER = ("captured_at", "doc_id")

RAW_VALUES_SCHEMA = "title string, date string, business string, location_parts array<string>, salary string, href string"
POSTING_SCHEMA = (
    "job_link string, title string, date date, business string, location string, salary string, "
    "logo string, source string, country string, captured_at timestamp"
)
_SNAPSHOT_SCHEMA = "crawl_id bigint, site_id bigint, step_no int, captured_at timestamp, landed_at timestamp"

TABLE_SCHEMAS = {
    "site_profiles": (
        "site_id bigint, source string, base_url string, unwanted_text string, logo string, country string"
    ),
    "crawl_runs": (
        "crawl_id bigint, site_id bigint, start_url string, delivery string, started_at timestamp, "
        "ended_at timestamp, stop_reason string, steps_taken int"
    ),
    "result_pages": f"page_id bigint, {_SNAPSHOT_SCHEMA}, url string, html string",
    "raw_cards": f"page_id bigint, card_pos int, {_SNAPSHOT_SCHEMA}, {RAW_VALUES_SCHEMA}",
    "queued_items": (
        "item_id bigint, crawl_id bigint, site_id bigint, captured_at timestamp, landed_at timestamp, "
        "payload string"
    ),
    "crawl_log": "crawl_id bigint, line_no int, line string",
    "stored_postings": f"{POSTING_SCHEMA}, review_note string, doc_id bigint",
    "occupation_labels": "doc_id bigint, occupation string, held_out boolean",
    "pair_labels": (
        "pair_id bigint, left_doc_id bigint, right_doc_id bigint, same_vacancy boolean, held_out boolean"
    ),
    "site_layouts": (
        "layout_id bigint, site_id bigint, valid_from timestamp, card_selector string, title_selector string, "
        "date_selector string, business_selector string, location_selector string, salary_selector string, "
        "link_selector string"
    ),
    "layout_pages": (
        "page_id bigint, site_id bigint, captured_at timestamp, landed_at timestamp, url string, html string"
    ),
    "pages": "page_id bigint, url string, html string",
}


class SchemaError(TypeError):
    """The input lacks a column or holds it with the wrong type."""


def check_schema(frame: DataFrame, expected: str) -> None:
    """Raise `SchemaError` unless `frame` has every column of the DDL `expected`. Runs no job."""
    found = dict(frame.dtypes)
    wanted = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(expected)
    }
    problems = [
        f"{name} must be {kind}, but is {found.get(name, 'missing')}"
        for name, kind in wanted.items()
        if found.get(name) != kind
    ]
    if problems:
        raise SchemaError("; ".join(problems))
