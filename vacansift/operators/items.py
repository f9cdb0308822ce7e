"""Validate queued JSON records and turn the accepted ones into partial updates."""

from pyspark.sql import DataFrame

from vacansift.functions.dates import parse_long_date
from vacansift.functions.links import resolve_link
from vacansift.functions.payloads import (
    is_non_string_value,
    is_single_json_object,
    parse_envelope,
    get_string_value,
)
from vacansift.functions.syntax import struct_of
from vacansift.functions.text import clean_title, collapse_whitespace, is_empty, strip
from vacansift.operators.cards import join_profiles, failed_checks
from vacansift.operators.merge import UPDATE_COLUMNS, seq_expr
from vacansift.operators.relational import with_columns, with_columns_no_pushdown
from vacansift.schemas import OPTIONAL_FIELDS, POSTING_FIELDS


def items_from_lines(lines: DataFrame) -> DataFrame:
    """Parse the text lines written by `queue_items` into items, keeping each whole line as the payload.

    A line whose site cannot be parsed cannot be validated, so it fails the job instead of being silently dropped.
    """
    origin_schema = "page_id bigint, card_pos int, crawl_id bigint, site_id bigint, captured_at timestamp"
    parsed = with_columns_no_pushdown(
        lines, origin=f"from_json(value, '{origin_schema}', map('mode', 'FAILFAST'))"
    )
    return parsed.selectExpr("origin.*", "value AS payload")


def check_items(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Parse every payload into the nine fields and add `stage` and `errors`, which are null for accepted items.

    Queued records are expected to have had one cleaning pass, so nothing is trimmed or resolved
    before validation. Non-string values are treated as null, and a non-string `date` has its own error code.
    """
    parsed = with_columns(
        join_profiles(items, profiles),
        _envelope=parse_envelope("payload", POSTING_FIELDS),
    )
    with_fields = with_columns(
        parsed, **{name: get_string_value("_envelope", name) for name in POSTING_FIELDS}
    )
    with_dates = with_columns(
        with_fields, posted_on=parse_long_date(collapse_whitespace("date"))
    )
    is_non_string_date = is_non_string_value("_envelope", "date")
    failures = failed_checks(
        {
            "missing_date": f"{is_empty('date')} AND NOT {is_non_string_date}",
            "date_not_text": is_non_string_date,
            "invalid_date": f"date != '' AND (posted_on IS NULL OR date != {strip('date')})",
        }
    )
    errors = f"IF({is_single_json_object('_envelope')}, {failures}, 'bad_json')"
    stage = "CASE WHEN errors = 'bad_json' THEN 'extract' WHEN errors IS NOT NULL THEN 'validate' END"
    return with_columns(
        with_columns_no_pushdown(with_dates, errors=errors).drop("_envelope"),
        stage=stage,
    )


def item_updates(validated: DataFrame, delivery: str = "items") -> DataFrame:
    """Normalise the accepted items into updates that set only the fields present in their payload."""
    normalized = with_columns(
        validated.filter("errors IS NULL"),
        job_link=resolve_link("job_link", "site.base"),
        title=clean_title("title", "site.unwanted_text"),
        date="posted_on",
        seq=seq_expr(delivery),
    )
    # The JSON keys are read only to distinguish an explicit null from a missing field.
    is_present = {
        name: f"({name} IS NOT NULL OR array_contains(json_object_keys(payload), '{name}'))"
        for name in OPTIONAL_FIELDS
    }
    field_seq = struct_of(
        f"IF({is_present[name]}, seq, NULL) AS {name}" for name in OPTIONAL_FIELDS
    )
    return with_columns(normalized, field_seq=field_seq).selectExpr(*UPDATE_COLUMNS)


def rejected_items(validated: DataFrame) -> DataFrame:
    """Return the rejected items with their error codes and original payload."""
    return validated.filter("errors IS NOT NULL").drop(
        "landed_at", "site", "posted_on", *POSTING_FIELDS
    )
