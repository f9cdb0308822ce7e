"""Turn raw cards into postings: clean, validate, and clean again. No step shuffles the cards.

Validation runs between the two cleaning passes, so it sees the unparsed date and the title
after one pass. Columns other than the raw values, such as ids and timestamps, are passed through.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from vacansift.functions.dates import parse_long_date
from vacansift.functions.links import parse_base_url, link_error_code, resolve_link
from vacansift.functions.places import join_location
from vacansift.functions.syntax import join_matching_codes, struct_of
from vacansift.functions.text import clean_title, collapse_whitespace, is_empty, strip
from vacansift.layouts import JOB_CARD, Layout
from vacansift.operators.extraction import extract_cards
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    cached,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.schemas import (
    PROVENANCE_FIELDS,
    RAW_FIELDS,
    RAW_VALUES_SCHEMA,
    REQUIRED_FIELDS,
    VALUE_FIELDS,
    check_schema,
)

# Expressions over the output of `build_postings`: a card's link error, and its first extraction error.
LINK_ERROR = "CASE WHEN href IS NULL THEN 'no_link' WHEN job_link IS NULL THEN 'unresolvable_link' END"
CARD_ERROR = f"IF(date IS NULL, 'no_date', {LINK_ERROR})"

# Expression over the output of `validate_cards`: a card's validation outcome.
OUTCOME = """CASE stage WHEN 'page' THEN 'bad_page' WHEN 'extract' THEN 'broken'
    WHEN 'validate' THEN 'invalid' ELSE 'saved' END"""

_WORKING_COLUMNS = (
    "raw",
    "site",
    "href",
    "posted_on",
    "stage",
    "errors",
    "job_link",
    *VALUE_FIELDS,
)


def join_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each row's site profile as the struct `site`. Rows without a matching profile are dropped."""
    site = struct_of(
        [f"{parse_base_url('base_url')} AS base", "unwanted_text", *PROVENANCE_FIELDS]
    )
    return lookup_join(
        df, profiles.selectExpr("site_id", f"{site} AS site"), ["site_id"]
    )


def reject_missing_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows that `join_profiles` drops, as rejected records."""
    joined = lookup_join(
        df, profiles.selectExpr("site_id", "true AS _profiled"), ["site_id"], "left"
    )
    return with_columns(
        joined.filter("_profiled IS NULL").drop("_profiled"),
        stage="'profile'",
        errors="'no_profile'",
    )


def build_postings(cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """Run the first cleaning pass: build the nine posting fields and keep the extracted values in `raw`."""
    check_schema(cards, RAW_VALUES_SCHEMA)
    passthrough_columns = [name for name in cards.columns if name not in RAW_FIELDS]
    # Unusual links need SQL lambdas, which do not support codegen. A separate projection keeps them from slowing the rest.
    with_links = with_columns_no_pushdown(
        join_profiles(cards, profiles), job_link=resolve_link("href", "site.base")
    )
    return with_links.selectExpr(
        *passthrough_columns,
        "site",
        "href",
        f"{struct_of(RAW_FIELDS)} AS raw",
        "job_link",
        f"{clean_title('title', 'site.unwanted_text')} AS title",
        f"{strip('date')} AS date",
        f"{collapse_whitespace('business')} AS business",
        f"{join_location('location_parts')} AS location",
        f"{collapse_whitespace('salary')} AS salary",
        *(f"site.{name} AS {name}" for name in PROVENANCE_FIELDS),
    )


def failed_checks(date_checks: Mapping[str, str]) -> str:
    """Build an expression listing the error codes of all failed checks: required fields, then date, then link."""
    required_checks = {f"missing_{name}": is_empty(name) for name in REQUIRED_FIELDS}
    invalid_link = f"job_link != '' AND {link_error_code('job_link')} IS NOT NULL"
    return join_matching_codes(
        {**required_checks, **date_checks, "invalid_link": invalid_link}
    )


def validate_cards(
    cards: DataFrame,
    profiles: DataFrame,
    parse_date: Callable[[str], str] = parse_long_date,
) -> DataFrame:
    """Clean and validate every card, adding `stage` and `errors`, which are null for accepted cards.

    Stage 'page' marks an unreadable page. Stage 'extract' marks a card from which no record
    can be built, and reports its first error. Stage 'validate' reports every failed check.
    """
    postings = with_columns(
        build_postings(cards, profiles),
        posted_on=parse_date(collapse_whitespace("date")),
        _fault=CARD_ERROR,
    )
    failures = failed_checks({"invalid_date": "date != '' AND posted_on IS NULL"})
    validated = with_columns(
        postings,
        errors=f"IF(card_pos IS NULL, 'bad_page', coalesce(_fault, {failures}))",
    )
    stage = """CASE WHEN card_pos IS NULL THEN 'page'
        WHEN _fault IS NOT NULL THEN 'extract' WHEN errors IS NOT NULL THEN 'validate' END"""
    return with_columns_no_pushdown(
        validated, job_link="job_link", stage=stage, errors="errors"
    ).drop("_fault")


def validate_pages(
    pages: DataFrame, profiles: DataFrame, layout: Layout = JOB_CARD
) -> DataFrame:
    """Extract and validate the cards of result pages, with one 'bad_page' row per unreadable page."""
    pruned = pages.drop("step_no", "landed_at", "url")
    return validate_cards(extract_cards(pruned, layout, mark_bad_pages=True), profiles)


def cache_validated_cards(validated: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the columns needed for accepted and rejected cards, so that pages are parsed and cleaned once."""
    return cached(
        with_columns(
            validated.drop("href"),
            raw="IF(stage IS NULL, NULL, raw)",
            site="struct(site.unwanted_text)",
        )
    )


def count_outcomes(validated: DataFrame) -> dict[str, int]:
    """Count the distinct saved, broken and invalid records, and the unreadable pages."""
    id_columns = [
        name for name in ("page_id", "card_pos", "item_id") if name in validated.columns
    ]
    records = validated.selectExpr(*id_columns, f"{OUTCOME} AS outcome").distinct()
    counts = dict(aggregate(records, ["outcome"], records="count(*)").collect())
    return {
        outcome: counts.get(outcome, 0)
        for outcome in ("saved", "broken", "invalid", "bad_page")
    }


def _passthrough_columns(validated: DataFrame) -> list[str]:
    return [name for name in validated.columns if name not in _WORKING_COLUMNS]


def accepted_cards(validated: DataFrame) -> DataFrame:
    """Return the accepted cards after the second cleaning pass, with the final title and the parsed date."""
    overrides = {
        "title": clean_title("title", "site.unwanted_text"),
        "date": "posted_on",
    }
    value_exprs = [f"{overrides.get(name, name)} AS {name}" for name in VALUE_FIELDS]
    return validated.filter("stage IS NULL").selectExpr(
        *_passthrough_columns(validated), "job_link", *value_exprs
    )


def rejected_cards(validated: DataFrame) -> DataFrame:
    """Return the rejected cards and bad pages, with their error codes and raw values."""
    return validated.filter("stage IS NOT NULL").selectExpr(
        *_passthrough_columns(validated), "stage", "errors", "raw.*"
    )
