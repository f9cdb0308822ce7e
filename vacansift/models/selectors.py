"""Infer each site's field selectors, using stored postings as ground truth.

Pages are segmented into blocks without a layout. A block that links to a stored posting is treated as
that posting's card, so each candidate selector in it can be evaluated against the stored values.
The current layout is evaluated on the same cards. Votes are deduplicated per posting and day. All votes
count, unless the current layout's agreement has dropped: then only votes from the change point on count.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from vacansift.functions.dates import parse_lenient_date, utc_day
from vacansift.functions.links import canonical_link, resolve_link
from vacansift.functions.places import UNSPECIFIED_LOCATION
from vacansift.functions.text import clean_title, collapse_whitespace
from vacansift.layouts import JOB_CARD, Layout
from vacansift.operators.blocks import extract_blocks
from vacansift.operators.cards import join_profiles
from vacansift.operators.extraction import extract_cards
from vacansift.operators.joins import lookup_join, split_by_key_bitmap
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    latest_by_key,
)
from vacansift.operators.site_layouts import SELECTOR_COLUMNS, extract_site_cards
from vacansift.schemas import DOCUMENT_ORDER
from vacansift.session import num_partitions_for
from vacansift.sources.scratch import materialize_as_parquet

_TEXT = "reading.text"
_TWICE_CLEANED_TITLE = clean_title(clean_title(_TEXT, "phrase"), "phrase")
# Per text field: SQL for the stored value, and SQL converting a `reading`'s normalized text to the stored format.
_TEXT_FIELDS = {
    "title": (
        "known.title",
        f"IF(NOT contains({_TEXT}, phrase), {_TEXT}, {_TWICE_CLEANED_TITLE})",
    ),
    "date": (
        "known.date",
        f"IF(contains({_TEXT}, string(year(known.date))), {parse_lenient_date(_TEXT)}, NULL)",
    ),
    "business": ("known.business", _TEXT),
    "location_parts": ("known.location", _TEXT),
    "salary": ("known.salary", _TEXT),
}
_VOTE_KEY = ("site_id", "day", "link")
_CANDIDATE_KEY = ("field", "selector", "take")
# Minimum z-score for a drop in agreement to be considered significant.
_SIGNIFICANCE_THRESHOLD = 3
# Approximate memory footprint of a card with all its candidates, measured in ordinary rows.
_ROWS_PER_CARD = 4


def _known_postings(documents: DataFrame) -> DataFrame:
    text_exprs = [
        f"nullif({collapse_whitespace(name)}, '') AS {name}"
        for name in ("title", "business", "salary")
    ]
    location_expr = f"nullif(nullif({collapse_whitespace('location')}, ''), '{UNSPECIFIED_LOCATION}') AS location"
    keyed = documents.selectExpr(
        f"{canonical_link('job_link')} AS link",
        *DOCUMENT_ORDER,
        f"struct(date, {location_expr}, {', '.join(text_exprs)}) AS known",
    )
    return latest_by_key(keyed, ["link"], DOCUMENT_ORDER).select("link", "known")


def _extract_candidates(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per link in each page block, with the block's extraction candidates in `readings`.

    The `cards` extracted by the current layout are included with `take` 'current' and the field name as `selector`.
    """
    day_expr = f"{utc_day('captured_at')} AS day"
    blocks = extract_blocks(pages.selectExpr("site_id", day_expr, "html"))
    links = blocks.selectExpr("site_id", "day", "readings", "inline(links)")
    discovered_candidates = with_columns(
        links,
        readings="array_append(readings, struct(selector, 'attribute' AS take, '' AS text))",
    )
    field_structs = ", ".join(
        f"struct('{name}' AS selector, 'current' AS take, concat_ws(' ', {name}) AS text)"
        for name in _TEXT_FIELDS
    )
    current_candidates = cards.selectExpr(
        "site_id", day_expr, "href", f"array({field_structs}) AS readings"
    )
    return current_candidates.unionByName(discovered_candidates.drop("selector"))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch. Re-evaluating cross-batch duplicates is cheaper than a shuffle to remove them."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _match_known_postings(
    cards: DataFrame, profiles: DataFrame, known_postings: DataFrame
) -> DataFrame:
    """Return the `cards` that link to a stored posting, with its values in `known` and their whitespace collapsed."""
    posting_lookup = materialize_as_parquet(known_postings)
    resolved = with_columns(
        join_profiles(cards, profiles), link=resolve_link("href", "site.base")
    )
    candidates, _ = split_by_key_bitmap(
        with_columns_no_pushdown(resolved, link=canonical_link("link")),
        posting_lookup,
        ["link"],
    )
    # Serialize `readings` as newline-delimited strings, which compress far better than nested rows. No value contains a newline.
    array_exprs = {
        "selector": "readings.selector",
        "take": "readings.take",
        "text": f"transform(readings.text, text -> {collapse_whitespace('text')})",
    }
    serialized_exprs = (
        rf"array_join({expr}, '\n') AS {name}" for name, expr in array_exprs.items()
    )
    serialized = candidates.selectExpr(
        *_VOTE_KEY, "site.unwanted_text AS phrase", *serialized_exprs
    )
    deduplicated = materialize_as_parquet(
        serialized.mapInArrow(_deduplicate_within_batches, serialized.schema)
    )
    num_partitions = num_partitions_for(
        deduplicated.sparkSession,
        _ROWS_PER_CARD * deduplicated.count() + posting_lookup.count(),
    )
    matched = lookup_join(deduplicated, posting_lookup, ["link"], tasks=num_partitions)
    deserialized = with_columns(
        matched, **{name: rf"split({name}, '\n')" for name in array_exprs}
    )
    return deserialized.selectExpr(
        *_VOTE_KEY,
        "known",
        "phrase",
        f"arrays_zip({', '.join(array_exprs)}) AS readings",
    )


def _compute_votes(cards: DataFrame) -> DataFrame:
    """Return one row per known posting, day, field and candidate that matches the stored value.

    A sentinel candidate with `take` 'any' matches whenever the field is known, giving the total posting count.
    """
    sentinel_candidate = "struct('' AS selector, 'any' AS take, '' AS text)"
    match_conditions = {
        "container": "reading.take IN ('any', 'current', 'element')",
        "href": "reading.take IN ('any', 'current', 'attribute')",
    }
    for name, (stored_expr, extracted_expr) in _TEXT_FIELDS.items():
        match_conditions[
            name
        ] = f"""CASE WHEN reading.take = 'any' THEN {stored_expr} IS NOT NULL
            WHEN reading.take != 'current' OR reading.selector = '{name}' THEN {stored_expr} = {extracted_expr} END"""
    field_votes_sql = ", ".join(
        rf"IF({condition}, concat_ws('\t', '{name}', reading.selector, reading.take), NULL)"
        for name, condition in match_conditions.items()
    )
    # Keep each card's votes in one newline-delimited string until after the aggregation to shuffle fewer rows.
    serialized_votes_expr = rf"concat_ws('\n', flatten(transform(array_append(readings, {sentinel_candidate}), reading -> array({field_votes_sql}))))"
    card_votes = with_columns_no_pushdown(cards, ballot=serialized_votes_expr).select(
        *_VOTE_KEY, "ballot"
    )
    posting_votes = aggregate(
        card_votes, _VOTE_KEY, ballot=r"concat_ws('\n', collect_set(ballot))"
    )
    votes = posting_votes.selectExpr(
        *_VOTE_KEY, r"explode(array_distinct(split(ballot, '\n'))) AS vote"
    )
    candidate_key_exprs = (
        f"vote[{position}] AS {name}" for position, name in enumerate(_CANDIDATE_KEY)
    )
    return with_columns(votes, vote=r"split(vote, '\t')").selectExpr(
        *_VOTE_KEY, *candidate_key_exprs
    )


def _count_votes_since_change(votes: DataFrame, min_drop: float) -> DataFrame:
    """Count each candidate's votes from `since`, the day of the most significant drop in the current layout's agreement.

    If there is no significant drop of at least `min_drop`, `since` is the first day.
    """
    daily_votes = materialize_as_parquet(
        aggregate(votes, ["site_id", "day", *_CANDIDATE_KEY], votes="count(*)")
    )
    count_exprs = {
        "voters": "max(IF(take = 'any', votes, 0))",
        "agreeing": "max(IF(take = 'current', votes, 0))",
    }
    daily_totals = aggregate(daily_votes, ["site_id", "field", "day"], **count_exprs)
    # Window partitions stay small: one row per calendar day for each site and field.
    cumulative_totals = with_columns(
        daily_totals,
        **{
            f"all_{name}": f"sum({name}) OVER (PARTITION BY site_id, field)"
            for name in count_exprs
        },
        **{
            name: f"sum({name}) OVER (PARTITION BY site_id, field ORDER BY day DESC)"
            for name in count_exprs
        },
    )
    pooled_rate = "(all_agreeing / all_voters)"
    count_before = "nullif(all_voters - voters, 0)"
    agreement_drop = f"(all_agreeing - agreeing) / {count_before} - agreeing / voters"
    standard_error = (
        f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / voters + 1 / {count_before}))"
    )
    z_scores = with_columns(
        with_columns(cumulative_totals, fall=agreement_drop),
        clarity=f"try_divide(fall, {standard_error})",
    )
    change_score = (
        f"IF(fall >= {min_drop}D AND clarity >= {_SIGNIFICANCE_THRESHOLD}, clarity, 0)"
    )
    change_point_expr = f"max_by(struct(day AS since, voters AS evidence), struct({change_score}, voters))"
    change_points = aggregate(
        z_scores, ["site_id", "field"], span=change_point_expr
    ).selectExpr("site_id", "field", "span.*")
    votes_since_change = lookup_join(
        daily_votes, change_points, ["site_id", "field"]
    ).filter("day >= since")
    return aggregate(
        votes_since_change,
        ["site_id", *_CANDIDATE_KEY, "since", "evidence"],
        votes="sum(votes)",
    )


def _build_proposals(cards: DataFrame, min_evidence: int, min_gain: float) -> DataFrame:
    field_stats = aggregate(
        _count_votes_since_change(_compute_votes(cards), min_gain),
        ["site_id", "field", "since", "evidence"],
        current="max(IF(take = 'current', votes, 0))",
        best="""min_by(struct(selector, take, votes), struct(-votes, length(selector), selector, take))
            FILTER (WHERE take NOT IN ('any', 'current'))""",
    )
    proposals = field_stats.selectExpr(
        "site_id",
        "field",
        "current / evidence AS current_agreement",
        "best.selector AS proposed_selector",
        "IF(field = 'location_parts' AND best IS NOT NULL, 'all_text', best.take) AS take",
        "coalesce(best.votes, 0) / evidence AS proposed_agreement",
        "since",
        "evidence",
    )
    should_replace = f"evidence >= {min_evidence:d} AND proposed_agreement >= current_agreement + {min_gain}D"
    return with_columns(proposals, replace=should_replace)


def _columns_with_current_selector(
    proposals: DataFrame, selector_exprs: Mapping[str, str]
) -> list[str]:
    """Return the proposal columns plus a `current_selector` expression built from the per-field `selector_exprs`."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in selector_exprs.items()
    )
    site_id, field, *other_columns = proposals.columns
    return [
        site_id,
        field,
        f"CASE field {when_clauses} END AS current_selector",
        *other_columns,
    ]


def propose_selectors(
    pages: DataFrame,
    profiles: DataFrame,
    documents: DataFrame,
    layout: Layout = JOB_CARD,
    min_evidence: int = 5,
    min_gain: float = 0.25,
) -> DataFrame:
    """Return the selector that best matches known postings for each site and field, alongside the current one.

    `take` names the extraction function in `vacansift.layouts` to use with it. `evidence` counts known
    postings once per day from `since` on, and agreement is the fraction of them that a selector extracts
    correctly. `replace` is true if the proposal meets `min_evidence` and beats the current layout by `min_gain`.
    """
    current_cards = extract_cards(
        pages.select("site_id", "captured_at", "html"), layout
    )
    cards = _match_known_postings(
        _extract_candidates(pages, current_cards), profiles, _known_postings(documents)
    )
    proposals = _build_proposals(cards, min_evidence, min_gain)
    selectors = {"container": layout.container} | {
        name: field.selector for name, field in layout.fields.items()
    }
    return proposals.selectExpr(
        *_columns_with_current_selector(
            proposals, {name: f"'{selector}'" for name, selector in selectors.items()}
        )
    )


def propose_site_selectors(
    pages: DataFrame,
    profiles: DataFrame,
    documents: DataFrame,
    layouts: DataFrame,
    min_evidence: int = 5,
    min_gain: float = 0.25,
) -> DataFrame:
    """Like `propose_selectors`, but compare against each site's latest layout, on pages captured since its `valid_from`.

    If `replace` is true, the site changed around `since` and the change is not recorded in `layouts`.
    """
    latest_layouts = materialize_as_parquet(
        latest_by_key(layouts, ["site_id"], ["valid_from", "layout_id"])
    )
    joined = lookup_join(
        pages, latest_layouts.select("site_id", "valid_from"), ["site_id"], "left"
    )
    eligible_pages = joined.filter(
        "valid_from IS NULL OR captured_at >= valid_from"
    ).select("site_id", "captured_at", "html")
    cards = _match_known_postings(
        _extract_candidates(
            eligible_pages, extract_site_cards(eligible_pages, latest_layouts)
        ),
        profiles,
        _known_postings(documents),
    )
    proposals = _build_proposals(cards, min_evidence, min_gain)
    return proposals.join(latest_layouts, "site_id", "left").selectExpr(
        *_columns_with_current_selector(proposals, SELECTOR_COLUMNS)
    )
