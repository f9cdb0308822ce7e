"""Data quality reports on ingestion losses, their causes, and invalid stored documents."""

from pyspark.sql import DataFrame

from vacansift.functions.dates import date_shape, parse_long_date, utc_day
from vacansift.functions.links import link_error_code
from vacansift.functions.syntax import join_matching_codes
from vacansift.functions.text import collapse_whitespace, is_blank, is_empty
from vacansift.layouts import JOB_CARD, Layout, nested_text
from vacansift.operators.cards import rejected_cards
from vacansift.operators.extraction import extract_cards
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    top_per_group,
)
from vacansift.schemas import CARD_KEY, REQUIRED_FIELDS
from vacansift.sources.scratch import materialize

_SINGLE_TEXT_FIELDS = ("title", "date", "business", "salary")


def never_accepted_links(validated_cards: DataFrame, documents: DataFrame) -> DataFrame:
    """Find valid links that are missing from the store and have only rejected cards, with their error codes."""
    with_link_df = validated_cards.filter("job_link IS NOT NULL")
    # Null out the details of accepted cards so that they deduplicate to one row per link before the shuffle.
    detail_exprs = [
        f"IF(errors IS NULL, NULL, {name}) AS {name}"
        for name in (*CARD_KEY, "crawl_id", "captured_at")
    ]
    outcomes_df = with_link_df.selectExpr("job_link", "errors", *detail_exprs)
    outcomes_df = outcomes_df.unionByName(
        documents.select("job_link"), allowMissingColumns=True
    ).distinct()
    error_codes = "array_distinct(split(array_join(collect_set(errors), ','), ','))"
    links_df = aggregate(
        outcomes_df,
        ["job_link"],
        cards="count(*)",
        crawls="count(DISTINCT crawl_id)",
        last_seen="max(captured_at)",
        codes=f"array_join(sort_array({error_codes}), ',')",
        kept="bool_or(errors IS NULL)",
    )
    # A single IF prevents predicate pushdown below the aggregate, so only the few lost links are validated.
    return links_df.filter(
        f"IF(kept, false, {link_error_code('job_link')} IS NULL)"
    ).drop("kept")


def reject_sample(validated_cards: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Return a deterministic sample of rejected cards, stratified by site and error combination."""
    stratum_keys = ["site_id", "errors"]
    columns = [*CARD_KEY, *stratum_keys, "title", "date", "business", "href"]
    rejected_df = materialize(
        rejected_cards(validated_cards).selectExpr(*columns).distinct()
    )
    sample_df = top_per_group(
        with_columns(rejected_df, lot="sha2(concat(page_id, ':', card_pos), 256)"),
        stratum_keys,
        "lot",
        per_stratum,
    )
    stratum_sizes_df = aggregate(rejected_df, stratum_keys, stratum_cards="count(*)")
    return sample_df.join(stratum_sizes_df, stratum_keys).selectExpr(
        *columns, "stratum_cards"
    )


def rejected_date_shapes(cards: DataFrame) -> DataFrame:
    """Group dates that fail validation by site and format, with the most frequent example of each."""
    dates_df = with_columns_no_pushdown(
        cards.select(*CARD_KEY, "site_id", "captured_at", "date"),
        date=collapse_whitespace("date"),
    )
    invalid_df = dates_df.filter(
        f"date != '' AND {parse_long_date('date')} IS NULL"
    ).distinct()
    date_counts_df = aggregate(
        invalid_df,
        ["site_id", "date"],
        cards="count(*)",
        first_seen="min(captured_at)",
        last_seen="max(captured_at)",
    )
    return aggregate(
        with_columns(date_counts_df, shape=date_shape("date")),
        ["site_id", "shape"],
        cards="sum(cards)",
        spellings="count(*)",
        example="min_by(date, struct(-cards, date))",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )


def field_drift(
    cards: DataFrame, min_cards: int = 50, alert_ratio: float = 0.5
) -> DataFrame:
    """Compute each field's daily rate of usable values per site, flagging drops against the previous 7 days."""
    usable_conditions = {
        **{
            name: f"NOT {is_blank(name)}"
            for name in ("title", "business", "salary", "href")
        },
        "date": f"{parse_long_date(collapse_whitespace('date'))} IS NOT NULL",
        "location": "NOT " + is_blank("array_join(location_parts, '')"),
    }
    flag_exprs = [
        f"{condition} AS {name}" for name, condition in usable_conditions.items()
    ]
    flagged_df = cards.selectExpr(
        *CARD_KEY, "site_id", f"{utc_day('captured_at')} AS day", *flag_exprs
    ).distinct()
    daily_counts_df = aggregate(
        flagged_df,
        ["site_id", "day"],
        cards="count(*)",
        **{name: f"count_if({name})" for name in usable_conditions},
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in usable_conditions)
    unpivoted_df = daily_counts_df.selectExpr(
        "site_id",
        "day",
        "cards",
        f"stack({len(usable_conditions)}, {stack_args}) AS (field, usable)",
    )

    baseline_window = "PARTITION BY site_id, field ORDER BY unix_date(day) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING"
    rates_df = with_columns(
        unpivoted_df,
        rate="usable / cards",
        baseline=f"sum(usable) OVER ({baseline_window}) / sum(cards) OVER ({baseline_window})",
        week_cards=f"coalesce(sum(cards) OVER ({baseline_window}), 0)",
    )
    alert_expr = f"coalesce(least(cards, week_cards) >= {min_cards:d} AND rate < baseline * {alert_ratio}D, false)"
    return rates_df.selectExpr(
        "site_id",
        "day",
        "field",
        "cards",
        "usable",
        "rate",
        "baseline",
        f"{alert_expr} AS alert",
    )


def hidden_field_values(pages: DataFrame, layout: Layout = JOB_CARD) -> DataFrame:
    """Find card values that extraction misses because they are nested or follow a blank text node."""
    fields = {name: layout.fields[name] for name in _SINGLE_TEXT_FIELDS}
    diagnostic_layout = Layout(
        layout.container,
        fields
        | {f"{name}_nodes": nested_text(fields[name].selector) for name in fields},
    )
    cards_df = extract_cards(
        pages.select("page_id", "site_id", "html"), diagnostic_layout
    )
    stack_args = ", ".join(f"'{name}', {name}, {name}_nodes" for name in fields)
    unpivoted_df = cards_df.selectExpr(
        *CARD_KEY,
        "site_id",
        f"stack({len(fields)}, {stack_args}) AS (field, value, nodes)",
    )
    missed_df = unpivoted_df.filter(is_blank("value")).selectExpr(
        *CARD_KEY,
        "field",
        "site_id",
        "IF(value IS NULL, 'nested_only', 'blank_first') AS cause",
        collapse_whitespace("array_join(nodes, ' ')") + " AS full_text",
    )
    return missed_df.filter("full_text != ''").distinct()


def discover_boilerplate(
    cards: DataFrame,
    max_words: int = 4,
    min_titles: int = 5,
    min_share: float = 0.02,
    min_lift: int = 20,
) -> DataFrame:
    """Find word n-grams that are frequent in one site's distinct titles and rare across the other sites."""
    titles_df = (
        with_columns_no_pushdown(
            cards.select("site_id", "title"), title=collapse_whitespace("title")
        )
        .filter("title != ''")
        .distinct()
    )
    site_totals_df = aggregate(titles_df, ["site_id"], site_titles="count(*)")
    total_titles = site_totals_df.selectExpr("sum(site_titles)").scalar()

    ngram_exprs = ", ".join(
        f"regexp_extract_all(title, '(?<![^ ])(?=([^ ]++(?: [^ ]++){{{extra_words}}}))[^ ]++', 1)"
        for extra_words in range(max_words)
    )
    phrases_df = titles_df.selectExpr(
        "site_id", f"explode(array_distinct(concat({ngram_exprs}))) AS phrase"
    )
    counts_df = aggregate(phrases_df, ["site_id", "phrase"], titles="count(*)")
    # Each window partition has at most one row per site, so frequent phrases do not cause skew.
    counts_df = with_columns(
        counts_df, elsewhere="sum(titles) OVER (PARTITION BY phrase) - titles"
    )
    with_totals_df = lookup_join(
        counts_df.filter(f"titles >= {min_titles:d}"), site_totals_df, ["site_id"]
    ).withColumn("all_titles", total_titles)
    shares_df = with_columns(
        with_totals_df,
        share="titles / site_titles",
        other_share="coalesce(try_divide(elsewhere, all_titles - site_titles), 0)",
    )
    # Compare lift using integer arithmetic so that rounding cannot drop a phrase exactly at the threshold.
    meets_min_lift = f"""CAST(titles AS decimal(18)) * (all_titles - site_titles)
        >= CAST(elsewhere * {min_lift:d} AS decimal(18)) * site_titles"""
    boilerplate_df = shares_df.filter(f"share >= {min_share}D AND {meets_min_lift}")
    return boilerplate_df.select("site_id", "phrase", "titles", "share", "other_share")


def frequent_links(cards: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return exact counts for raw links that appear on at least 1 / `one_in` of the cards with a link."""
    counts_df = aggregate(cards.filter("href IS NOT NULL"), ["href"], cards="count(*)")
    total = cards.selectExpr("count(href)").scalar()
    return counts_df.withColumn("total", total).filter(f"cards * {one_in:d} >= total")


def audit_store(documents: DataFrame) -> DataFrame:
    """Return stored documents that violate the current validation rules, with all findings for each."""
    duplicate_links_df = aggregate(documents, ["job_link"], copies="count(*)").filter(
        "copies > 1"
    )
    findings_expr = join_matching_codes(
        {
            **{
                f"missing_{name}": is_empty(f"string({name})")
                for name in REQUIRED_FIELDS
            },
            "invalid_link": f"job_link != '' AND {link_error_code('job_link')} IS NOT NULL",
            "untidy_text": " OR ".join(
                f"{name} != {collapse_whitespace(name)}"
                for name in ("title", "business", "salary")
            ),
            "future_date": f"date > {utc_day('captured_at')}",
            "duplicate_link": "copies IS NOT NULL",
        }
    )
    audited_df = with_columns_no_pushdown(
        lookup_join(documents, duplicate_links_df, ["job_link"], "left"),
        findings=findings_expr,
    )
    return audited_df.filter("findings IS NOT NULL").select(
        "doc_id", "job_link", "findings"
    )
