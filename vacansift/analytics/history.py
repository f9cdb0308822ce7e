"""Reconstruct the posting history that upserts overwrite: versions, changes, snapshots and lifetimes.

`sightings` is the output of `accepted_cards` and may contain duplicate rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vacansift.analytics.crawls import IS_FULL_CRAWL, SEARCH_KEY
from vacansift.functions.dates import MICROS_PER_DAY, micros_between
from vacansift.functions.syntax import struct_of
from vacansift.operators.joins import lookup_join
from vacansift.operators.ordered import collapse_runs, find_value_changes
from vacansift.operators.relational import aggregate, with_columns, latest_by_key
from vacansift.schemas import CARD_ORDER, CONTENT_FIELDS
from vacansift.sources.scratch import materialize, materialize_as_parquet


def _select_content_columns(sightings: DataFrame) -> DataFrame:
    return sightings.selectExpr("job_link", *CARD_ORDER, *CONTENT_FIELDS)


def posting_versions(sightings: DataFrame) -> DataFrame:
    """Return every version of each posting with its validity interval (SCD Type 2).

    A version is a run of consecutive sightings with equal content, so reverting to earlier values starts a new one.
    """
    return collapse_runs(
        _select_content_columns(sightings), ["job_link"], CARD_ORDER, CONTENT_FIELDS
    ).selectExpr(
        "job_link",
        "int(run_no) AS version",
        *CONTENT_FIELDS,
        "run_start AS valid_from",
        "run_end AS valid_to",
        "run_rows AS sightings",
    )


def field_changes(sightings: DataFrame) -> DataFrame:
    """Return one row per field changed since the previous sighting, labelled 'erased', 'filled' or 'edited'."""
    changes = find_value_changes(
        _select_content_columns(sightings), ["job_link"], CARD_ORDER, CONTENT_FIELDS
    )
    stack_args = ", ".join(
        f"'{name}', string(before.{name}), string({name})" for name in CONTENT_FIELDS
    )
    unpivoted = changes.selectExpr(
        "job_link",
        *CARD_ORDER,
        f"stack({len(CONTENT_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
    )
    change_type_expr = "CASE WHEN new_value IS NULL THEN 'erased' WHEN old_value IS NULL THEN 'filled' ELSE 'edited' END"
    return unpivoted.filter("old_value IS DISTINCT FROM new_value").selectExpr(
        "page_id",
        "card_pos",
        "field",
        "job_link",
        "captured_at",
        "old_value",
        "new_value",
        f"{change_type_expr} AS kind",
    )


def postings_as_of(sightings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each posting captured before the timezone-aware timestamp `as_of`.

    `known_then` shows what was available to the store at that time: 'current' if the latest sighting
    had landed, 'older' if only earlier ones had, and 'unknown' otherwise.
    """
    prior_sightings = sightings.filter(F.col("captured_at") < as_of).withColumn(
        "landed", F.col("landed_at") < as_of
    )
    contents = prior_sightings.selectExpr(
        "job_link", *CARD_ORDER, *CONTENT_FIELDS, "landed"
    )
    known_then_expr = "CASE WHEN landed THEN 'current' WHEN any_landed THEN 'older' ELSE 'unknown' END"
    return latest_by_key(
        contents, ["job_link"], CARD_ORDER, any_landed="bool_or(landed)"
    ).selectExpr(
        "job_link", *CONTENT_FIELDS, "captured_at", f"{known_then_expr} AS known_then"
    )


def posting_lifetimes(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each posting's first and last seen timestamps and its listing status.

    The status is 'listed' if the posting appears in the latest full crawl of any search, and 'gone' if
    every search that returned it has been fully crawled since it was last seen. Otherwise it is 'unknown'.
    """
    last_full_crawls = aggregate(
        runs.filter(IS_FULL_CRAWL),
        SEARCH_KEY,
        last_full="max(struct(started_at, crawl_id))",
    )
    crawls = materialize_as_parquet(
        lookup_join(
            runs.select("crawl_id", *SEARCH_KEY), last_full_crawls, SEARCH_KEY, "left"
        )
    )
    per_crawl = aggregate(
        sightings,
        ["job_link", "crawl_id"],
        first_seen="min(captured_at)",
        latest=f"max({struct_of([*CARD_ORDER, 'site_id'])})",
    )
    per_search = aggregate(
        lookup_join(materialize(per_crawl), crawls, ["crawl_id"]),
        ["job_link", *SEARCH_KEY],
        first_seen="min(first_seen)",
        latest="max(latest)",
        crawls="count(*)",
        listed="bool_or(crawl_id <=> last_full.crawl_id)",
        checked_at="max(last_full.started_at)",
    )
    status_expr = """CASE WHEN bool_or(listed) THEN 'listed'
        WHEN every(checked_at IS NOT NULL) AND min(checked_at) > max(latest).captured_at THEN 'gone'
        ELSE 'unknown' END"""
    return aggregate(
        per_search,
        ["job_link"],
        site_id="max(latest).site_id",
        first_seen="min(first_seen)",
        last_seen="max(latest).captured_at",
        crawls="sum(crawls)",
        searches="count(*)",
        status=status_expr,
    )


def posting_survival(lifetimes: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier curve of whole days listed per site. Postings not marked 'gone' are right-censored."""
    durations = with_columns(
        lifetimes,
        days=f"int({micros_between('first_seen', 'last_seen')} DIV {MICROS_PER_DAY})",
    )
    counts = aggregate(
        durations,
        ["site_id", "days"],
        ended="count_if(status = 'gone')",
        censored="count_if(status != 'gone')",
    )
    at_risk_expr = "sum(ended + censored) OVER (PARTITION BY site_id ORDER BY days DESC) AS at_risk"
    survival = F.product(F.expr("1 - ended / at_risk")).over(
        Window.partitionBy("site_id").orderBy("days")
    )
    return counts.selectExpr(
        "site_id", "days", at_risk_expr, "ended", "censored"
    ).withColumn("survival", survival)
