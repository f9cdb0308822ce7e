"""Crawl quality metrics: outcomes, completeness, overlap and coverage."""

from pyspark.sql import DataFrame

from vacansift.functions.dates import MICROS_PER_DAY, micros_between
from vacansift.functions.links import canonical_link
from vacansift.operators.cards import OUTCOME
from vacansift.operators.cover import greedy_cover
from vacansift.operators.joins import lookup_join
from vacansift.operators.ordered import add_window_columns
from vacansift.operators.relational import aggregate, with_columns
from vacansift.schemas import CARD_KEY
from vacansift.session import num_partitions_for
from vacansift.sources.scratch import materialize, materialize_as_parquet

SEARCH_KEY = ("site_id", "start_url")
IS_FULL_CRAWL = "delivery = 'cards' AND stop_reason = 'finished'"


def run_report(validated_cards: DataFrame) -> DataFrame:
    """Return the count and share of distinct cards per crawl and outcome, in total ('all') and by error code."""
    cards = validated_cards.selectExpr(
        *CARD_KEY, "crawl_id", f"{OUTCOME} AS outcome", "errors"
    ).distinct()
    error_codes = cards.selectExpr(
        "crawl_id",
        "outcome",
        "explode(split(concat_ws(',', 'all', errors), ',')) AS code",
    )
    counts = aggregate(error_codes, ["crawl_id", "outcome", "code"], cards="count(*)")
    # Window partitions stay small: each crawl has one row per outcome and code, regardless of its card count.
    return with_columns(
        counts,
        share="cards / sum(IF(code = 'all', cards, 0)) OVER (PARTITION BY crawl_id)",
    )


def snapshot_overlap(cards: DataFrame) -> DataFrame:
    """Return the number of new links and the share already seen in earlier steps, per crawl step."""
    num_partitions = num_partitions_for(cards.sparkSession, cards.count())
    # Repartition first: keys are nearly unique, so map-side aggregation would only use up task memory.
    group_keys = ["crawl_id", "href", "step_no"]
    distinct_cards = (
        cards.select(*CARD_KEY, *group_keys)
        .repartition(num_partitions, *group_keys)
        .distinct()
    )
    link_counts = aggregate(distinct_cards, group_keys, cards="count(*)").repartition(
        num_partitions, "crawl_id", "href"
    )
    # Each window partition has one row per step containing the link, even if it repeats within a step.
    step_counts = aggregate(
        with_columns(
            link_counts,
            is_first="step_no <=> min(step_no) OVER (PARTITION BY crawl_id, href)",
        ),
        ["crawl_id", "step_no"],
        cards="sum(cards)",
        links="count(href)",
        new_links="count_if(href IS NOT NULL AND is_first)",
    )
    running_totals = add_window_columns(
        step_counts, ["crawl_id"], ["step_no"], running={"links_so_far": "new_links"}
    )
    return with_columns(running_totals, repeat_share="1 - try_divide(new_links, links)")


def crawl_completeness(
    runs: DataFrame, pages: DataFrame, cards: DataFrame
) -> DataFrame:
    """Count the missing steps of each page or card crawl and classify it as 'gaps', 'stopped' or 'complete'."""
    crawl_key = ["crawl_id", "delivery"]
    crawls = runs.filter("delivery IN ('pages', 'cards')").select(
        *crawl_key, "steps_taken", "stop_reason"
    )
    landed_steps = (
        pages.filter("html != ''")
        .selectExpr("crawl_id", "'pages' AS delivery", "step_no")
        .unionByName(cards.selectExpr("crawl_id", "'cards' AS delivery", "step_no"))
    )
    # The first gap is either step 1 or directly after a landed step, so there is no need to enumerate all steps.
    candidate_steps = landed_steps.filter("step_no >= 1").selectExpr(
        *crawl_key,
        "stack(3, bigint(step_no), true, step_no + 1L, false, 1L, false) AS (step, landed)",
    )
    steps = aggregate(candidate_steps, [*crawl_key, "step"], landed="bool_or(landed)")
    step_stats = aggregate(
        lookup_join(steps, crawls, crawl_key),
        ["crawl_id"],
        last_step="int(max(IF(landed, step, NULL)))",
        arrived="count_if(landed AND step <= coalesce(steps_taken, step))",
        first_gap="min(IF(landed, NULL, step))",
    )
    crawl_stats = with_columns(
        crawls.join(step_stats, "crawl_id", "left"),
        expected="greatest(coalesce(steps_taken, last_step), 0)",
    )
    return with_columns(
        crawl_stats, missing="int(expected - coalesce(arrived, 0))"
    ).selectExpr(
        "crawl_id",
        "expected",
        "missing",
        "int(IF(missing > 0, coalesce(first_gap, 1), NULL)) AS first_missing",
        """CASE WHEN missing > 0 THEN 'gaps' WHEN stop_reason = 'finished' THEN 'complete'
            ELSE 'stopped' END AS status""",
    )


def _distinct_crawl_links(sightings: DataFrame) -> DataFrame:
    return sightings.select("crawl_id", "job_link").distinct()


def crawl_diffs(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the links added, kept and removed between consecutive full crawls of the same search."""
    full_crawls = runs.filter(IS_FULL_CRAWL).select(
        *SEARCH_KEY, "started_at", "crawl_id"
    )
    with_previous = add_window_columns(
        full_crawls,
        SEARCH_KEY,
        ["started_at", "crawl_id"],
        previous={"previous_crawl_id": "crawl_id"},
    )
    crawl_pairs = materialize_as_parquet(
        with_previous.filter("previous_crawl_id IS NOT NULL").select(
            "crawl_id", "previous_crawl_id"
        )
    )

    # Emit each link twice: for its own crawl's diff and as the baseline for the next crawl's diff.
    next_crawls = crawl_pairs.selectExpr(
        "previous_crawl_id AS crawl_id", "crawl_id AS next_crawl_id"
    )
    stacked_links = lookup_join(
        _distinct_crawl_links(sightings), next_crawls, ["crawl_id"], "left"
    ).selectExpr(
        "job_link", "stack(2, crawl_id, true, next_crawl_id, false) AS (crawl_id, own)"
    )
    link_presence = aggregate(
        stacked_links,
        ["crawl_id", "job_link"],
        now="bool_or(own)",
        earlier="bool_or(NOT own)",
    )
    counts = aggregate(
        link_presence,
        ["crawl_id"],
        added="count_if(NOT earlier)",
        kept="count_if(now AND earlier)",
        removed="count_if(NOT now)",
    )
    return crawl_pairs.join(counts, "crawl_id", "left").fillna(
        0, ["added", "kept", "removed"]
    )


def covering_searches(
    sightings: DataFrame, runs: DataFrame, searches_per_site: int = 10
) -> DataFrame:
    """Select the start URLs that together cover the most postings per site, using greedy set cover."""
    search_links = lookup_join(
        _distinct_crawl_links(sightings),
        runs.select("crawl_id", *SEARCH_KEY),
        ["crawl_id"],
    )
    set_members = search_links.selectExpr(
        "site_id AS group_id", "start_url AS name", "job_link AS element"
    )
    set_members = materialize(set_members.distinct())
    set_sizes = aggregate(set_members, ["group_id", "name"], links="count(*)")
    return lookup_join(
        set_sizes, greedy_cover(set_members, searches_per_site), ["group_id", "name"]
    ).selectExpr(
        "group_id AS site_id",
        "pick AS round",
        "name AS start_url",
        "links",
        "gain AS new_links",
        "sum(gain) OVER (PARTITION BY group_id ORDER BY pick) AS covered",
    )


def recrawl_intervals(
    validated_cards: DataFrame, runs: DataFrame, tolerated_share: float = 0.1
) -> DataFrame:
    """Estimate each search's turnover and the number of days until `tolerated_share` of its postings are new.

    A posting should not count as new because its session id changed, it was previously rejected, or it
    was on a lost snapshot. The comparison therefore uses the canonical links of all `validated_cards`,
    including rejected ones, and only full crawls with no missing steps.

    Postings are assumed to be replaced at a constant rate, so the overlap between two crawls decays
    exponentially with the time between them. Additive smoothing (0.5 on both the added and kept counts)
    keeps the rate finite and positive for very short result lists.
    """
    expected_steps = runs.select("crawl_id", "steps_taken")
    landed_steps = lookup_join(
        validated_cards.select("crawl_id", "step_no").distinct(),
        expected_steps,
        ["crawl_id"],
    )
    step_counts = aggregate(
        landed_steps.filter("step_no BETWEEN 1 AND steps_taken"),
        ["crawl_id"],
        steps_taken="int(count(*))",
    )
    links = validated_cards.filter("job_link IS NOT NULL").selectExpr(
        "crawl_id", f"{canonical_link('job_link')} AS job_link"
    )
    diffs = crawl_diffs(
        links, runs.join(step_counts, ["crawl_id", "steps_taken"], "left_semi")
    )

    previous_starts = runs.selectExpr(
        "crawl_id AS previous_crawl_id", "started_at AS previous_start"
    )
    crawl_pairs = diffs.join(runs, "crawl_id").join(
        previous_starts, "previous_crawl_id"
    )
    with_gap_days = with_columns(
        crawl_pairs,
        gap_days=f"{micros_between('previous_start', 'started_at')} / {MICROS_PER_DAY}",
    )
    search_stats = aggregate(
        with_gap_days.filter("gap_days > 0 AND added + kept > 0"),
        SEARCH_KEY,
        comparisons="count(*)",
        current_days="avg(gap_days)",
        new_share="(sum(added) + 0.5D) / (sum(added + kept) + 1)",
    )
    return with_columns(
        search_stats,
        advised_days=f"current_days * ln(1 - {tolerated_share}D) / ln(1 - new_share)",
    )
