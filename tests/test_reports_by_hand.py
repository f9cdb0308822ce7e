"""Test the reports' boundary conditions on small inputs with hand-computed expected results."""

from datetime import date
from hashlib import sha256
from math import log

import pytest

from tests.support.tables import (
    BASE_URL,
    PROFILE,
    time_at,
    make_card,
    make_document,
    frame,
    make_page,
    collect_rows,
)
from vacansift.analytics import crawls, duplicates, history, logs, market, quality
from vacansift.operators.cards import accepted_cards, validate_cards


def values(df, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, stripping the common URL prefix from links."""

    def strip_link_prefix(value):
        return value.removeprefix(f"{BASE_URL}/p/") if isinstance(value, str) else value

    rows = (
        tuple(map(strip_link_prefix, row.values()))
        for row in collect_rows(df.select(*columns or "*"))
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_run(crawl_id: int, day: float = 0, **overrides) -> dict:
    defaults = {
        "site_id": 1,
        "start_url": "/s",
        "delivery": "cards",
        "stop_reason": "finished",
        "steps_taken": 1,
    }
    return (
        {"crawl_id": crawl_id, "started_at": time_at(days=day)} | defaults | overrides
    )


def make_snapshot_cards(
    crawl_id: int, links, step_no: int = 1, **overrides
) -> list[dict]:
    """Build the cards for a single snapshot, one per link."""
    hrefs = [link and f"/p/{link}" for link in links]
    snapshot = {"crawl_id": crawl_id, "step_no": step_no} | overrides
    return [
        make_card(100 * crawl_id + step_no, position, href=href, **snapshot)
        for position, href in enumerate(hrefs)
    ]


def make_log_lines(crawl_id: int, *records: tuple[int, str]) -> list[dict]:
    # Each synthetic log record is a (seconds into the crawl, message) pair.
    lines = (
        f"{time_at(seconds=second):%Y-%m-%d %H:%M:%S} [app] INFO: {message}"
        for second, message in records
    )
    return [
        {"crawl_id": crawl_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


@pytest.fixture
def cards(spark):
    """Return a factory for raw card DataFrames that duplicates every row to simulate redelivery."""
    return lambda rows: frame(spark, "raw_cards", rows * 2)


@pytest.fixture
def checked(spark, cards):
    return lambda rows: validate_cards(
        cards(rows), frame(spark, "site_profiles", [PROFILE])
    )


@pytest.fixture
def runs(spark):
    return lambda *rows: frame(spark, "crawl_runs", list(rows))


@pytest.fixture
def stored(spark):
    """Return a factory for stored posting DataFrames with the given field values and IDs starting at 0."""
    return lambda rows: frame(
        spark,
        "stored_postings",
        [make_document(doc_id, **row) for doc_id, row in enumerate(rows)],
    )


def test_run_report_counts_each_card_once_in_total_and_once_per_error(checked):
    rows = [
        make_card(1),
        make_card(2),
        make_card(3, title="", date="soon"),
        make_card(4, date=None, href=None),
        make_card(5, site_id=9),
    ]
    assert values(crawls.run_report(checked([*rows, make_card(6, crawl_id=2)]))) == [
        (1, "broken", "all", 1, 0.25),
        (1, "broken", "no_date", 1, 0.25),
        (1, "invalid", "all", 1, 0.25),
        (1, "invalid", "invalid_date", 1, 0.25),
        (1, "invalid", "missing_title", 1, 0.25),
        (1, "saved", "all", 2, 0.5),
        (2, "saved", "all", 1, 1.0),
    ]


def test_crawl_diffs_skip_stopped_crawls_and_break_ties_by_id(checked, runs):
    rows = (
        make_snapshot_cards(5, "abc")
        + make_snapshot_cards(4, "z")
        + make_snapshot_cards(2, "bcde")
        + make_snapshot_cards(2, "bc", step_no=2)
    )
    runs_df = runs(
        make_run(5),
        make_run(4, 1, stop_reason="error"),
        make_run(2, 2),
        make_run(3, 2),
        make_run(9, 3, start_url="/other"),
    )
    assert values(crawls.crawl_diffs(accepted_cards(checked(rows)), runs_df)) == [
        (2, 5, 2, 2, 1),
        (3, 2, 0, 0, 4),
    ]


def test_crawl_completeness(spark, cards, runs):
    landed_rows = [
        row
        for crawl, step in [(1, 1), (1, 2), (2, 1), (2, 4), (3, 1)]
        for row in make_snapshot_cards(crawl, "a", step)
    ]
    pages_df = frame(
        spark,
        "result_pages",
        [make_page(1, crawl_id=4, html=""), make_page(2, crawl_id=4, step_no=2)],
    )
    runs_df = runs(
        make_run(1, steps_taken=1),
        make_run(2, steps_taken=None, stop_reason=None),
        make_run(3, stop_reason="signal"),
        make_run(4, delivery="pages", steps_taken=2),
        make_run(5, steps_taken=-1),
        make_run(6, delivery="items"),
    )
    assert values(crawls.crawl_completeness(runs_df, pages_df, cards(landed_rows))) == [
        (1, 1, 0, None, "complete"),
        (2, 4, 2, 2, "gaps"),
        (3, 1, 0, None, "stopped"),
        (4, 2, 1, 1, "gaps"),
        (5, 0, 0, None, "complete"),
    ]


def test_snapshot_overlap_across_missing_step(cards):
    rows = (
        make_snapshot_cards(1, "aab")
        + make_snapshot_cards(1, ["a", "c", "d", "e", None], 3)
        + make_snapshot_cards(1, [None], 4)
    )
    assert values(crawls.snapshot_overlap(cards(rows)).drop("crawl_id")) == [
        (1, 3, 2, 2, 2, 0.0),
        (3, 5, 4, 3, 5, 0.25),
        (4, 1, 0, 0, 5, None),
    ]


def test_posting_is_gone_only_if_full_crawl_started_strictly_after_last_seen(
    checked, runs
):
    rows = make_snapshot_cards(1, "abc", captured_at=time_at()) + make_snapshot_cards(
        2, "b", captured_at=time_at(days=2)
    )
    rows += make_snapshot_cards(
        2, "a", 2, captured_at=time_at(days=2, microseconds=-1)
    ) + make_snapshot_cards(3, "c", captured_at=time_at(days=2))
    runs_df = runs(make_run(1), make_run(2, 1, stop_reason="error"), make_run(3, 2))

    lifetimes_df = history.posting_lifetimes(
        accepted_cards(checked(rows + make_snapshot_cards(7, "d"))), runs_df
    )

    expected = [("a", 2, "gone"), ("b", 2, "unknown"), ("c", 2, "listed")]
    assert values(lifetimes_df, "job_link", "crawls", "status") == expected


def test_survival_counts_whole_days_and_keeps_censored_postings_in_risk_set(spark):
    outcomes = [
        (time_at(hours=23), "gone"),
        (time_at(days=1), "listed"),
        (time_at(days=2, seconds=-1), "gone"),
        (time_at(days=5), "gone"),
    ]
    schema = "site_id bigint, first_seen timestamp, last_seen timestamp, status string"
    lifetimes_df = spark.createDataFrame(
        [(1, time_at(), *outcome) for outcome in outcomes], schema
    )
    assert values(history.posting_survival(lifetimes_df).drop("site_id")) == [
        (0, 4, 1, 0, 0.75),
        (1, 3, 1, 1, pytest.approx(0.5)),
        (5, 1, 1, 0, 0.0),
    ]


def test_postings_as_of_uses_exclusive_cutoff(checked):
    rows = [
        make_card(9, href="/p/a", title="in time"),
        make_card(10, href="/p/a", title="at the instant"),
        make_card(1, href="/p/b"),
        make_card(2, href="/p/b", title="late", landed_at=time_at(minutes=10)),
        make_card(3, href="/p/c", landed_at=time_at(days=1)),
        make_card(11, href="/p/d"),
    ]
    as_of_df = history.postings_as_of(
        accepted_cards(checked(rows)), time_at(minutes=10)
    )
    expected = [
        ("a", "in time", "current"),
        ("b", "late", "older"),
        ("c", "cook", "unknown"),
    ]
    assert values(as_of_df, "job_link", "title", "known_then") == expected


def test_field_drift_alert_requires_fifty_cards_and_rate_below_half_baseline(cards):
    def make_daily_cards(site_id, day, count, filled_count):
        common_fields = {"site_id": site_id, "captured_at": time_at(days=day)}
        return [
            make_card(
                100 * site_id + day,
                n,
                salary="$1" if n < filled_count else " ",
                **common_fields,
            )
            for n in range(count)
        ]

    # site_id -> (baseline day, baseline cards (all with a salary), cards on day 8, cards with a salary on day 8)
    cases_by_site = {
        1: (1, 50, 50, 24),
        2: (1, 50, 50, 25),
        3: (1, 49, 50, 0),
        4: (1, 50, 49, 0),
        5: (0, 50, 50, 0),
    }
    rows = [
        row
        for site_id, (day, baseline_count, count, filled_count) in cases_by_site.items()
        for row in make_daily_cards(site_id, day, baseline_count, baseline_count)
        + make_daily_cards(site_id, 8, count, filled_count)
    ]
    drift_df = quality.field_drift(cards(rows))
    assert values(drift_df.filter("alert"), "site_id", "field", "rate", "baseline") == [
        (1, "salary", 0.48, 1.0)
    ]


@pytest.mark.parametrize(
    ("other_titles", "expected"), [(40, [(1, "NEW", 5, 0.5, 0.025)]), (39, [])]
)
def test_boilerplate_requires_five_titles_and_twenty_times_share_on_other_sites(
    cards, other_titles, expected
):
    site_titles = (
        [f"NEW t{n} NEW" for n in range(5)]
        + [f"HOT u{n}" for n in range(4)]
        + ["plain", " NEW  t0 NEW"]
    )
    other_site_titles = ["NEW v"] + [f"w{n}" for n in range(other_titles - 1)]
    rows = [
        make_card(n, title=title, site_id=1 if title in site_titles else 2)
        for n, title in enumerate(site_titles + other_site_titles)
    ]
    assert values(quality.discover_boilerplate(cards(rows))) == expected


def test_rejected_date_shapes_break_example_ties_by_lowest_value(cards):
    dates = [
        "Jun 3, 2024",
        " Jul  4, 2024",
        "3 août 2024",
        "June 3, 2024",
        " ",
        None,
        "June 31, 2024",
    ]
    shapes_df = quality.rejected_date_shapes(
        cards([make_card(n, date=text) for n, text in enumerate(dates)])
    )
    assert values(shapes_df, "shape", "cards", "spellings", "example", "last_seen") == [
        ("9 a 9999", 1, 1, "3 août 2024", time_at(minutes=2)),
        ("a 9, 9999", 2, 2, "Jul 4, 2024", time_at(minutes=1)),
        ("a 99, 9999", 1, 1, "June 31, 2024", time_at(minutes=6)),
    ]


def test_never_accepted_links_exclude_stored_accepted_and_invalid_links(
    checked, stored
):
    rows = make_snapshot_cards(
        1, ["lost", "0", "saved"], title="", business=""
    ) + make_snapshot_cards(2, ["lost"], date=None)
    rows += [*make_snapshot_cards(3, ["saved"]), make_card(href="mailto:nobody")]
    assert values(quality.never_accepted_links(checked(rows), stored([{}]))) == [
        ("lost", 2, 2, time_at(minutes=201), "missing_business,missing_title,no_date")
    ]


def test_reject_sample_takes_twenty_lowest_hashes_per_stratum(checked):
    rows = [make_card(17, n, title=None) for n in range(21)] + [
        make_card(18, date=None),
        make_card(19),
    ]
    excluded_pos = max(range(21), key=lambda n: sha256(f"17:{n}".encode()).hexdigest())
    sample = values(
        quality.reject_sample(checked(rows)), "page_id", "card_pos", "stratum_cards"
    )
    assert sample == [(17, n, 21) for n in range(21) if n != excluded_pos] + [
        (18, 0, 1)
    ]


def test_audit_store(stored):
    documents = [
        {
            "date": date(2024, 6, 3),
            "captured_at": time_at(),
            "location": " a  b ",
            "salary": "",
        },
        {"date": date(2024, 6, 3), "captured_at": time_at(microseconds=-1)},
        {"title": "", "date": None, "job_link": "/relative", "salary": "$1\xa0hourly"},
        {"job_link": f"{BASE_URL}/p/4"},
        {},
    ]
    assert values(quality.audit_store(stored(documents)), "doc_id", "findings") == [
        (1, "future_date"),
        (2, "missing_title,missing_date,invalid_link,untidy_text"),
        (3, "duplicate_link"),
        (4, "duplicate_link"),
    ]


def test_log_run_report_classifies_records_by_first_matching_prefix(spark):
    lines = make_log_lines(
        1,
        (5, "Processed and saved: {}"),
        (0, "Error processing item: harmless"),
        (9, "Error in process_items: Validation Errors: []"),
        (9, "Error in process_items: timed out"),
        (9, "Error parsing job details: no date"),
        (70, "processed and saved: in other case"),
    )
    lines += make_log_lines(2, (0, "Error in _scrape_pages: gone"))
    report_df = logs.log_run_report(frame(spark, "crawl_log", lines * 2))
    assert values(report_df) == [
        (1, 1, 1, 1, 1, 0, 1, 0.75, 70),
        (2, 0, 0, 0, 0, 1, 0, None, 0),
    ]


def test_write_is_lost_if_store_lags_by_more_than_one_hour(spark, stored):
    saves = [(3600, "0"), (3600, "1"), (10, "1"), (0, "absent")]
    lines = make_log_lines(
        1,
        *(
            (second, f"Processed and saved: {{'job_link': '{BASE_URL}/p/{n}'}}")
            for second, n in saves
        ),
    )
    documents_df = stored(
        [{"captured_at": time_at()}, {"captured_at": time_at(microseconds=-1)}, {}]
    )

    lost_writes_df = logs.lost_writes(
        logs.parse_log(frame(spark, "crawl_log", lines)), documents_df
    )

    assert values(lost_writes_df, "job_link", "problem", "saves") == [
        ("1", "behind", 2),
        ("absent", "absent", 1),
    ]


def test_search_ranks_by_idf_then_date_then_id(stored):
    titles = [
        ("cook cook", None),
        ("Cook", date(2024, 1, 1)),
        ("line-cook", None),
        ("cook", date(2024, 1, 1)),
    ]
    documents_df = stored(
        [
            {"title": title, "date": day}
            for title, day in [*titles, ("LINE", None), ("cooks", None)]
        ]
    )

    results_df = market.search_postings(documents_df, ["line cook"], per_search=4)

    line_idf = log(1 + 6 / 2)
    cook_idf = log(1 + 6 / 4)
    assert values(results_df, "rank", "job_link") == [
        (1, "2"),
        (2, "4"),
        (3, "1"),
        (4, "3"),
    ]
    assert [score for _, score in values(results_df, "rank", "score")] == pytest.approx(
        [line_idf + cook_idf, line_idf, cook_idf, cook_idf]
    )


def test_top_employers_break_ties_by_code_point_and_compute_share_of_region_total(
    stored,
):
    postings = [
        ("Émile", "x"),
        ("Zed", ""),
        ("Mill ", "cook"),
        ("MILL", "Baker"),
        ("", "x"),
    ]
    documents_df = stored(
        [{"business": business, "title": title} for business, title in postings]
        + [{"location": "?"}]
    )
    assert values(market.top_employers(documents_df, per_region=2)) == [
        ("QC", 1, "mill", 2, 0.5, "baker"),
        ("QC", 2, "zed", 1, 0.25, None),
    ]


def test_title_trends_require_ten_postings_and_compare_to_previous_calendar_month(
    stored,
):
    postings = (
        [("cook", 1)] * 2
        + [("rare", 1)] * 6
        + [("Cook", 2)] * 2
        + [("rare", 2)] * 2
        + [("rare", 3)]
    )
    postings += [("cook", 5)] * 6
    documents_df = stored(
        [{"title": title, "date": date(2024, month, 9)} for title, month in postings]
    )
    assert values(market.title_demand_trends(documents_df)) == [
        ("cook", date(2024, 1, 1), 2, 0.25, None, None),
        ("cook", date(2024, 2, 1), 2, 0.5, 0.25, 2.0),
        ("cook", date(2024, 3, 1), 0, 0.0, 0.5, 0.0),
        ("cook", date(2024, 5, 1), 6, 1.0, None, None),
    ]


def test_rollup_distinguishes_null_groups_from_subtotals(stored):
    sunday = {"date": date(2024, 6, 9), "salary": " "}
    monday = {"date": date(2024, 6, 10), "business": "DINER "}
    documents_df = stored(
        [
            sunday | {"country": "CA"},
            monday | {"country": "CA"},
            {"location": "", "salary": "$1"},
        ]
    )
    assert values(market.posting_counts_rollup(documents_df)) == [
        (0, None, None, None, 3, 1, 1),
        (1, None, None, None, 1, 1, 1),
        (1, "CA", None, None, 2, 1, 0),
        (2, None, None, None, 1, 1, 1),
        (2, "CA", "QC", None, 2, 1, 0),
        (3, None, None, date(2024, 6, 3), 1, 1, 1),
        (3, "CA", "QC", date(2024, 6, 3), 1, 1, 0),
        (3, "CA", "QC", date(2024, 6, 10), 1, 1, 0),
    ]


def test_pay_at_exactly_three_times_median_is_not_an_outlier(stored):
    salaries = [
        ("cook", n) for n in (9_999, 10_000, 29_000, 31_000, 90_000, 90_001)
    ] + [("rare", 1), ("rare", 900)]
    outliers_df = market.pay_outliers(
        stored([{"title": title, "salary": f"${n} annually"} for title, n in salaries])
    )
    assert values(outliers_df, "annual", "title_median", "direction") == [
        (9_999, 30_000, "low"),
        (90_001, 30_000, "high"),
    ]


def test_turnover_ignores_new_session_ids_rejected_cards_and_missing_steps(
    checked, runs
):
    def make_session_cards(crawl_id, links, **overrides):
        return make_snapshot_cards(
            crawl_id, [f"{link};jsessionid={crawl_id}" for link in links], **overrides
        )

    stable_rows = (
        make_session_cards(1, "abcdefghi", date="2024-06-01")
        + make_session_cards(2, "ab")
        + make_session_cards(3, "abcdefghi")
    )
    high_turnover_rows = make_session_cards(4, "abcdefghi") + make_session_cards(
        5, "abcdeWXYZ"
    )
    runs_df = runs(
        make_run(1),
        make_run(2, 1, steps_taken=2),
        make_run(3, 2),
        make_run(4, start_url="/t"),
        make_run(5, 2, start_url="/t"),
    )

    assert values(
        crawls.recrawl_intervals(
            checked(stable_rows + high_turnover_rows), runs_df
        ).drop("site_id")
    ) == [
        ("/s", 1, 2.0, 0.05, pytest.approx(2 * log(0.9) / log(0.95))),
        ("/t", 1, 2.0, 0.45, pytest.approx(2 * log(0.9) / log(0.55))),
    ]


@pytest.mark.parametrize("visits", [10, 1.25])
def test_volatile_link_parameters_flag_covarying_parameters_but_not_identifiers(
    stored, visits
):
    # The last ten jobs are reposts: they reuse an earlier job's text under a new job ID.
    job_ids = [visit % 100 for visit in range(int(100 * visits))]
    links = [
        (job_id, f"{BASE_URL}/view?sid=s{visit}&job={job_id}&ts={visit}&lang=en")
        for visit, job_id in enumerate(job_ids)
    ]
    documents_df = stored(
        [{"job_link": link, "title": f"trade {job_id % 90}"} for job_id, link in links]
    )

    volatile_flags = values(
        duplicates.volatile_link_parameters(documents_df), "parameter", "volatile"
    )

    assert volatile_flags == [
        ("job", False),
        ("lang", False),
        ("sid", True),
        ("ts", True),
    ]
