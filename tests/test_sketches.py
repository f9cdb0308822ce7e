"""Check that the approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import UTC, timedelta
from math import ceil, floor

from tests.support.tables import read_rows, collect_rows, run_duckdb
from vacansift.analytics import quality, sketches
from vacansift.plans import monitoring, postings
from vacansift.plans.sql import duckdb_sql


def test_distinct_links(spark, data_dir):
    links, first_day = defaultdict(set), {}
    for row in sorted(
        run_duckdb(data_dir, duckdb_sql("normalize_postings")),
        key=lambda row: row["captured_at"],
    ):
        day = row["captured_at"].astimezone(UTC).date()
        periods = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "all": first_day.setdefault(row["site_id"], day),
        }
        for grain, start in periods.items():
            links[row["site_id"], grain, start].add(row["job_link"])

    estimates = monitoring.approx_distinct_links(spark, data_dir).collect()

    assert sorted(row[:3] for row in estimates) == sorted(links)
    assert all(
        abs(row.links - len(links[row[:3]])) <= max(2, 0.05 * len(links[row[:3]]))
        for row in estimates
    )


def test_landing_delays(spark, data_dir):
    rows = read_rows(data_dir, "raw_cards") + read_rows(data_dir, "result_pages")
    delays = defaultdict(list)
    for _, site, captured_at, landed_at in {
        (r["page_id"], r["site_id"], r["captured_at"], r["landed_at"]) for r in rows
    }:
        delays[site].append((landed_at - captured_at).total_seconds())

    percentiles = monitoring.approx_landing_delays(spark, data_dir).collect()

    assert sorted(row[:2] for row in percentiles) == [
        (site, p) for site in sorted(delays) for p in (50, 90, 95, 99)
    ]
    for site, percentile, snapshot_count, seconds in percentiles:
        sorted_delays = sorted(delays[site])
        min_rank = max(1, floor((percentile / 100 - 0.005) * len(sorted_delays)))
        max_rank = min(
            len(sorted_delays), ceil((percentile / 100 + 0.005) * len(sorted_delays))
        )
        assert snapshot_count == len(sorted_delays)
        assert sorted_delays[min_rank - 1] <= seconds <= sorted_delays[max_rank - 1]


def test_frequent_links_finds_heavy_hitters_in_long_tailed_data(spark):
    href_expr = "CASE WHEN id % 1000 = 0 THEN '' WHEN id % 1500 = 1 THEN 'rarer' ELSE string(id) END AS href"
    assert quality.frequent_links(
        spark.range(200_000).selectExpr(href_expr)
    ).collect() == [("", 200, 200_000)]


def test_known_link_filter(spark, data_dir):
    stored_links = {row["job_link"] for row in read_rows(data_dir, "stored_postings")}
    sighting_counts = Counter(
        row["job_link"] for row in run_duckdb(data_dir, duckdb_sql("sightings"))
    )

    results = monitoring.known_link_filter(spark, data_dir).collect()

    maybe_stored_links = {row.job_link for row in results if row.maybe_stored}
    assert sorted((row.job_link, row.sightings) for row in results) == sorted(
        sighting_counts.items()
    )
    assert stored_links & sighting_counts.keys() <= maybe_stored_links
    assert (
        len(maybe_stored_links - stored_links)
        <= 0.01 * len(sighting_counts.keys() - stored_links) + 3
    )


def test_link_bloom_filter_uses_under_four_bytes_per_document(spark, tmp_path):
    sketches.write_link_bloom_filter(
        spark.range(500_000).selectExpr("concat('/p/', id) AS job_link"), str(tmp_path)
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        < 4 * 500_000
    )


def test_near_duplicates_have_no_false_positives_and_high_recall(spark, data_dir):
    true_pairs = run_duckdb(data_dir, duckdb_sql("similar_wordings"))

    actual_pairs = collect_rows(postings.near_duplicate_postings(spark, data_dir))

    assert true_pairs
    assert all(pair in true_pairs for pair in actual_pairs)
    assert (
        len({tuple(pair.values()) for pair in actual_pairs})
        == len(actual_pairs)
        >= 0.95 * len(true_pairs)
    )
