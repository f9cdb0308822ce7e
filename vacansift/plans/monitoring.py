"""Monitoring queries for crawls and ingestion: coverage, data loss, drift and logs."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.analytics import crawls, logs, quality, sketches
from vacansift.plans.inputs import (
    checked_cards,
    documents,
    output,
    sightings,
    write_and_reload,
)
from vacansift.sources.tables import load


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved, broken and invalid cards and the occurrences of each error per crawl."""
    return write_and_reload(crawls.run_report(checked_cards(spark, data_dir)), "report")


def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each 'show more' snapshot and the earlier steps of its crawl."""
    return crawls.snapshot_overlap(load(spark, data_dir, "raw_cards"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify crawls that need a rerun because they stopped early or are missing snapshots."""
    runs, pages, cards = (
        load(spark, data_dir, name)
        for name in ("crawl_runs", "result_pages", "raw_cards")
    )
    return crawls.crawl_completeness(runs, pages, cards)


def crawl_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings added, retained and removed between two full crawls of a search."""
    return crawls.crawl_diffs(
        sightings(spark, data_dir), load(spark, data_dir, "crawl_runs")
    )


def recrawl_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a crawl interval for each search based on its posting churn rate."""
    return crawls.recrawl_intervals(
        checked_cards(spark, data_dir), load(spark, data_dir, "crawl_runs")
    )


def covering_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten start URLs per site that together cover the most postings."""
    return crawls.covering_searches(
        sightings(spark, data_dir), load(spark, data_dir, "crawl_runs")
    )


def never_accepted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawled postings that always failed validation and were never stored."""
    return quality.never_accepted_links(
        checked_cards(spark, data_dir), documents(spark, data_dir)
    )


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 rejected cards per site and error combination."""
    return quality.reject_sample(checked_cards(spark, data_dir))


def rejected_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date formats that fail validation for each site."""
    return quality.rejected_date_shapes(load(spark, data_dir, "raw_cards"))


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of usable values per site, day and field, and flag sudden drops."""
    return quality.field_drift(load(spark, data_dir, "raw_cards"))


def hidden_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card values that extraction misses because of leading whitespace or nested elements."""
    return quality.hidden_field_values(load(spark, data_dir, "result_pages"))


def discover_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate boilerplate phrases in each site's job titles."""
    return quality.discover_boilerplate(load(spark, data_dir, "raw_cards"))


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored documents that violate any current validation rule."""
    return quality.audit_store(documents(spark, data_dir))


def parse_crawl_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crawler logs into structured records, reassembling multi-line messages."""
    return write_and_reload(
        logs.parse_log(load(spark, data_dir, "crawl_log")), "records"
    )


def log_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the outcome counts of past crawls from their logs."""
    return logs.log_run_report(load(spark, data_dir, "crawl_log"))


def lost_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that were logged as saved but are missing or stale in the store."""
    return logs.lost_writes(
        logs.parse_log(load(spark, data_dir, "crawl_log")), documents(spark, data_dir)
    )


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's distinct posting count per day, per week and overall."""
    return sketches.distinct_links(
        write_and_reload(
            sketches.daily_link_sketches(sightings(spark, data_dir)), "sketches"
        )
    )


def approx_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's snapshot arrival delay, to decide how long loads should wait for late data."""
    return sketches.landing_delays(
        load(spark, data_dir, "raw_cards"), load(spark, data_dir, "result_pages")
    )


def frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sponsored and placeholder links that appear on at least 0.1% of cards."""
    return quality.frequent_links(load(spark, data_dir, "raw_cards"))


def known_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each observed link against a Bloom filter of the stored links. False positives are possible."""
    bloom_filter_path = output(spark, "summary")
    sketches.write_link_bloom_filter(documents(spark, data_dir), bloom_filter_path)
    return sketches.check_known_links(sightings(spark, data_dir), bloom_filter_path)
