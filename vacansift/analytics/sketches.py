"""Sketch-based approximations: distinct link counts, landing delay percentiles and link membership."""

from pyspark.sql import DataFrame

from vacansift.functions.dates import micros_between, utc_day, week_start
from vacansift.operators.bloom import required_blocks, build_filter, probe_filter
from vacansift.operators.relational import aggregate, with_columns
from vacansift.schemas import CARD_KEY
from vacansift.sources.versioned import Table

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# The relative rank error of the percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def daily_link_sketches(sightings: DataFrame) -> DataFrame:
    """Build a bounded-size, mergeable HyperLogLog sketch of the links seen per site and UTC day."""
    with_day_df = with_columns(sightings, day=utc_day("captured_at"))
    return aggregate(
        with_day_df,
        ["site_id", "day"],
        sketch=f"hll_sketch_agg(job_link, {_HLL_PRECISION_BITS})",
    )


def distinct_links(sketches: DataFrame) -> DataFrame:
    """Estimate distinct links per site at the 'day', 'week' and 'all' grains by merging the daily sketches."""
    periods_df = sketches.selectExpr(
        "*",
        f"stack(3, 'day', day, 'week', {week_start('day')}, 'all', NULL) AS (grain, period)",
    )
    return aggregate(
        periods_df,
        ["site_id", "grain", "period"],
        period_start="coalesce(period, min(day))",
        links="hll_sketch_estimate(hll_union_agg(sketch))",
    ).drop("period")


def landing_delays(
    cards: DataFrame, pages: DataFrame, percents: tuple[int, ...] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate per-site percentiles of the delay, in seconds, from snapshot capture to landing."""
    columns = ("page_id", "site_id", "captured_at", "landed_at")
    snapshots_df = (
        cards.selectExpr(*columns).unionByName(pages.selectExpr(*columns)).distinct()
    )
    delay_seconds = f"{micros_between('captured_at', 'landed_at')} / 1e6"
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    site_delays_df = aggregate(
        snapshots_df,
        ["site_id"],
        snapshots="count(*)",
        delays=f"percentile_approx({delay_seconds}, array({fractions}), {_PERCENTILE_ACCURACY})",
    )
    stack_args = ", ".join(
        f"{percent:d}, delays[{index}]" for index, percent in enumerate(percents)
    )
    unpivoted_df = site_delays_df.selectExpr(
        "*", f"stack({len(percents)}, {stack_args}) AS (percent, delay_seconds)"
    )
    return unpivoted_df.select("site_id", "percent", "snapshots", "delay_seconds")


def write_link_bloom_filter(documents: DataFrame, path: str) -> None:
    """Write a Bloom filter of the stored links, using about three bytes per document."""
    num_blocks = required_blocks(documents.count())
    Table(documents.sparkSession, path).replace(
        build_filter(documents, "job_link", num_blocks), notes={"blocks": num_blocks}
    )


def check_known_links(sightings: DataFrame, path: str) -> DataFrame:
    """Check each sighted link against the saved Bloom filter. If `maybe_stored` is false, the link is new."""
    filter_table = Table(sightings.sparkSession, path)
    links_df = aggregate(
        sightings.select(*CARD_KEY, "job_link").distinct(),
        ["job_link"],
        sightings="count(*)",
    )
    probed_df = probe_filter(
        links_df,
        "job_link",
        filter_table.read(),
        filter_table.last_commit().notes["blocks"],
        "maybe_stored",
    )
    return probed_df.select("job_link", "maybe_stored", "sightings")
