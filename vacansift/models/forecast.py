"""Forecast the daily number of new postings per source.

A forecast is the weekly volume multiplied by the weekday's share. Both are fitted on the source's full
history with exponentially decaying weights. The volume follows a linear trend, shrunk according to its
goodness of fit, and the weekday shares of small sources are shrunk towards the pooled shares of all sources.
"""

from datetime import date

from pyspark.sql import DataFrame

from vacansift.analytics.market import current_postings
from vacansift.models.training import EvaluationResult, report_metrics
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import aggregate, with_columns, union_all
from vacansift.sources.scratch import materialize

# Decay half-lives in weeks. Volume drifts faster than day-of-week seasonality.
_VOLUME_HALF_LIFE, _RHYTHM_HALF_LIFE = 2, 12
# A source is active once it reaches this cumulative share of its postings, so outlier dates do not start its series.
_MIN_ACTIVE_SHARE = 0.02
_BASELINE_DAYS = 28
# Prior weight of the pooled weekday shares, as a pseudo-count of postings per source.
_POOLED_WEIGHT = 2_000


def _daily_counts(
    documents: DataFrame, start: date, horizon_days: int, min_postings: int
) -> DataFrame:
    """Count postings by source and `ahead` (days since `start`), zero-filling missing days for active sources."""
    postings = current_postings(documents, "source", "date").filter(
        "source IS NOT NULL AND date IS NOT NULL"
    )
    dated = with_columns(
        postings, ahead=f"datediff(date, DATE '{start:%Y-%m-%d}')"
    ).filter(f"ahead < {horizon_days:d}")
    counts = materialize(aggregate(dated, ["source", "ahead"], postings="count(*)"))
    # Window partitions stay small: each source has at most one row per calendar day.
    history = with_columns(
        counts.filter("ahead < 0"),
        so_far="sum(postings) OVER (PARTITION BY source ORDER BY ahead)",
        total="sum(postings) OVER (PARTITION BY source)",
    )
    active_days = history.filter(
        f"total >= {min_postings:d} AND so_far >= {_MIN_ACTIVE_SHARE}D * total"
    )
    date_spine = aggregate(
        active_days, ["source"], first="int(7 * floor(min(ahead) / 7))"
    ).selectExpr(
        "source",
        f"explode(sequence(first, {horizon_days - 1})) AS ahead",
        "0L AS postings",
        "true AS kept",
    )
    daily = aggregate(
        union_all(counts, date_spine),
        ["source", "ahead"],
        postings="sum(postings)",
        kept="max(kept)",
    )
    return (
        with_columns(daily, kept="max(kept) OVER (PARTITION BY source)")
        .filter("kept")
        .selectExpr(
            "source",
            "ahead",
            "floor(ahead / 7) AS week",
            "pmod(ahead, 7) AS weekday",
            "postings",
        )
    )


def _fit_weekly_trend(history: DataFrame) -> DataFrame:
    """Fit a weighted linear trend to each source's weekly totals, shrinking the slope by the adjusted R-squared."""
    weekly_totals = aggregate(
        history,
        ["source", "week"],
        volume="sum(postings)",
        recent=f"sum(IF(ahead >= -{_BASELINE_DAYS}, postings, 0))",
    )

    def weighted_mean(expr: str) -> str:
        return f"sum(weight * {expr}) / sum(weight)"

    moments = aggregate(
        with_columns(weekly_totals, weight=f"pow(2, week / {_VOLUME_HALF_LIFE})"),
        ["source"],
        level=weighted_mean("volume"),
        centre=weighted_mean("week"),
        covariance=f"{weighted_mean('volume * week')} - {weighted_mean('volume')} * {weighted_mean('week')}",
        week_variance=f"{weighted_mean('week * week')} - pow({weighted_mean('week')}, 2)",
        volume_variance=f"{weighted_mean('volume * volume')} - pow({weighted_mean('volume')}, 2)",
        weeks="pow(sum(weight), 2) / sum(weight * weight)",
        baseline=f"sum(recent) / {_BASELINE_DAYS}",
    )
    unexplained_fraction = "greatest(1 - try_divide(covariance * covariance, week_variance * volume_variance), 0)"
    adjusted_r2 = f"IF(weeks > 2, greatest(1 - {unexplained_fraction} * (weeks - 1) / (weeks - 2), 0), 0)"
    return with_columns(
        moments,
        slope=f"coalesce(try_divide(covariance, week_variance) * {adjusted_r2}, 0)",
    )


def _weekday_shares(history: DataFrame) -> DataFrame:
    """Estimate each weekday's `share` of weekly postings per source."""
    decayed_sum = f"sum(postings * pow(2, week / {_RHYTHM_HALF_LIFE}))"
    weekday_totals = aggregate(history, ["source", "weekday"], postings=decayed_sum)
    pooled = lookup_join(
        weekday_totals,
        aggregate(history, ["weekday"], pooled=f"{decayed_sum} + 1"),
        ["weekday"],
    )
    window = "OVER (PARTITION BY source)"
    share = f"(postings + {_POOLED_WEIGHT} * pooled / sum(pooled) {window}) / (sum(postings) {window} + {_POOLED_WEIGHT})"
    return pooled.selectExpr("source", "weekday", f"{share} AS share")


def forecast_daily_postings(
    documents: DataFrame,
    start: date,
    output_dir: str,
    horizon_days: int = 14,
    min_postings: int = 100,
) -> EvaluationResult:
    """Forecast `horizon_days` days from `start` using only earlier postings, and include the `actual` counts.

    The metrics compare the mean absolute error with that of a baseline, each source's flat four-week mean.
    """
    daily = materialize(_daily_counts(documents, start, horizon_days, min_postings))
    history = daily.filter("ahead < 0")
    fitted = (
        daily.filter("ahead >= 0")
        .join(_fit_weekly_trend(history), "source")
        .join(_weekday_shares(history), ["source", "weekday"])
    )
    forecasts = materialize(
        fitted.selectExpr(
            "source",
            f"date_add(DATE '{start:%Y-%m-%d}', ahead) AS day",
            "postings AS actual",
            "greatest(level + slope * (week - centre), 0) * share AS forecast",
            "baseline",
        )
    )
    metrics = report_metrics(
        forecasts,
        output_dir,
        error="avg(abs(forecast - actual))",
        baseline_error="avg(abs(baseline - actual))",
    )
    return EvaluationResult(forecasts.drop("baseline"), metrics)
