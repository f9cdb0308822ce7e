"""Queries that train a model on the tables in a data directory and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacansift.analytics.logs import parse_log
from vacansift.models import (
    forecast,
    log_templates,
    occupations,
    pairs,
    pay,
    selectors,
    title_families,
)
from vacansift.plans.inputs import documents, output
from vacansift.sources.tables import load

PAY_TEST_FROM = date(2024, 5, 13)
FORECAST_FROM = date(2024, 5, 20)


def classify_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an occupation group for every stored posting, training on the hand-labelled ones."""
    labels = load(spark, data_dir, "occupation_labels")
    model_dir = output(spark, "occupations")
    return occupations.classify_occupations(
        documents(spark, data_dir), labels, model_dir
    ).predictions


def estimate_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual pay for every posting, training on postings with a salary from before `PAY_TEST_FROM`."""
    return pay.estimate_pay(
        documents(spark, data_dir), PAY_TEST_FROM, output(spark, "pay")
    ).predictions


def match_posting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each labelled pair of postings is the same vacancy, training on the non-holdout pairs."""
    labels = load(spark, data_dir, "pair_labels")
    model_dir = output(spark, "pairs")
    return pairs.match_posting_pairs(
        documents(spark, data_dir), labels, model_dir
    ).predictions


def forecast_daily_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily counts of new postings per source for two weeks from `FORECAST_FROM`."""
    model_dir = output(spark, "forecast")
    return forecast.forecast_daily_postings(
        documents(spark, data_dir), FORECAST_FROM, model_dir
    ).predictions


def cluster_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the distinct job titles into at most 100 families."""
    return title_families.cluster_titles(
        documents(spark, data_dir), output(spark, "title-families")
    )


def repair_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current selector and the one that best reproduces known postings, per site and field."""
    pages = load(spark, data_dir, "result_pages")
    profiles = load(spark, data_dir, "site_profiles")
    return selectors.propose_selectors(pages, profiles, documents(spark, data_dir))


def repair_site_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites whose latest recorded layout is stale, report when it broke and propose new selectors."""
    pages, profiles, layouts = (
        load(spark, data_dir, name)
        for name in ("layout_pages", "site_profiles", "site_layouts")
    )
    return selectors.propose_site_selectors(
        pages, profiles, documents(spark, data_dir), layouts
    )


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring templates from the crawler logs, with their counts and first occurrence."""
    return log_templates.mine_templates(parse_log(load(spark, data_dir, "crawl_log")))
