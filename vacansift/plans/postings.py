"""Named queries for posting history, deduplication and job market analytics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vacansift.analytics import duplicates, history, market
from vacansift.functions.places import classify_location, extract_region, extract_town
from vacansift.functions.text import collapse_whitespace, is_blank
from vacansift.operators.relational import with_columns
from vacansift.plans.inputs import documents, sightings, write_and_reload
from vacansift.sources.tables import load

AS_OF = datetime(2024, 7, 1, tzinfo=UTC)
SAVED_SEARCHES = (
    "line cook",
    "senior software developer",
    "truck driver night shift",
    "registered nurse",
    "farm worker",
    "pâtissier",
)


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each posting with its validity interval."""
    return write_and_reload(
        history.posting_versions(sightings(spark, data_dir)), "history"
    )


def posting_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes between consecutive observations of each posting."""
    return history.field_changes(sightings(spark, data_dir))


def postings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings snapshot at `AS_OF`, showing where late-arriving pages left the store out of date."""
    return history.postings_as_of(sightings(spark, data_dir), AS_OF)


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each posting was first and last seen, and whether it has been delisted."""
    return history.posting_lifetimes(
        sightings(spark, data_dir), load(spark, data_dir, "crawl_runs")
    )


def posting_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long postings stay listed on each site, accounting for right-censoring."""
    return history.posting_survival(posting_lifetimes(spark, data_dir))


def canonical_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored postings whose links differ only by session ID, tracking parameters or fragment."""
    documents_df = documents(spark, data_dir)
    write_and_reload(duplicates.link_mapping(documents_df), "mapping")
    return duplicates.canonical_postings(documents_df)


def volatile_link_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's URL parameters that cause one posting to be stored under multiple keys."""
    return duplicates.volatile_link_parameters(documents(spark, data_dir))


def exact_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings that duplicate an earlier posting under a new link."""
    return duplicates.exact_reposts(documents(spark, data_dir))


def near_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate postings in the same location."""
    return duplicates.near_duplicate_postings(documents(spark, data_dir))


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored documents by vacancy across link variants, reposts and sites."""
    return duplicates.vacancy_clusters(documents(spark, data_dir))


def employer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each employer's spelling variants to a canonical name."""
    return duplicates.employer_clusters(documents(spark, data_dir))


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored salary into a range, a pay period and an annualized amount."""
    status = f"CASE WHEN period IS NOT NULL THEN 'parsed' WHEN {is_blank('salary')} THEN 'absent' ELSE 'unparsed' END"
    salaries_df = market.with_pay_columns(documents(spark, data_dir))
    return salaries_df.selectExpr(
        "doc_id", f"{status} AS status", "low", "high", "period", "annual"
    )


def split_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored location and split it into a town and a region code."""
    return with_columns(
        documents(spark, data_dir), place=collapse_whitespace("location")
    ).selectExpr(
        "doc_id",
        f"{classify_location('place')} AS kind",
        f"{extract_town('place')} AS town",
        f"{extract_region('place')} AS region",
    )


def pay_by_title_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of advertised annual pay by job title and region."""
    return market.pay_by_title_region(documents(spark, data_dir))


def pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose pay is an outlier for their title, usually because of an incorrect pay period."""
    return market.pay_outliers(documents(spark, data_dir))


def posting_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings, employers and salary disclosure by country, region and week, with subtotals."""
    return market.posting_counts_rollup(documents(spark, data_dir))


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employers by posting count in each region."""
    return market.top_employers(documents(spark, data_dir))


def title_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trends in each job title's share of all postings."""
    return market.title_demand_trends(documents(spark, data_dir))


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty postings by relevance and recency for each query in `SAVED_SEARCHES`."""
    return market.search_postings(documents(spark, data_dir), SAVED_SEARCHES)
