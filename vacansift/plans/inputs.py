"""Input and output helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.jobs.maintenance import import_store
from vacansift.operators.cards import accepted_cards, validate_cards
from vacansift.session import output_dir
from vacansift.sources.scratch import create_scratch_dir
from vacansift.sources.tables import load, table_path
from vacansift.sources.versioned import Table

_TABLE_BY_ROLE = {
    "pages": "result_pages",
    "cards": "raw_cards",
    "items": "queued_items",
    "profiles": "site_profiles",
    "documents": "stored_postings",
    "layouts": "site_layouts",
}


def input_paths(data_dir: str, *roles: str) -> dict[str, str]:
    """Return the input table paths in `data_dir`, keyed by role (the job's parameter name)."""
    return {role: table_path(data_dir, _TABLE_BY_ROLE[role]) for role in roles}


def output_paths(spark: SparkSession, *roles: str) -> dict[str, str]:
    """Return an output path per role, under the session's output directory or, if unset, a scratch directory."""
    base_dir = output_dir(spark) or create_scratch_dir(spark, "query")
    return {role: f"{base_dir}/{role}" for role in roles}


def output(spark: SparkSession, role: str) -> str:
    """Return the output path for a single role."""
    return output_paths(spark, role)[role]


def checked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, clean and validate the raw cards."""
    return validate_cards(
        load(spark, data_dir, "raw_cards"), load(spark, data_dir, "site_profiles")
    )


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted raw cards as postings, without deduplication."""
    return accepted_cards(checked_cards(spark, data_dir))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents that were in the store before the batch loads."""
    return load(spark, data_dir, "stored_postings")


def create_seeded_store(spark: SparkSession, data_dir: str) -> str:
    """Create a posting store seeded with the stored postings in `data_dir` and return its path."""
    store_path = output(spark, "store")
    import_store(spark, **input_paths(data_dir, "documents"), store=store_path)
    return store_path


def write_and_reload(df: DataFrame, table_name: str) -> DataFrame:
    """Write a DataFrame to a new table and read it back."""
    table = Table(df.sparkSession, output(df.sparkSession, table_name))
    table.replace(df)
    return table.read()
