"""Read and write postings as nine-field JSON Lines documents for loading into a document database."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.functions.links import reserialize_link
from vacansift.schemas import POSTING_FIELDS
from vacansift.sources.versioned import Table

_DOCUMENT_SCHEMA = ", ".join(f"{name} string" for name in POSTING_FIELDS)


def _to_documents(
    postings_df: DataFrame, tidy_links: bool, *extra_columns: str
) -> DataFrame:
    overrides = {
        "date": "string(date)",
        "job_link": reserialize_link("job_link") if tidy_links else "job_link",
    }
    return postings_df.selectExpr(
        *(f"{overrides.get(name, name)} AS {name}" for name in POSTING_FIELDS),
        *extra_columns,
    )


def export_documents(
    postings_df: DataFrame, path: str, *, tidy_links: bool = False
) -> str:
    """Overwrite the export at `path` using ISO dates and explicit nulls, and return its data directory.

    With `tidy_links`, links are written in the normalized form used in feeds rather than as the store's keys.
    """
    table = Table(postings_df.sparkSession, path, file_format="json")
    table.replace(_to_documents(postings_df, tidy_links))
    return table.live_folders()[0]


def export_changed_documents(changes_df: DataFrame, path: str) -> str:
    """Export changes like `export_documents`, partitioned by `action` so documents contain only their nine fields."""
    table = Table(
        changes_df.sparkSession, path, partition_by="action", file_format="json"
    )
    table.replace(_to_documents(changes_df, False, "action"))
    return table.live_folders()[0]


def read_changed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export of changed documents, including the `action` column."""
    return Table(spark, path, file_format="json").read()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export and add `null_fields`, the number of explicit nulls in each document."""
    lines_df = spark.read.text(Table(spark, path, file_format="json").live_folders())
    values_expr = "map_values(from_json(value, 'map<string, string>'))"
    parsed_df = lines_df.selectExpr(
        f"from_json(value, '{_DOCUMENT_SCHEMA}', map('mode', 'FAILFAST')) AS document",
        f"array_size(filter({values_expr}, field -> field IS NULL)) AS null_fields",
    )
    return parsed_df.selectExpr("document.*", "null_fields")
