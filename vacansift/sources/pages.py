"""Read page snapshots that crawlers deliver as JSON Lines or as one HTML file per page."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.operators.joins import size_in_bytes
from vacansift.operators.relational import with_columns_no_pushdown
from vacansift.schemas import TABLE_SCHEMAS

# SQL expression for a saved page's relative path. The timestamp is in microseconds since the Unix epoch.
HTML_FILE_PATH = "concat('site-', site_id, '/page-', page_id, '_at-', unix_micros(captured_at), '.html')"
_HTML_FILE_PATTERN = r"/site-(-?\d+)/(?:[^/]+/)*page-(-?\d+)_at-(-?\d+)\.html\z"
_HTML_BYTES_PER_TASK = 32 << 20

_REQUIRED_COLUMNS = (
    "page_id",
    "crawl_id",
    "site_id",
    "step_no",
    "captured_at",
    "landed_at",
    "url",
)


def read_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read result pages from JSON Lines, preserving malformed or incomplete lines verbatim in `unreadable`."""
    schema = f"{TABLE_SCHEMAS['result_pages']}, corrupt string"
    page_expr = (
        f"from_json(value, '{schema}', map('columnNameOfCorruptRecord', 'corrupt'))"
    )
    is_valid = " AND ".join(
        [
            "page.corrupt IS NULL",
            *(f"page.{name} IS NOT NULL" for name in _REQUIRED_COLUMNS),
        ]
    )
    lines_df = with_columns_no_pushdown(spark.read.text(path), page=page_expr)
    return lines_df.selectExpr(
        "page.*", f"IF({is_valid}, NULL, value) AS unreadable"
    ).drop("corrupt")


def read_html_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read UTF-8 HTML files, one page per file, named according to `HTML_FILE_PATH`.

    Site directories may have subdirectories. If a path does not match the pattern, `site_id`,
    `page_id` and `captured_at` are null.
    """
    files_df = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    site_id, page_id, micros = (
        f"try_cast(regexp_extract(_metadata.file_path, r'.*{_HTML_FILE_PATTERN}', {group}) AS bigint)"
        for group in (1, 2, 3)
    )
    pages_df = files_df.selectExpr(
        "_metadata.file_path AS file",
        f"{site_id} AS site_id",
        f"{page_id} AS page_id",
        f"timestamp_micros({micros}) AS captured_at",
        "value AS html",
    )
    # Coalesce to avoid launching a task for every few dozen small files.
    return pages_df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            size_in_bytes(files_df) // _HTML_BYTES_PER_TASK,
        )
    )
