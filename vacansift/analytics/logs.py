"""Parse crawler logs, count outcomes, and detect writes missing from the store."""

from pyspark.sql import DataFrame

from vacansift.functions.dates import MICROS_PER_HOUR, micros_between
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)

_HEADER_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) \[([^\]]+)\] (DEBUG|INFO|WARNING|ERROR|CRITICAL): "
_LINES_PER_BLOCK = 4096

# Log message prefix for each outcome. Order matters: the first matching prefix wins.
# Some crawlers log the last prefix for records that they then save successfully.
OUTCOME_PREFIXES = {
    "saved": "Processed and saved:",
    "broken": "Error parsing job details:",
    "invalid": "Error in process_items: Validation Errors:",
    "failed_writes": "Error in process_items:",
    "page_errors": "Error in _scrape_pages:",
    "false_errors": "Error processing item:",
}


def _parse_log_timestamp(text: str) -> str:
    """Parse the UTC timestamp from the leading log header, or return null if there is no header."""
    timestamp_str = f"nullif(regexp_extract({text}, r'{_HEADER_PATTERN}', 1), '')"
    return f"try_to_timestamp({timestamp_str} || 'Z', 'yyyy-MM-dd HH:mm:ssX')"


def _strip_log_header(text: str) -> str:
    return f"regexp_replace({text}, r'{_HEADER_PATTERN}', '')"


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse log lines into one row per record, merging continuation lines into the message.

    A crawl's log can be arbitrarily long, so it is partitioned into blocks of consecutive line numbers.
    Only the first and last fragment of each block, where a record can span blocks, are merged per crawl.
    """
    blocks_df = with_columns(
        lines.select("crawl_id", "line_no", "line").distinct(),
        block=f"floor(line_no / {_LINES_PER_BLOCK})",
        head=f"IF({_parse_log_timestamp('line')} IS NULL, NULL, line_no)",
    )

    # A fragment is a header and its continuation lines within one block, or a block's leading headerless lines.
    block_window = "PARTITION BY crawl_id, block ORDER BY line_no"
    filled_lines_df = with_columns(
        blocks_df,
        head=f"max(head) OVER ({block_window})",
        closes=f"lead(true) OVER ({block_window}) IS NULL",
    )
    concat_lines_expr = r"listagg(line, '\n') WITHIN GROUP (ORDER BY line_no)"
    fragments_df = aggregate(
        filled_lines_df,
        ["crawl_id", "block", "head"],
        line=concat_lines_expr,
        lines="count(*)",
        line_no="min(line_no)",
        closes="bool_or(closes)",
    )

    # Boundary fragments share the null `lane` partition, where missing headers are forward-filled.
    partitioned_df = with_columns(
        fragments_df, lane="IF(head IS NULL OR closes, NULL, block)"
    )
    filled_fragments_df = with_columns(
        partitioned_df,
        head="max(head) OVER (PARTITION BY crawl_id, lane ORDER BY line_no)",
    )
    with_header_df = filled_fragments_df.filter("head IS NOT NULL")
    records_df = aggregate(
        with_header_df,
        ["crawl_id", "lane", "head"],
        text=concat_lines_expr,
        lines="sum(lines)",
    )
    return records_df.selectExpr(
        "crawl_id",
        "head AS line_no",
        f"{_parse_log_timestamp('text')} AS logged_at",
        f"regexp_extract(text, r'{_HEADER_PATTERN}', 2) AS logger",
        f"regexp_extract(text, r'{_HEADER_PATTERN}', 3) AS level",
        f"{_strip_log_header('text')} AS message",
        "int(lines) AS lines",
    )


def log_run_report(lines: DataFrame) -> DataFrame:
    """Report each crawl's record counts by outcome, card loss rate, and log duration in seconds.

    A record's first line determines its outcome, so continuation lines do not need to be merged.
    """
    when_clauses = " ".join(
        f"WHEN startswith(message, '{prefix}') THEN '{name}'"
        for name, prefix in OUTCOME_PREFIXES.items()
    )
    headers_df = with_columns_no_pushdown(
        lines, logged_at=_parse_log_timestamp("line")
    ).filter("logged_at IS NOT NULL")
    records_df = with_columns(headers_df, message=_strip_log_header("line")).selectExpr(
        "crawl_id", "line_no", "logged_at", f"CASE {when_clauses} END AS outcome"
    )
    lost_count = "count_if(outcome IN ('broken', 'invalid', 'failed_writes'))"
    return aggregate(
        records_df.distinct(),
        ["crawl_id"],
        **{name: f"count_if(outcome = '{name}')" for name in OUTCOME_PREFIXES},
        loss_share=f"try_divide({lost_count}, {lost_count} + count_if(outcome = 'saved'))",
        seconds="unix_seconds(max(logged_at)) - unix_seconds(min(logged_at))",
    )


def lost_writes(
    records: DataFrame, documents: DataFrame, grace_hours: int = 1
) -> DataFrame:
    """Find links logged as saved that are 'absent' from the store or 'behind' by more than `grace_hours`."""
    link_expr = r"regexp_extract(message, r'\x27job_link\x27: \x27([^\x27]*)\x27', 1)"
    saves_df = records.filter(f"startswith(message, '{OUTCOME_PREFIXES['saved']}')")
    saves_df = saves_df.selectExpr(f"{link_expr} AS job_link", "logged_at").filter(
        "job_link != ''"
    )
    combined_df = saves_df.unionByName(
        documents.select("job_link", "captured_at"), allowMissingColumns=True
    )
    links_df = aggregate(
        combined_df,
        ["job_link"],
        saves="count(logged_at)",
        last_saved="max(logged_at)",
        stored_at="max(captured_at)",
    )
    is_stale = (
        f"{micros_between('stored_at', 'last_saved')} > {grace_hours * MICROS_PER_HOUR}"
    )
    return links_df.filter(f"stored_at IS NULL OR {is_stale}").selectExpr(
        "job_link",
        "IF(stored_at IS NULL, 'absent', 'behind') AS problem",
        "saves",
        "last_saved",
        "stored_at",
    )
