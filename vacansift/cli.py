"""Command-line interface. Each job's options are generated from its function's keyword-only parameters."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vacansift.jobs import archive, ingest, maintenance, weekly
from vacansift.layouts import Layout
from vacansift.plans import named_queries
from vacansift.session import OUTPUT_DIR_KEY, build_session
from vacansift.streaming import ingest as stream_ingest
from vacansift.streaming import ledger, monitors, postings
from vacansift.streaming.runner import StreamRun

JOBS = (
    ingest.crawl_to_store,
    ingest.load_cards,
    ingest.ingest_pages,
    ingest.ingest_site_layouts,
    ingest.ingest_cards,
    ingest.ingest_html_folder,
    ingest.split_cards,
    ingest.record_rejects,
    ingest.queue_items,
    ingest.merge_cards,
    ingest.merge_all_deliveries,
    weekly.refresh_weekly,
    archive.archive_pages,
    maintenance.import_store,
    maintenance.dump_store,
    maintenance.export_store,
    maintenance.export_changes,
    maintenance.consolidate_store,
    maintenance.compact_documents,
    maintenance.reapply_profiles,
    maintenance.replay_date_rejects,
)
STREAMS = (
    stream_ingest.pages_to_store,
    stream_ingest.items_to_store,
    ledger.deliveries_to_store,
    stream_ingest.pages_to_cards,
    postings.new_links,
    postings.store_changes,
    postings.listing_spells,
    monitors.hourly_outcomes,
    monitors.completed_crawls,
)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_TIMESTAMP_OPTION = {
    "type": _instant,
    "metavar": "TIME",
    "help": "in ISO form; UTC unless it names an offset",
}
_OPTIONS_BY_TYPE = {
    str: {"metavar": "PATH"},
    int: {"type": int},
    bool: {"action": "store_true"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: _TIMESTAMP_OPTION,
    datetime | None: _TIMESTAMP_OPTION,
    Layout: {
        "type": lambda path: Layout.from_json(Path(path).read_text("utf-8")),
        "metavar": "FILE.json",
    },
}


def _add_command(
    subparsers: argparse._SubParsersAction, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    command.set_defaults(function=function)
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS_BY_TYPE[parameter.annotation],
            )
    if inspect.signature(function).return_annotation is DataFrame:
        command.add_argument(
            "--output", metavar="PATH", help="write the rows to a new Parquet folder"
        )
    return command


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vacansift", description="Job listings in, current postings out."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command_group(name: str, summary: str) -> argparse._SubParsersAction:
        return subparsers.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )

    job_commands = add_command_group("job", "run a batch job")
    for job in JOBS:
        _add_command(job_commands, job)
    stream_commands = add_command_group("stream", "run a streaming job")
    for stream in STREAMS:
        command = _add_command(stream_commands, stream)
        command.add_argument(
            "--checkpoint",
            metavar="PATH",
            required=True,
            help="where progress is saved",
        )
        command.add_argument(
            "--files-per-batch", type=int, default=StreamRun.files_per_batch
        )
        command.add_argument(
            "--interval",
            help="keep running, e.g. every '1 minute'; else drain and stop",
        )
    query_commands = add_command_group("query", "run a named query on a data folder")
    for query in named_queries().values():
        command = _add_command(query_commands, query)
        command.add_argument("--data-dir", metavar="PATH", required=True)
        command.add_argument(
            "--keep",
            metavar="PATH",
            help="a new folder for the tables and models that it writes",
        )
    return parser


def run_command(
    spark: SparkSession,
    function: Callable,
    output: str | None = None,
    keep: str | None = None,
    **options,
) -> None:
    """Run a parsed command and print or write its result."""
    spark.conf.set(OUTPUT_DIR_KEY, keep or "")
    if function in STREAMS:
        stream_config = StreamRun(
            options.pop("checkpoint"),
            options.pop("files_per_batch"),
            options.pop("interval"),
        )
        function(spark, stream_config, **options).awaitTermination()
        return
    result = function(spark, **options)
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(json.dumps(result))


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for `python -m vacansift`."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("vacansift").setLevel(logging.INFO)
    run_command(SparkSession.getActiveSession() or build_session(), **options)
