"""Check that each stream matches the batch result despite out-of-order data, restarts and replays."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force
from tests.support.brute_force import assert_has_rows, pick, run_sql_on_pages
from tests.support.tables import (
    PROFILE,
    assert_same_rows,
    time_at,
    make_card,
    make_page,
    read_rows,
    collect_rows,
    run_duckdb,
    write_table,
)
from vacansift.jobs.ingest import queue_items
from vacansift.plans import loads
from vacansift.plans.inputs import input_paths, output_paths, create_seeded_store
from vacansift.plans.sql import duckdb_sql
from vacansift.schemas import CONTENT_FIELDS
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.store import PostingStore
from vacansift.sources.versioned import Table
from vacansift.streaming import ingest, ledger, monitors, postings
from vacansift.streaming.runner import StreamRun


@pytest.fixture
def feed(spark, tmp_path, awkward_dir, monkeypatch):
    """Run a stream over the edge-case tables, each shuffled and split into three files.

    The stream crashes in its second batch, right after its first write, and is restarted. It then
    stops normally, and is restarted again for the last file.
    """
    stream_run = StreamRun(f"{tmp_path}/progress", files_per_batch=1)

    def write_input_batch(tables, batch_index):
        for input_name, table in tables.items():
            rows = read_rows(awkward_dir, table)
            Random(5).shuffle(rows)
            write_table(
                tmp_path / input_name,
                table,
                rows[batch_index::3],
                f"part-{batch_index}",
            )

    def write_and_crash(table, *args, append=Table.append):
        append(table, *args)
        raise OSError("the machine went away")

    def feed_stream(start_stream, **tables):
        input_dirs = {input_name: f"{tmp_path}/{input_name}" for input_name in tables}
        for batch_index in range(3):
            write_input_batch(tables, batch_index)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="went away"
                ):
                    patch.setattr(Table, "append", write_and_crash)
                    start_stream(spark, stream_run, **input_dirs).awaitTermination()
            start_stream(spark, stream_run, **input_dirs).awaitTermination()

    return feed_stream


@pytest.fixture
def stated(awkward_dir):
    return lambda query_name: run_duckdb(awkward_dir, duckdb_sql(query_name))


def test_pages_to_store(spark, awkward_dir, feed):
    paths = {"store": create_seeded_store(spark, awkward_dir)} | output_paths(
        spark, "rejects"
    )
    feed(
        partial(ingest.pages_to_store, **input_paths(awkward_dir, "profiles"), **paths),
        pages="result_pages",
    )

    batch_rejects = loads.reject_sink(spark, awkward_dir)
    assert_has_rows(
        PostingStore(spark, paths["store"]).read(),
        run_sql_on_pages(awkward_dir, "merge_postings"),
    )
    assert_same_rows(
        RejectsTable(spark, paths["rejects"]).read().select(batch_rejects.columns),
        batch_rejects,
    )


def test_items_to_store(spark, awkward_dir, feed, stated):
    paths = {"store": create_seeded_store(spark, awkward_dir)} | output_paths(
        spark, "quarantine"
    )
    feed(
        partial(ingest.items_to_store, **input_paths(awkward_dir, "profiles"), **paths),
        queue="queued_items",
    )

    items_by_id = {
        item["item_id"]: item for item in read_rows(awkward_dir, "queued_items")
    }
    expected_rejects = [
        items_by_id[result["item_id"]] | result
        for result in stated("validate_items")
        if result["errors"]
    ]
    assert_has_rows(
        PostingStore(spark, paths["store"]).read(),
        brute_force.expected_store_after_items(awkward_dir),
    )
    assert_has_rows(
        RejectsTable(spark, paths["quarantine"])
        .read()
        .select("item_id", "errors", "payload"),
        expected_rejects,
    )
    counts = PostingStore(spark, paths["store"]).table.last_commit().notes
    assert min(counts["saved"], counts["broken"], counts["invalid"]) > 0


def test_ingest_via_queue_matches_main_job(spark, awkward_dir, tmp_path):
    queue_path = f"{tmp_path}/queue"
    store_path = create_seeded_store(spark, awkward_dir)
    queue_items(
        spark,
        **input_paths(awkward_dir, "pages", "profiles"),
        queue=queue_path,
        **output_paths(spark, "rejects"),
    )
    paths = input_paths(awkward_dir, "profiles") | output_paths(spark, "quarantine")

    stream_run = StreamRun(f"{tmp_path}/progress")
    ingest.items_to_store(
        spark, stream_run, queue=queue_path, store=store_path, json_lines=True, **paths
    ).awaitTermination()

    assert_has_rows(
        PostingStore(spark, store_path).read(),
        run_sql_on_pages(awkward_dir, "merge_postings"),
    )


def test_pages_to_cards(spark, awkward_dir, feed):
    paths = output_paths(spark, "cards")
    feed(partial(ingest.pages_to_cards, **paths), pages="result_pages")
    cards = ingest.cards_table(spark, paths["cards"]).read()
    assert_has_rows(cards, brute_force.extract_page_cards(awkward_dir))


@pytest.mark.usefixtures("as_if_large")
def test_new_links(spark, awkward_dir, feed, stated):
    paths = output_paths(spark, "announcements")
    feed(
        partial(
            postings.new_links,
            **input_paths(awkward_dir, "profiles", "documents"),
            **paths,
        ),
        cards="raw_cards",
    )

    announcements = postings.announcements_table(spark, paths["announcements"]).read()
    sightings = pick(stated("normalize_postings"), *announcements.columns)
    inserted_rows = [
        row for row in stated("merge_postings") if row["action"] == "inserted"
    ]
    assert_has_rows(announcements.select("job_link"), inserted_rows)
    assert all(row in sightings for row in collect_rows(announcements))


def test_store_changes(spark, awkward_dir, feed, stated):
    paths = output_paths(spark, "changes")
    feed(
        partial(
            postings.store_changes,
            **input_paths(awkward_dir, "profiles", "documents"),
            **paths,
        ),
        cards="raw_cards",
    )

    stored_by_link = {row["job_link"]: row for row in stated("compact_store")}
    expected = [
        new
        | {
            "changed": changed_fields,
            "old_salary": old["salary"],
            "new_salary": new["salary"],
        }
        for new in stated("ingest_cards")
        if (old := stored_by_link.get(new["job_link"]))
        and new["captured_at"] >= old["captured_at"]
        if (
            changed_fields := ",".join(
                name for name in CONTENT_FIELDS if old[name] != new[name]
            )
        )
    ]
    assert_has_rows(postings.read_store_changes(spark, paths["changes"]), expected)


def test_listing_spells(spark, awkward_dir, feed, stated):
    paths = output_paths(spark, "spells", "counted")
    feed(
        partial(
            postings.listing_spells, **input_paths(awkward_dir, "profiles"), **paths
        ),
        cards="raw_cards",
    )

    spells = []
    for link, captured_at in sorted(
        (row["job_link"], row["captured_at"]) for row in stated("sightings")
    ):
        if (
            not spells
            or spells[-1]["job_link"] != link
            or captured_at - spells[-1]["last_seen"] > timedelta(days=10)
        ):
            spells.append({"job_link": link, "first_seen": captured_at, "sightings": 0})
        spells[-1] |= {
            "last_seen": captured_at,
            "sightings": spells[-1]["sightings"] + 1,
        }
    assert_has_rows(postings.spells_table(spark, paths["spells"]).read(), spells)


def test_late_sighting_merges_spells_only_within_max_gap(spark):
    def make_spells(*timestamps):
        rows = [("link", timestamp, timestamp, 1) for timestamp in timestamps]
        return spark.createDataFrame(
            rows,
            "job_link string, first_seen timestamp, last_seen timestamp, sightings long",
        )

    separate_spells = postings.merge_spells(
        make_spells(time_at(), time_at(days=20), time_at(days=30, microseconds=1))
    )
    merged_spells = postings.merge_spells(
        separate_spells.unionByName(make_spells(time_at(days=10)))
    )

    assert [row.sightings for row in separate_spells.collect()] == [1, 1, 1]
    assert [row.sightings for row in merged_spells.orderBy("first_seen").collect()] == [
        3,
        1,
    ]


def test_hourly_outcomes(spark, awkward_dir, feed, stated):
    paths = output_paths(spark, "counts")
    feed(
        partial(
            monitors.hourly_outcomes, **input_paths(awkward_dir, "profiles"), **paths
        ),
        cards="raw_cards",
    )

    stages_by_site_hour = defaultdict(list)
    for row in stated("checked_cards"):
        stages_by_site_hour[
            row["site_id"],
            time_at(hours=(row["captured_at"] - time_at()) // timedelta(hours=1)),
        ].append(row["stage"])
    expected = [
        {
            "site_id": site_id,
            "hour_start": hour,
            "reject_share": sum(map(bool, stages)) / len(stages),
        }
        | {
            "saved": stages.count(None),
            "broken": stages.count("extract"),
            "invalid": stages.count("validate"),
        }
        for (site_id, hour), stages in stages_by_site_hour.items()
    ]
    assert_has_rows(monitors.outcomes_table(spark, paths["counts"]).read(), expected)


def test_completed_crawls(spark, awkward_dir, feed):
    paths = output_paths(spark, "signals", "waiting")
    feed(
        partial(monitors.completed_crawls, **paths),
        runs="crawl_runs",
        cards="raw_cards",
    )

    landed_steps = {
        (row["crawl_id"], row["step_no"]) for row in read_rows(awkward_dir, "raw_cards")
    }
    expected = [
        run
        for run in read_rows(awkward_dir, "crawl_runs")
        if (run["delivery"], run["stop_reason"]) == ("cards", "finished")
        if 1
        <= (run["steps_taken"] or 0)
        < next(step for step in count(1) if (run["crawl_id"], step) not in landed_steps)
    ]
    signals = monitors.signals_table(spark, paths["signals"]).read()
    assert_has_rows(signals, expected)
    stopped_ids = {
        run["crawl_id"]
        for run in read_rows(awkward_dir, "crawl_runs")
        if run["stop_reason"] != "finished"
    }
    state_table = monitors.crawl_state_table(spark, paths["waiting"])
    pending_ids = {
        row.crawl_id for row in state_table.read().filter("NOT ended").collect()
    }
    assert stopped_ids & {crawl_id for crawl_id, _ in landed_steps}
    assert pending_ids.isdisjoint(stopped_ids | {run["crawl_id"] for run in expected})
    assert state_table.superseded_folders() == []


def test_deliveries_to_store(spark, awkward_dir, feed, stated):
    paths = output_paths(spark, "store", "rejects", "ledger", "counted")
    start_stream = partial(
        ledger.deliveries_to_store, **input_paths(awkward_dir, "profiles"), **paths
    )
    feed(start_stream, pages="result_pages", cards="raw_cards", items="queued_items")

    def get_record_key(row):
        return row.get("page_id"), row.get("card_pos"), row.get("item_id")

    bad_pages = [
        page for page in read_rows(awkward_dir, "result_pages") if page["html"] is None
    ]
    deliveries = {
        "pages": (
            brute_force.extract_page_cards(awkward_dir) + bad_pages,
            run_sql_on_pages(awkward_dir, "validate_cards"),
        ),
        "cards": (read_rows(awkward_dir, "raw_cards"), stated("validate_cards")),
        "items": (read_rows(awkward_dir, "queued_items"), stated("validate_items")),
    }
    outcome_by_error = {
        None: "saved",
        "bad_page": "unreadable",
        "bad_json": "unreadable",
        "no_profile": "unprofiled",
    }
    outcome_by_error |= dict.fromkeys(
        ["no_date", "no_link", "unresolvable_link"], "broken"
    )
    known_site_ids = {
        profile["site_id"] for profile in read_rows(awkward_dir, "site_profiles")
    }
    counts = defaultdict(
        lambda: Counter(dict.fromkeys([*outcome_by_error.values(), "invalid"], 0))
    )
    expected_rejects = []
    for delivery, (records, validation_results) in deliveries.items():
        errors_by_key = {
            get_record_key(result): result["errors"] for result in validation_results
        }
        for record in {get_record_key(record): record for record in records}.values():
            errors = (
                errors_by_key.get(get_record_key(record), "bad_page")
                if record["site_id"] in known_site_ids
                else "no_profile"
            )
            counts[delivery, record["crawl_id"]].update(
                ["records", outcome_by_error.get(errors, "invalid")]
            )
            expected_rejects += [
                record | {"delivery": delivery, "errors": errors}
            ] * bool(errors)

    totals = ledger.ledger_table(spark, paths["ledger"]).read()
    assert_has_rows(
        totals,
        [
            {"delivery": kind, "crawl_id": crawl_id, **metrics}
            for (kind, crawl_id), metrics in counts.items()
        ],
    )
    assert all(totals.groupBy().sum().first())
    actual_rejects = RejectsTable(spark, paths["rejects"]).read()
    assert_has_rows(actual_rejects.drop("stage"), expected_rejects)
    batch_postings = loads.merge_all_deliveries(spark, awkward_dir)
    assert_has_rows(
        PostingStore(spark, paths["store"]).read(), collect_rows(batch_postings)
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    pages_dir = tmp_path / "pages"
    paths = output_paths(spark, "store", "rejects")
    profiles_path = write_table(tmp_path, "site_profiles", [PROFILE])
    pages_dir.mkdir()
    stream_run = StreamRun(f"{tmp_path}/progress", interval="100 milliseconds")
    query = ingest.pages_to_store(
        spark, stream_run, pages=str(pages_dir), profiles=profiles_path, **paths
    )
    try:
        titles = []
        for page_id, title in [(2, "first"), (3, "newer"), (1, "late")]:
            write_table(
                tmp_path,
                "result_pages",
                [make_page(page_id, make_card(title=title), make_card(date=None))],
            )
            (tmp_path / "result_pages.parquet").rename(pages_dir / f"{title}.parquet")
            query.processAllAvailable()
            titles.append(PostingStore(spark, paths["store"]).read().first().title)
    finally:
        query.stop()
    assert titles == ["first", "newer", "newer"]
    counts = PostingStore(spark, paths["store"]).table.last_commit().notes
    assert counts == {"saved": 1, "broken": 1, "invalid": 0, "bad_page": 0}
