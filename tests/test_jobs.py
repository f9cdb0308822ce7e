"""Tests for the side outputs and rerun behavior of the batch jobs."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.tables import (
    BASE_URL,
    PROFILE,
    assert_same_rows,
    time_at,
    make_card,
    make_document,
    make_item,
    make_page,
    collect_rows,
    write_table,
)
from vacansift.analytics.duplicates import exact_reposts
from vacansift.jobs import archive, ingest, maintenance, weekly
from vacansift.schemas import POSTING_FIELDS, SchemaError
from vacansift.session import configured
from vacansift.sources.documents import read_changed_documents, read_documents
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.store import PostingStore
from vacansift.sources.tables import read_input
from vacansift.sources.versioned import Table


@pytest.fixture
def profiles(tmp_path):
    return write_table(tmp_path, "site_profiles", [PROFILE])


def make_paths(base_dir, *names) -> dict[str, str]:
    return {name: f"{base_dir}/{name}" for name in names}


def values(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_crawl_to_store_reports_counts_and_is_idempotent(spark, tmp_path, profiles):
    cards = [make_card(href=f"/p/{n}") for n in range(6)]
    pages = [make_page(n, *cards[: 2 * n]) for n in (1, 2, 3)]
    pages += [
        make_page(4, make_card(date=None), make_card(title=" [promo] ")),
        make_page(5, html=None),
    ] * 2
    pages_path = write_table(tmp_path, "result_pages", pages)
    paths = make_paths(tmp_path, "store", "rejects")

    counts = [
        ingest.crawl_to_store(spark, pages=pages_path, profiles=profiles, **paths)
        for _ in range(2)
    ]

    assert counts == [{"saved": 12, "broken": 1, "invalid": 1, "bad_page": 1}] * 2
    assert PostingStore(spark, paths["store"]).read().count() == 6
    assert values(
        RejectsTable(spark, paths["rejects"]).read(), "stage", "errors", "title"
    ) == [
        ("extract", "no_date", "cook"),
        ("page", "bad_page", None),
        ("validate", "missing_title", " [promo] "),
    ]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda cards: cards.drop_columns("salary"),
        lambda cards: cards.drop_columns("date").append_column("date", [[1]]),
    ],
)
def test_ingest_cards_fails_on_schema_mismatch_before_writing(
    spark, tmp_path, profiles, spoil
):
    cards = write_table(tmp_path, "raw_cards", [make_card()])
    pq.write_table(spoil(pq.read_table(cards)), cards)

    with pytest.raises(SchemaError):
        ingest.ingest_cards(
            spark,
            cards=cards,
            profiles=profiles,
            **make_paths(tmp_path / "out", "postings", "rejects"),
        )

    assert not (tmp_path / "out").exists()


def test_split_cards_partitions_output_by_verdict(spark, tmp_path, profiles):
    cards = write_table(
        tmp_path, "raw_cards", [make_card(1, title=" cook "), make_card(2, title=" ")]
    )

    ingest.split_cards(spark, cards=cards, profiles=profiles, split=f"{tmp_path}/split")

    accepted, rejected = (
        spark.read.parquet(f"{tmp_path}/split/verdict={name}")
        for name in ("accepted", "rejected")
    )
    assert values(accepted, "title", "errors") == [(" cook ", None)]
    assert values(rejected, "title", "errors") == [(" ", "missing_title")]


def test_html_ingest_reads_whole_files_and_records_source_file_of_rejects(
    spark, tmp_path, profiles
):
    files = {
        "site-1/page-1_at-5.html": make_page(1, make_card(), make_card(business=None))[
            "html"
        ],
        "site-1/june/page-2_at-7.html": make_page(
            2, make_card(), make_card(location_parts=["L'Île\r\n (QC)"])
        )["html"],
        "site-2/page-3_at-9.html": make_page(3, make_card())["html"],
        "site-1/index.html": make_page(4, make_card())["html"],
        "site-1/notes.txt": "not a page",
    }
    for name, html in files.items():
        (tmp_path / "saved" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "saved" / name).write_bytes(html.encode())
    paths = make_paths(tmp_path, "postings", "rejects")

    ingest.ingest_html_folder(
        spark, folder=f"{tmp_path}/saved", profiles=profiles, **paths
    )

    postings = Table(spark, paths["postings"]).read()
    rejects = RejectsTable(spark, paths["rejects"]).read()
    assert values(postings, "page_id", "card_pos", "location", "files") == [
        (2, 1, "L'Île\r\n (QC)", 2)
    ]
    assert [
        (errors, Path(file).name) for errors, file in values(rejects, "errors", "file")
    ] == [
        ("bad_file_name", "index.html"),
        ("missing_business", "page-1_at-5.html"),
    ]


def test_retried_crawl_overwrites_only_its_own_rejects(spark, tmp_path, profiles):
    attempts = [
        [
            make_page(crawl_id, make_card(href=None), crawl_id=crawl_id)
            for crawl_id in (1, 2, 3)
        ],
        [
            make_page(4, make_card(title=None), crawl_id=1),
            make_page(5, make_card(), crawl_id=2),
        ],
    ]
    for attempt, pages in enumerate(attempts):
        pages_path = write_table(tmp_path, "result_pages", pages, f"attempt-{attempt}")
        ingest.record_rejects(
            spark, pages=pages_path, profiles=profiles, rejects=f"{tmp_path}/rejects"
        )

    rejects = RejectsTable(spark, f"{tmp_path}/rejects").read()
    assert values(rejects, "crawl_id", "errors") == [
        (1, "missing_title"),
        (3, "no_link"),
    ]


def test_queue_items_writes_explicit_nulls_and_deduplicates_cards(
    spark, tmp_path, profiles
):
    pages = write_table(
        tmp_path,
        "result_pages",
        [make_page(1, make_card(salary=None, title=" "), make_card(href=None))] * 2,
    )
    for _ in range(2):
        ingest.queue_items(
            spark,
            pages=pages,
            profiles=profiles,
            **make_paths(tmp_path, "queue", "rejects"),
        )

    lines = [
        line
        for path in (tmp_path / "queue").glob("v*/*.json")
        for line in path.read_text().splitlines()
    ]

    assert [
        (record["title"], record["salary"]) for record in map(json.loads, lines)
    ] == [("", None)]
    assert values(RejectsTable(spark, f"{tmp_path}/rejects").read(), "errors") == [
        ("no_link",)
    ]


def test_merge_all_deliveries_writes_rejects_to_one_table(spark, tmp_path, profiles):
    ingest.merge_all_deliveries(
        spark,
        pages=write_table(
            tmp_path, "result_pages", [make_page(1, make_card(date=None))]
        ),
        cards=write_table(tmp_path, "raw_cards", [make_card(href="mailto:x")]),
        items=write_table(tmp_path, "queued_items", [make_item(1, "[]")]),
        profiles=profiles,
        **make_paths(tmp_path, "postings", "rejects"),
    )
    assert values(
        RejectsTable(spark, f"{tmp_path}/rejects").read(),
        "delivery",
        "errors",
        "href",
        "payload",
    ) == [
        ("cards", "invalid_link", "mailto:x", None),
        ("items", "bad_json", None, "[]"),
        ("pages", "no_date", "/p/1", None),
    ]


def test_archive_deduplicates_pages_and_quarantines_malformed_lines(spark, tmp_path):
    pages = [
        make_page(
            1,
            html='<p a="b">é\r\n\N{LINE SEPARATOR}🍳',
            captured_at=time_at(microseconds=-1),
        ),
        make_page(2, html=""),
        make_page(3, html=None),
    ]
    lines = [
        json.dumps(page, default=lambda timestamp: timestamp.isoformat())
        for page in pages
    ]
    # Synthetic malformed lines: truncated JSON, missing IDs, and a non-object value.
    malformed_lines = [lines[0][:40], '{"html": "x"}', "[1]"]
    paths = make_paths(tmp_path, "delivery", "archive", "unreadable")
    (tmp_path / "delivery").mkdir()

    for batch_id, batch in enumerate([lines[:2] * 2 + malformed_lines, lines[1:]]):
        (tmp_path / "delivery" / f"{batch_id}.json").write_text("\n".join(batch))
        counts = archive.archive_pages(spark, **paths)

    expected = [page | {"capture_day": page["captured_at"].date()} for page in pages]
    assert_same_rows(archive.read_archive(spark, paths["archive"]), expected)
    assert {path.name for path in (tmp_path / "archive").glob("capture_day=*")} == {
        "capture_day=2024-06-02",
        "capture_day=2024-06-03",
    }
    assert sorted(
        row.line for row in Table(spark, paths["unreadable"]).read().collect()
    ) == sorted(malformed_lines)
    assert counts == {"readable": 6, "unreadable": 3}


def test_export_writes_all_posting_fields_and_overwrites_on_rerun(spark, tmp_path):
    documents = [
        make_document(
            1,
            title='"é"\n',
            date=date(33, 1, 2),
            location="",
            job_link="HTTP://A.example/p?",
        )
    ]
    maintenance.import_store(
        spark,
        documents=write_table(tmp_path, "stored_postings", documents),
        store=f"{tmp_path}/store",
    )

    export_dir = maintenance.export_store(
        spark, **make_paths(tmp_path, "store", "export")
    )
    (record,) = [
        json.loads(line)
        for path in Path(export_dir).glob("*.json")
        for line in path.read_text().splitlines()
    ]
    maintenance.export_store(
        spark, **make_paths(tmp_path, "store", "export"), tidy_links=True
    )

    assert record == {name: documents[0].get(name) for name in POSTING_FIELDS} | {
        "date": "0033-01-02"
    }
    assert values(
        read_documents(spark, f"{tmp_path}/export"), "job_link", "null_fields"
    ) == [("http://A.example/p", 4)]


def test_dump_assigns_stable_ids_and_is_valid_report_input(spark, tmp_path, profiles):
    dumps = []
    for day, links in enumerate([["/p/5", "/p/6"], ["/p/1", "/p/5"]]):
        pages = write_table(
            tmp_path,
            "result_pages",
            [make_page(day, *(make_card(href=link) for link in links))],
            f"day-{day}",
        )
        ingest.crawl_to_store(
            spark,
            pages=pages,
            profiles=profiles,
            **make_paths(tmp_path, "store", "rejects"),
        )
        maintenance.dump_store(
            spark, store=f"{tmp_path}/store", documents=f"{tmp_path}/dump-{day}"
        )
        dumps.append(read_input(spark, f"{tmp_path}/dump-{day}", "stored_postings"))

    earlier_ids, later_ids = (
        dict(values(dump, "job_link", "doc_id")) for dump in dumps
    )
    assert earlier_ids.items() < later_ids.items()
    assert len(set(later_ids.values())) == 3
    assert exact_reposts(dumps[1]).count() == 2


def test_compaction_saves_removed_rows_and_is_idempotent(spark, tmp_path):
    documents = [
        make_document(1),
        make_document(2, job_link=f"{BASE_URL}/p/1"),
        make_document(3),
    ]
    first = make_paths(tmp_path / "1", "compacted", "removed")
    second = make_paths(tmp_path / "2", "compacted", "removed")

    maintenance.compact_documents(
        spark, documents=write_table(tmp_path, "stored_postings", documents), **first
    )
    maintenance.compact_documents(
        spark, documents=Table(spark, first["compacted"]).live_folders()[0], **second
    )

    assert values(Table(spark, first["removed"]).read(), "doc_id") == [(1,)]
    assert values(Table(spark, second["compacted"]).read(), "doc_id") == [(2,), (3,)]


def test_reapply_profiles_preserves_unmatched_rows_and_other_columns(
    spark, tmp_path, profiles
):
    documents = [
        make_document(
            1, title="[promo] cook", source="Example jobs", review_note="checked"
        ),
        make_document(2, title="[promo] cook", source=None),
    ]
    path = write_table(tmp_path, "stored_postings", documents)

    maintenance.reapply_profiles(
        spark, documents=path, profiles=profiles, updated=f"{tmp_path}/updated"
    )

    updated_row, unchanged_row = pq.read_table(path).to_pylist()
    updated_row |= {"title": "cook", "logo": PROFILE["logo"], "country": "Canada"}
    assert_same_rows(
        Table(spark, f"{tmp_path}/updated").read(), [updated_row, unchanged_row]
    )


def test_interrupted_date_reject_replay_does_not_double_count(
    spark, tmp_path, profiles, monkeypatch
):
    cards = [
        make_card(1),
        make_card(2, date="2024-06-02"),
        make_card(3, date="2 juin 2024"),
        make_card(4, date="2024-06-02", title=""),
    ]
    paths = {"profiles": profiles} | make_paths(tmp_path, "postings", "rejects")
    ingest.ingest_cards(spark, cards=write_table(tmp_path, "raw_cards", cards), **paths)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(RejectsTable, "replace")
        maintenance.replay_date_rejects(spark, **paths)
    maintenance.replay_date_rejects(spark, **paths)

    assert values(Table(spark, paths["postings"]).read(), "date", "sightings") == [
        (date(2024, 6, 2), 2)
    ]
    assert values(RejectsTable(spark, paths["rejects"]).read(), "page_id") == [
        (3,),
        (4,),
    ]
    assert maintenance.replay_date_rejects(spark, **paths).collect() == []


def test_resumed_weekly_loads_match_single_merge(spark, tmp_path, awkward_dir):
    paths = {
        "cards": f"{awkward_dir}/raw_cards.parquet",
        "profiles": f"{awkward_dir}/site_profiles.parquet",
    }
    paths |= make_paths(tmp_path, "rejects")
    resumed, single_run, merged = make_paths(
        tmp_path, "resumed", "at_once", "merged"
    ).values()
    for store in (resumed, single_run, merged):
        maintenance.import_store(
            spark, documents=f"{awkward_dir}/stored_postings.parquet", store=store
        )

    weekly.refresh_weekly(spark, **paths, store=resumed, until=date(2024, 6, 23))
    assert max(
        row["week_start"] for row in collect_rows(weekly.load_ledger(spark, resumed))
    ) == date(2024, 6, 10)
    for store in (resumed, resumed, single_run):
        weekly.refresh_weekly(spark, **paths, store=store)
    ingest.merge_cards(spark, **paths, store=merged)

    assert_same_rows(
        weekly.load_ledger(spark, resumed), weekly.load_ledger(spark, single_run)
    )
    assert_same_rows(
        PostingStore(spark, resumed).read(), PostingStore(spark, merged).read()
    )


def test_weekly_loads_with_late_arriving_cards_match_single_run(
    spark, tmp_path, profiles
):
    def make_landed_card(page_id, day, link_id, **overrides):
        return make_card(
            page_id, href=f"/p/{link_id}", landed_at=time_at(days=day), **overrides
        )

    batches = [
        [
            make_landed_card(1, 0, 1),
            make_landed_card(2, 8, 1, salary=None),
            make_landed_card(3, 8, 2),
        ],
        [
            make_landed_card(4, 10, 2),
            make_landed_card(5, 10, 3),
            make_landed_card(6, 15, 4),
            make_landed_card(7, 11, 5, title=None),
        ],
        [make_landed_card(9, 6, 4), make_landed_card(8, 6, 3)],
    ]
    inputs = {"cards": f"{tmp_path}/cards", "profiles": profiles}
    for batch_id, batch in enumerate(batches):
        write_table(tmp_path / "cards", "raw_cards", batch, f"wave-{batch_id}")
        incremental = make_paths(tmp_path, "store", "rejects")
        single_run = make_paths(tmp_path / str(batch_id), "store", "rejects")
        for outputs in (incremental, single_run):
            counts = weekly.refresh_weekly(spark, **inputs, **outputs)

        assert_same_rows(
            weekly.load_ledger(spark, incremental["store"]),
            weekly.load_ledger(spark, single_run["store"]),
        )
        assert_same_rows(
            PostingStore(spark, incremental["store"]).read(),
            PostingStore(spark, single_run["store"]).read(),
        )
    assert (
        counts["saved"],
        counts["invalid"],
        weekly.refresh_weekly(spark, **inputs, **incremental),
    ) == (8, 1, {})
    assert values(
        RejectsTable(spark, incremental["rejects"]).read(), "page_id", "errors"
    ) == [(7, "missing_title")]


def test_merge_cards_writes_deduplicated_rejects(spark, tmp_path, profiles):
    cards = write_table(
        tmp_path,
        "raw_cards",
        [make_card(1), make_card(2, date="soon"), make_card(2, date="soon")],
    )
    ingest.merge_cards(
        spark,
        cards=cards,
        profiles=profiles,
        **make_paths(tmp_path, "store", "rejects"),
    )
    assert values(
        RejectsTable(spark, f"{tmp_path}/rejects").read(), "date", "errors"
    ) == [("soon", "invalid_date")]


def test_rejects_files_are_range_partitioned_by_crawl_id(spark, tmp_path):
    rejects = RejectsTable(spark, str(tmp_path))
    df = spark.range(4000).selectExpr(
        "id AS page_id", "pmod(xxhash64(id), 500) AS crawl_id", "'page' AS stage"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rejects.add(df.filter("page_id < 3000"))
        rejects.add(df)
        folders = rejects.table.live_folders()
        rejects.table.compact()

    for folder in folders + rejects.table.live_folders():
        ids_per_file = sorted(
            pq.read_table(file)["crawl_id"].to_pylist()
            for file in Path(folder).glob("*.parquet")
        )
        crawl_ids = [crawl_id for file_ids in ids_per_file for crawl_id in file_ids]
        assert (len(ids_per_file), crawl_ids) == (8, sorted(crawl_ids))
    assert rejects.read().count() == 4000


@pytest.mark.parametrize("compacted", [False, True])
def test_applying_changes_to_previous_export_matches_current_export(
    spark, tmp_path, profiles, compacted
):
    def read_export(name, reader=read_documents):
        return {
            row["job_link"]: row
            for row in collect_rows(
                reader(spark, f"{tmp_path}/{name}").select(*POSTING_FIELDS)
            )
        }

    earlier_cards = [make_card(n, href=f"/p/{n}") for n in range(1, 5)]
    later_cards = [
        make_card(10, href="/p/9"),
        make_card(11, href="/p/1"),
        make_card(12, href="/p/2", salary=None),
    ]
    later_cards += [
        make_card(13, href="/p/3", title="chef"),
        make_card(14, href="/p/3"),
    ]
    inputs = {
        "cards": write_table(tmp_path, "raw_cards", earlier_cards + later_cards),
        "profiles": profiles,
    }
    store = f"{tmp_path}/store"
    cutoff = time_at(minutes=10)
    for name, load_cutoff in (("before", cutoff), ("after", None)):
        ingest.load_cards(
            spark,
            **inputs,
            store=store,
            rejects=f"{tmp_path}/rejects",
            cutoff=load_cutoff,
        )
        if compacted:
            maintenance.consolidate_store(spark, store=store)
        maintenance.export_store(spark, store=store, export=f"{tmp_path}/{name}")
        changes_dir = maintenance.export_changes(
            spark, store=store, since=cutoff, export=f"{tmp_path}/changes"
        )
        assert read_export("before") | read_export(
            "changes", read_changed_documents
        ) == read_export(name)

    actions = values(
        read_changed_documents(spark, f"{tmp_path}/changes"), "job_link", "action"
    )
    lines = [
        line
        for path in Path(changes_dir).glob("*/*.json")
        for line in path.read_text().splitlines()
    ]
    assert actions == [(f"{BASE_URL}/p/2", "changed"), (f"{BASE_URL}/p/9", "inserted")]
    assert [tuple(json.loads(line)) for line in lines] == [POSTING_FIELDS] * 2
    with pytest.raises(ValueError, match="no write labelled"):
        maintenance.export_changes(
            spark, store=store, since=time_at(), export=f"{tmp_path}/changes"
        )


def test_pages_are_parsed_with_layout_as_of_capture_time_or_rejected(
    spark, tmp_path, profiles
):
    selectors = {
        "card_selector": "li",
        "date_selector": "time",
        "business_selector": "b",
        "link_selector": "a",
    }
    layouts = [
        selectors
        | {
            "layout_id": layout_id,
            "site_id": 1,
            "valid_from": time_at(minutes=minute),
            "title_selector": title,
        }
        for layout_id, minute, title in [(7, 2, "a"), (5, 4, "em"), (6, 4, "i")]
    ]
    html = "<li><a href=/p/{}>old</a><i>new</i><time>May 1, 2024</time><b>Mill</b></li>"
    pages = [make_page(n, html=html.format(n)) for n in (1, 2, 3, 4)] + [
        make_page(5, html=None),
        make_page(6, html="<p>none</p>"),
    ]
    pages += [
        make_page(7, html=html.format(7), site_id=2),
        make_page(8, html="<li>empty</li>"),
    ]
    paths = make_paths(tmp_path, "postings", "rejects")

    counts = ingest.ingest_site_layouts(
        spark,
        pages=write_table(tmp_path, "layout_pages", pages * 2),
        layouts=write_table(tmp_path, "site_layouts", layouts),
        profiles=profiles,
        **paths,
    )

    postings = Table(spark, paths["postings"]).read()
    rejects = RejectsTable(spark, paths["rejects"]).read()
    assert values(postings, "page_id", "title", "layout_id") == [
        (2, "old", 7),
        (3, "old", 7),
        (4, "new", 6),
    ]
    expected_errors = {
        1: "no_layout",
        5: "bad_page",
        6: "no_cards",
        7: "no_profile",
        8: "no_date",
    }
    assert values(rejects, "page_id", "errors") == list(expected_errors.items())
    assert counts == {"saved": 3, "broken": 1, "invalid": 0, "set_aside": 4}
