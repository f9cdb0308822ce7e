import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.tables import PROFILE, make_card, make_page, write_table
from vacansift.cli import JOBS, STREAMS, main
from vacansift.plans import named_queries
from vacansift.session import OUTPUT_DIR_KEY, configured
from vacansift.sources.store import PostingStore


@pytest.fixture(autouse=True)
def restored_session(spark):
    with configured(spark, {OUTPUT_DIR_KEY: ""}):
        yield


@pytest.fixture
def store_options(tmp_path):
    profiles_path = write_table(tmp_path, "site_profiles", [PROFILE])
    return [
        "--profiles",
        profiles_path,
        "--store",
        f"{tmp_path}/store",
        "--rejects",
        f"{tmp_path}/rejects",
    ]


def test_jobs_and_streams_write_to_same_store_and_print_results(
    tmp_path, store_options, capsys
):
    write_table(tmp_path / "pages", "result_pages", [make_page(1, make_card())])
    options = ["--pages", f"{tmp_path}/pages", *store_options]

    main(["job", "crawl_to_store", *options])
    main(["stream", "pages_to_store", "--checkpoint", f"{tmp_path}/progress", *options])
    main(["job", "consolidate_store", "--store", f"{tmp_path}/store"])

    counts, superseded = map(json.loads, capsys.readouterr().out.splitlines())
    assert (counts["saved"], len(superseded)) == (1, 2)


def test_layout_file_supports_custom_site_markup(spark, tmp_path, store_options):
    fields = {
        "title": ["first_text", "a"],
        "date": ["first_text", "time"],
        "business": ["first_text", "b"],
        "location_parts": ["all_text", "address"],
        "salary": ["joined_text", "i"],
        "href": ["attribute", "a", "href"],
    }
    (tmp_path / "site.json").write_text(
        json.dumps({"container": "tr", "fields": fields})
    )
    html = "<table><tr><td><a href=/p/9>baker</a><time>May 1, 2024</time><b>Mill</b></td></tr></table>"
    pages_path = write_table(tmp_path, "result_pages", [make_page(1, html=html)])

    main(
        [
            "job",
            "crawl_to_store",
            "--pages",
            pages_path,
            "--layout",
            f"{tmp_path}/site.json",
            *store_options,
        ]
    )

    (posting,) = PostingStore(spark, f"{tmp_path}/store").read().collect()
    assert (posting.title, posting.business, posting.location) == (
        "baker",
        "Mill",
        "Not specified",
    )


def test_query_writes_result_and_retains_tables_with_keep_option(tmp_path, small_dir):
    options = [
        "--data-dir",
        small_dir,
        "--keep",
        f"{tmp_path}/kept",
        "--output",
        f"{tmp_path}/result",
    ]

    main(["query", "ingest_pages", *options])

    assert pq.read_table(tmp_path / "result").num_rows > 0
    assert {path.name for path in (tmp_path / "kept").iterdir()} == {
        "postings",
        "rejects",
    }


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [*(function.__name__ for function in JOBS + STREAMS), *named_queries()]
    assert [name for name in names if f"`{name}`" not in readme] == []
