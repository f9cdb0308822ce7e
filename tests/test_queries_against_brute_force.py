"""Check exact queries that cannot be expressed in SQL against brute-force Python reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby

from tests.support import brute_force
from tests.support.brute_force import assert_has_rows, run_sql_on_pages
from tests.support.tables import to_arrow_table, read_rows, run_duckdb
from vacansift.layouts import JOB_CARD, Layout, nested_text
from vacansift.plans import loads, monitoring, postings, stages
from vacansift.plans.sql import duckdb_sql


def test_extract_cards(spark, data_dir):
    assert_has_rows(
        stages.extract_cards(spark, data_dir), brute_force.extract_page_cards(data_dir)
    )


def test_extract_page_records(spark, data_dir):
    expected = [
        page | record
        for page in read_rows(data_dir, "pages")
        for record in list(brute_force.records(page["html"], stages.ARTICLE_PAGE))[:1]
    ]
    assert_has_rows(stages.extract_page_records(spark, data_dir), expected)


def test_hidden_field_values(spark, data_dir):
    field_names = ("title", "date", "business", "salary")
    nested_fields = {
        f"all_{name}": nested_text(JOB_CARD.fields[name].selector)
        for name in field_names
    }
    expected = [
        card
        | {
            "field": name,
            "cause": "nested_only" if card[name] is None else "blank_first",
            "full_text": text,
        }
        for card in brute_force.extract_page_cards(
            data_dir, Layout(JOB_CARD.container, {**JOB_CARD.fields, **nested_fields})
        )
        for name in field_names
        if not (card[name] or "").strip()
        and (text := " ".join(" ".join(card[f"all_{name}"]).split()))
    ]
    assert_has_rows(monitoring.hidden_field_values(spark, data_dir), expected)


def test_ingest_pages(spark, data_dir):
    assert_has_rows(
        loads.ingest_pages(spark, data_dir), run_sql_on_pages(data_dir, "ingest_cards")
    )


def test_crawl_to_store(spark, data_dir):
    assert_has_rows(
        loads.crawl_to_store(spark, data_dir),
        run_sql_on_pages(data_dir, "merge_postings"),
    )


def test_pages_to_item_queue(spark, data_dir):
    pages_by_id = {
        page["page_id"]: page for page in brute_force.read_distinct_pages(data_dir)
    }
    expected = [
        pages_by_id[record["page_id"]] | record
        for record in run_sql_on_pages(data_dir, "build_postings")
    ]
    assert_has_rows(loads.pages_to_item_queue(spark, data_dir), expected)


def test_reject_sink(spark, data_dir):
    site_ids = {profile["site_id"] for profile in read_rows(data_dir, "site_profiles")}
    expected = [
        card for card in run_sql_on_pages(data_dir, "checked_cards") if card["stage"]
    ] + [
        page | {"stage": "page", "errors": "bad_page"}
        for page in brute_force.read_distinct_pages(data_dir)
        if page["html"] is None and page["site_id"] in site_ids
    ]
    assert_has_rows(loads.reject_sink(spark, data_dir), expected)


def test_merge_all_deliveries(spark, data_dir):
    deliveries = {
        "pages": run_sql_on_pages(data_dir, "ingest_cards"),
        "cards": run_duckdb(data_dir, duckdb_sql("ingest_cards")),
        "items": {
            item["job_link"]: item for item in brute_force.iter_accepted_items(data_dir)
        }.values(),
    }
    candidates = defaultdict(list)
    for delivery, rows in deliveries.items():
        for row in rows:
            candidates[row["job_link"]].append(row | {"delivery": delivery})
    expected = [
        max(rows, key=lambda row: row["captured_at"]) | {"deliveries": len(rows)}
        for rows in candidates.values()
    ]
    assert_has_rows(loads.merge_all_deliveries(spark, data_dir), expected)


def test_covering_searches(spark, data_dir):
    runs_by_id = {run["crawl_id"]: run for run in read_rows(data_dir, "crawl_runs")}
    searches_by_site = defaultdict(lambda: defaultdict(set))
    for sighting in run_duckdb(data_dir, duckdb_sql("normalize_postings")):
        if run := runs_by_id.get(sighting["crawl_id"]):
            searches_by_site[run["site_id"]][run["start_url"]].add(sighting["job_link"])
    expected = []
    for site_id, searches in searches_by_site.items():
        covered = 0
        for round_no, (url, gain) in enumerate(
            brute_force.greedy_set_cover(searches, 10), start=1
        ):
            covered += gain
            counts = {
                "links": len(searches[url]),
                "new_links": gain,
                "covered": covered,
            }
            expected.append(
                {"site_id": site_id, "round": round_no, "start_url": url} | counts
            )
    assert_has_rows(monitoring.covering_searches(spark, data_dir), expected)


def test_vacancy_clusters(spark, data_dir):
    documents = {
        row["doc_id"]: row
        for row in run_duckdb(data_dir, duckdb_sql("folded_documents"))
    }
    links = {
        row["doc_id"]: row["canonical_link"]
        for row in run_duckdb(data_dir, duckdb_sql("canonical_links"))
    }
    match_keys = {
        doc_id: (row["title_key"], row["business_key"], row["location_key"])
        for doc_id, row in documents.items()
        if row["comparable"] and row["date"]
    }

    def are_connected(left, right):
        is_repost = match_keys.get(left, left) == match_keys.get(right, right)
        is_repost = (
            is_repost
            and abs(documents[left]["date"] - documents[right]["date"]).days <= 30
        )
        return is_repost or links[left] == links[right]

    expected = [
        {
            "doc_id": doc_id,
            "vacancy_id": min(cluster),
            "documents": len(cluster),
            "sources": len(
                {documents[member]["source"] for member in cluster} - {None}
            ),
        }
        for doc_id, cluster in brute_force.find_components_by(
            list(documents), are_connected
        ).items()
    ]
    assert_has_rows(postings.vacancy_clusters(spark, data_dir), expected)


def test_employer_clusters(spark, data_dir):
    def normalize_name(name):
        runs = groupby(
            name.lower(), key=lambda char: char.isalpha() or char.isdecimal()
        )
        words = ["".join(run) for is_word, run in runs if is_word]
        has_legal_suffix = len(words) > 1 and words[-1] in (
            "inc",
            "ltd",
            "ltée",
            "limited",
            "corp",
            "co",
        )
        return " ".join(words[:-1] if has_legal_suffix else words)

    def are_connected(left, right):
        short, long = sorted([normalized_names[left], normalized_names[right]], key=len)
        prefix_len = next(
            (
                n
                for n, pair in enumerate(zip(short, long, strict=False))
                if pair[0] != pair[1]
            ),
            len(short),
        )
        return short == long or (
            len(short) >= 8
            and long[prefix_len + 1 :] in (short[prefix_len:], short[prefix_len + 1 :])
        )

    doc_counts = Counter(
        row["business"] for row in read_rows(data_dir, "stored_postings")
    )
    normalized_names = {
        name: normalize_name(name)
        for name in doc_counts
        if name and normalize_name(name)
    }
    expected = [
        {
            "business": name,
            "employer": min(cluster, key=lambda member: (-doc_counts[member], member)),
            "documents": doc_counts[name],
            "spellings": len(cluster),
        }
        for name, cluster in brute_force.find_components_by(
            list(normalized_names), are_connected
        ).items()
    ]
    assert_has_rows(postings.employer_clusters(spark, data_dir), expected)


def test_ingest_site_layouts(spark, data_dir):
    cards = list(brute_force.extract_site_layout_cards(data_dir))
    layout_by_page = {card["page_id"]: card["layout_id"] for card in cards}
    postings = run_duckdb(
        data_dir,
        duckdb_sql("ingest_cards"),
        raw_cards=to_arrow_table("raw_cards", cards),
    )
    expected = [
        posting | {"layout_id": layout_by_page[posting["page_id"]]}
        for posting in postings
    ]
    assert_has_rows(loads.ingest_site_layouts(spark, data_dir), expected)
