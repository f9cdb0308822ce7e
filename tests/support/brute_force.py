"""Brute-force reference implementations, built on the standard library, for logic that SQL cannot express."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import replace
from datetime import datetime
from html.parser import HTMLParser
from itertools import combinations
from urllib.parse import urljoin

from tests.support.tables import to_arrow_table, assert_same_rows, read_rows, run_duckdb
from vacansift.layouts import JOB_CARD, Field, Layout
from vacansift.operators.site_layouts import SELECTOR_COLUMNS
from vacansift.plans.sql import duckdb_sql
from vacansift.schemas import POSTING_FIELDS

_VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _NodeCollector(HTMLParser):
    """Collects every element and text node along with its path from the root."""

    def __init__(self, html: str):
        super().__init__()
        self.open, self.elements, self.texts = [], [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = {
            "tag": tag,
            "attributes": {name: value or "" for name, value in reversed(attrs)},
        }
        self.elements.append([*self.open, element])
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        positions = [
            position
            for position, element in enumerate(self.open)
            if element["tag"] == tag
        ]
        if positions:
            del self.open[positions[-1] :]

    def handle_data(self, data):
        if self.open and self.open[-1]["tag"] not in ("script", "style"):
            self.texts.append((list(self.open), data))


def _matches_selector(path: list[dict], selector: str | None) -> bool:
    def matches_step(element: dict, step: str) -> bool:
        tag, *classes = step.split(".")
        return tag in ("", element["tag"]) and set(classes) <= set(
            element["attributes"].get("class", "").split()
        )

    if not path or selector is None:
        return False
    *ancestor_steps, last_step = selector.split()
    ancestors = iter(path[:-1])
    return matches_step(path[-1], last_step) and all(
        any(matches_step(element, step) for element in ancestors)
        for step in ancestor_steps
    )


def _is_inside(path: list[dict], container_path: list[dict]) -> bool:
    return (
        len(path) >= len(container_path)
        and path[len(container_path) - 1] is container_path[-1]
    )


def _extract_field_value(field: Field, elements: list, texts: list):
    if field.attribute:
        matches = (
            path[-1]["attributes"]
            for path in elements
            if _matches_selector(path, field.selector)
        )
        values = [
            attributes[field.attribute]
            for attributes in matches
            if field.attribute in attributes
        ]
    else:
        values = [
            text
            for path, text in texts
            if any(
                _matches_selector(path[: end + 1], field.selector)
                for end in range(len(path))[0 if field.nested else -1 :]
            )
        ]
    if field.many:
        return values
    return (" ".join(values) if field.joined else values[0]) if values else None


def records(html: str | None, layout: Layout) -> Iterator[dict]:
    collector = _NodeCollector(html or "")
    for container in (
        path for path in collector.elements if _matches_selector(path, layout.container)
    ):
        depth = len(container) - (not layout.inside_only)
        elements = [
            path[depth:] for path in collector.elements if _is_inside(path, container)
        ]
        texts = [
            (path[depth:], text)
            for path, text in collector.texts
            if _is_inside(path, container)
        ]
        yield {
            name: _extract_field_value(field, elements, texts)
            for name, field in layout.fields.items()
        }


def read_distinct_pages(data_dir: str) -> list[dict]:
    return list(
        {page["page_id"]: page for page in read_rows(data_dir, "result_pages")}.values()
    )


def extract_page_cards(data_dir: str, layout: Layout = JOB_CARD) -> list[dict]:
    """Extract cards from the deduplicated result pages as `raw_cards` rows."""
    return [
        page | card | {"card_pos": position}
        for page in read_distinct_pages(data_dir)
        for position, card in enumerate(records(page["html"], layout))
    ]


def extract_site_layout_cards(data_dir: str) -> Iterator[dict]:
    """Extract cards from the deduplicated layout pages, using each site's layout as of capture time."""
    layouts = sorted(
        read_rows(data_dir, "site_layouts"),
        key=lambda row: (row["valid_from"], row["layout_id"]),
    )
    for page in {
        page["page_id"]: page for page in read_rows(data_dir, "layout_pages")
    }.values():
        candidate_layouts = [
            row
            for row in layouts
            if row["site_id"] == page["site_id"]
            and row["valid_from"] <= page["captured_at"]
        ]
        for row in candidate_layouts[-1:]:
            valid_selectors = {
                name: row[column]
                for name, column in SELECTOR_COLUMNS.items()
                if all(
                    re.fullmatch(r"[a-z]\w*(\.[\w-]+)*", step)
                    for step in (row[column] or "").split(" ")
                )
            }
            fields = {
                name: replace(field, selector=valid_selectors.get(name))
                for name, field in JOB_CARD.fields.items()
            }
            for position, card in enumerate(
                records(
                    page["html"], Layout(valid_selectors.get("container"), fields, True)
                )
            ):
                yield page | card | {
                    "card_pos": position,
                    "layout_id": row["layout_id"],
                }


def run_sql_on_pages(data_dir: str, query_name: str) -> list[dict]:
    """Run a named SQL query with `raw_cards` replaced by the cards extracted from the result pages."""
    return run_duckdb(
        data_dir,
        duckdb_sql(query_name),
        raw_cards=to_arrow_table("raw_cards", extract_page_cards(data_dir)),
    )


def iter_accepted_items(data_dir: str) -> Iterator[dict]:
    """Yield the fields each accepted item sets, plus `captured_at`, ordered by capture time and item ID."""
    accepted_ids = {
        row["item_id"]
        for row in run_duckdb(data_dir, duckdb_sql("validate_items"))
        if row["accepted"]
    }
    profiles = {
        profile["site_id"]: profile for profile in read_rows(data_dir, "site_profiles")
    }
    for item in sorted(
        read_rows(data_dir, "queued_items"),
        key=lambda item: (item["captured_at"], item["item_id"]),
    ):
        if item["item_id"] in accepted_ids:
            site = profiles[item["site_id"]]
            payload = {
                key: value
                for key, value in json.loads(item["payload"]).items()
                if key in POSTING_FIELDS
            }
            link = payload["job_link"]
            yield {
                key: value if isinstance(value, str) else None
                for key, value in payload.items()
            } | {
                "title": " ".join(payload["title"].split())
                .replace(site["unwanted_text"], "")
                .strip(),
                "date": datetime.strptime(
                    " ".join(payload["date"].split()), "%B %d, %Y"
                ).date(),
                "job_link": (
                    link if link.startswith("http") else urljoin(site["base_url"], link)
                ),
                "captured_at": item["captured_at"],
            }


def find_components(nodes: list, edges: Iterator[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            smaller, larger = sorted(
                [component_by_node[left], component_by_node[right]], key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def find_components_by(nodes: list, are_connected: Callable) -> dict:
    return find_components(
        nodes, (pair for pair in combinations(nodes, 2) if are_connected(*pair))
    )


def pick(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row.get(name) for name in columns} for row in rows]


def assert_has_rows(result, expected: list[dict]) -> None:
    """Assert that a DataFrame matches the expected rows, which may have extra columns or omit null ones."""
    assert expected, "the comparison needs rows to mean anything"
    assert_same_rows(result, pick(expected, *result.columns))


def greedy_set_cover(sets: dict[str, set], max_sets: int) -> Iterator[tuple[str, int]]:
    """Yield the name and marginal gain of each greedily selected set."""
    covered = set()
    for _ in range(max_sets):
        negated_gain, name = min(
            (-len(elements - covered), name) for name, elements in sets.items()
        )
        if negated_gain:
            yield name, -negated_gain
            covered |= sets[name]


def expected_store_after_items(data_dir: str) -> list[dict]:
    """Return the stored postings after upserting the accepted items one at a time."""
    store = {
        row["job_link"]: row
        for row in run_duckdb(data_dir, duckdb_sql("compact_store"))
    }
    for item in iter_accepted_items(data_dir):
        stored = store.setdefault(item["job_link"], item)
        if item["captured_at"] >= stored["captured_at"]:
            stored |= item
    return list(store.values())
