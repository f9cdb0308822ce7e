"""Generate small versions of all input tables, covering the edge cases their schemas allow.

All data is synthetic, including the malformed markup, links, JSON and log lines.
The data is skewed: one link, one crawl and one set of field values each account for about a third
of their table. It also contains tied timestamps, orphaned foreign keys and duplicate rows.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from tests.support.tables import BASE_URL, PROFILE, time_at, card_markup, write_table
from vacansift.layouts import JOB_CARD
from vacansift.operators.site_layouts import SELECTOR_COLUMNS
from vacansift.schemas import REQUIRED_FIELDS

TITLES = [
    "line cook",
    "Line  Cook",
    "senior line cook",
    "\n\tfarm\xa0worker ",
    "Pâtissier",
    "truck driver – night shift",
    "registered nurse",
    "line [promo] cook",
    "[promo] baker",
    "$1.* welder",
    "[pro[promo]mo]",
    "[promo]",
    "line\u200bcook",
    "chef 🍳 de partie",
    "cook\x1fhelper\x85",
    'it\'s "50%" <b> & more',
    "",
    " \u3000",
    None,
]
TITLES.append(
    " ".join(f"duty{number}" for number in range(1500)) + " night [promo]cook"
)
DATES = [
    " July  3,\n2024 ",
    "JULY 03, 2024",
    "February 29, 2024",
    "October 10, 1582",
    "January 1, 0001",
    "December 31, 9999",
    "February 29, 2023",
    "July 003, 2024",
    "July 3, 0000",
    "July 3, 24",
    "Jul 3, 2024",
    "July 3,2024",
    "2024-07-03",
    "2024-02-30",
    "Posted on Sep 3,2024",
    "Sept 3, 2024",
    "3 août 2024",
    "July ３, 2024",
    "",
    "\t",
    None,
]
EMPLOYERS = [
    "Northern Farms Ltd.",
    "NORTHERN FARMS",
    "Northern Farm Inc",
    "Northen Farm",
    "Nortern Farms, Ltée",
    "Café  Étoile",
    "Cafe Étoile & Co",
    "Acme",
    "Acne",
    "Co",
    "Inc. Co",
    "***",
    "",
    "  ",
    None,
]
EMPLOYERS += ["Very " * 400 + "Long Name", "Very " * 400 + "Long Game"]
LOCATIONS = [
    ["Laval\n", " (QC) "],
    ["Laval (QC)"],
    ["Banff", None, "(AB)"],
    ["(QC)"],
    ["Remote"],
    ["Hull (qc)"],
    ["Not specified"],
    [" ", "\n"],
    [""],
    [None],
    [],
    None,
]
SALARIES = [
    "$20.00 hourly",
    "$20 to\n$24.50 HOURLY",
    "Pay: $52,000.00 to $48,000 annually + bonus",
    "$900 biweekly",
    "$20.00 annually",
    "$4,100 hourly",
    "$1,23 daily or $150 daily",
    "$18 per hour",
    "",
    " ",
    None,
]
HREFS = [
    "",
    "#",
    "?",
    "#top",
    "?job=7",
    "view/3",
    "../up/3",
    "./a/../b//c/",
    "/a/./b/../../../c",
    "/a//b/.",
    "/p/1;",
    "/p/1;jsessionid=AB?source=x",
    "/p/1?#f",
    " \n/p/\t1",
    "//cdn.example.org/a/../p",
    "///p/2",
    "//[bad",
    "//[::1]:80/p",
    "//a℀b/p",
    "HTTPS:view/3",
    "HTTP://Other.example/P?",
    "Https://a.example/p;#",
    "httpfoo",
    "https:///p",
    "https://[bad/p",
    "https://[v1.x]/p",
    "https://a_b.example/p 1",
    "mailto:hr@example.org",
    "/offre/été",
    None,
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    '{"title": "cut',
    "{} {}",
    "{'title': 'x'}",
]
EDGE_CASE_HTML = [
    '<!-- <article class="action-buttons"> -->',
    "<script>if (a < b) write('<article class=\"action-buttons\"></article>')</script>",
    '<div class="action-buttons"></div><article class="Action-Buttons"></article></p>',
    "<ARTICLE CLASS='action-buttons'><UL class=list-unstyled><li class='salary'> <b>Pay</b>$9 hourly</UL></ARTICLE>",
    '<article class="action-buttons"><h3 class="title"><span class="noctitle"><i>nested</i></span></h3>',
]


def _generate_profiles() -> list[dict]:
    return [
        PROFILE,
        PROFILE
        | {
            "site_id": 2,
            "base_url": "http://b.example:81/en/list;v=1?page=2#end",
            "unwanted_text": "$1.*",
        },
        PROFILE
        | {
            "site_id": 3,
            "source": "Third",
            "base_url": "https://c.example/a//b/",
            "unwanted_text": "",
        },
    ]


def _generate_runs(random: Random) -> list[dict]:
    return [
        {
            "crawl_id": crawl_id,
            "site_id": random.choice([1, 1, 2, 3, 4]),
            "start_url": f"/search/{random.choice('aAbcé')}",
            "delivery": random.choice(["cards"] * 5 + ["pages", "items"]),
            "started_at": time_at(days=random.randrange(0, 50, 5)),
            "stop_reason": random.choice(["finished"] * 5 + ["signal", None]),
            "steps_taken": random.choice([1, 1, 2, 2, 3, 9, 0, -1, None]),
        }
        for crawl_id in range(40)
    ]


def _generate_snapshot(random: Random, runs: list[dict]) -> dict:
    run = runs[0] if random.random() < 0.33 else random.choice(runs)
    captured_at = run["started_at"] + random.choice(
        [timedelta(0), timedelta(microseconds=-1), timedelta(days=11)]
    )
    return {
        "crawl_id": random.choice([run["crawl_id"]] * 19 + [999]),
        "site_id": random.choice([run["site_id"]] * 19 + [2]),
        "step_no": random.choice([1, 1, 1, 2, 2, 3, 5, 0]),
        "captured_at": captured_at,
        "landed_at": captured_at
        + timedelta(hours=random.choice([0, 0.01, 3, 200, -1])),
    }


def _generate_raw_values(random: Random) -> dict:
    def choose_value(default, edge_cases):
        return default if random.random() < 0.7 else random.choice(edge_cases)

    link = "/p/0" if random.random() < 0.5 else f"/p/{random.randrange(150)}"
    return {
        "title": choose_value(
            "line cook", [*TITLES, f"[promo] grade {random.randrange(99)}"]
        ),
        "date": choose_value("June 1, 2024", DATES),
        "business": choose_value("Acme", EMPLOYERS),
        "location_parts": choose_value(["Laval (QC)"], LOCATIONS),
        "salary": choose_value("$20.00 hourly", SALARIES),
        "href": choose_value(link, HREFS),
    }


def _generate_cards(random: Random, runs: list[dict]) -> list[dict]:
    cards = []
    for page_id in random.sample(range(-50, 10_000), 200):
        snapshot = _generate_snapshot(random, runs) | {"page_id": page_id}
        cards += [
            snapshot | _generate_raw_values(random) | {"card_pos": n}
            for n in range(random.randrange(1, 16))
        ]
    for position, site_card in enumerate(
        card for card in cards if card["site_id"] == 3
    ):
        site_card["title"] = (
            f"Top Pick {position % 9}" if position % 4 == 0 else site_card["title"]
        )
    return cards


def _generate_pages(random: Random, runs: list[dict]) -> list[dict]:
    pages = []
    for page_id in random.sample(range(20_000), 70):
        fragments = [
            card_markup(_generate_raw_values(random))
            for _ in range(random.randrange(10))
        ]
        fragments.insert(
            random.randrange(len(fragments) + 1), random.choice(EDGE_CASE_HTML)
        )
        html = (
            "﻿<!DOCTYPE html><body>"
            + "\r\n".join(fragments)
            + random.choice(["</body>", ""])
        )
        html = random.choice([html] * 12 + [html[: html.rfind("</li>")], "", None])
        pages.append(
            _generate_snapshot(random, runs)
            | {"page_id": page_id, "url": f"/search?é={page_id}", "html": html}
        )
    return pages


def _generate_payload(random: Random) -> str | None:
    raw = _generate_raw_values(random)
    link = (
        raw["href"]
        and random.choice([BASE_URL] * 6 + [" HTTPS://a.example", ""]) + raw["href"]
    )
    fields = [(name, raw[name]) for name in ("title", "date", "business", "salary")]
    fields += [("location", "Laval"), ("job_link", link)]
    fields += [
        (name, random.choice(["one", "two", None]))
        for name in ("logo", "source", "country")
    ]
    fields = [
        field
        for field in fields
        if random.random() < (0.98 if field[0] in REQUIRED_FIELDS else 0.6)
    ]
    if random.random() < 0.3:
        name = random.choice(["date", "date", "salary", "title", "Title", "extra"])
        fields.append(
            (
                name,
                random.choice(
                    [5, 0.5, False, [], {"title": "x"}, None, "June 2, 2024"]
                ),
            )
        )
    random.shuffle(fields)
    text = ", ".join(
        f'"{name}": {json.dumps(value, ensure_ascii=random.random() < 0.5)}'
        for name, value in fields
    )
    return (
        random.choice(INVALID_PAYLOADS) if random.random() < 0.1 else f" {{{text}}}\n"
    )


def _generate_log_lines(random: Random) -> list[dict]:
    rows = []
    for crawl_id, num_records in [
        (1, 120),
        (2, 1),
        *((crawl_id, 20) for crawl_id in range(3, 15)),
    ]:
        lines = ["text before the first record"]
        for _ in range(num_records):
            logged_at = time_at(hours=random.randrange(-3, 99))
            header = f"{logged_at:%Y-%m-%d %H:%M:%S} [a [b] {random.choice(['INFO', 'ERROR'])}: "
            link = f" 'job_link': '{BASE_URL}/p/{random.randrange(400)}',"
            lines += random.choice(
                [
                    [f"{header}Processed and saved: {{", link, " 'title': 'x'}"],
                    [
                        f"{header}Processed and saved: {{",
                        link[:-9],
                        "",
                        " 'job_link': '', 'job_link': 'x'",
                    ],
                    [
                        f"{header}Error in process_items: Validation Errors: []",
                        *["\tframe"] * 9,
                    ],
                    [
                        f"{header}Error in process_items: timed out",
                        "2024-02-30 10:00:00 [a] INFO: no such day",
                    ],
                    [
                        f"{header}Error parsing job details: x",
                        "2024-06-03 10:00:00 [a] TRACE: no such level",
                    ],
                    [
                        f"{header}Error in _scrape_pages: x",
                        f"{header}Error processing item: x",
                        header,
                    ],
                    [header[:-1], "2024-06-03 10:00:00 [] INFO: no logger"],
                ]
            )
        line_numbers = sorted(
            random.sample(range(-5_000, 500 * len(lines)), len(lines))
        )
        rows += [
            {"crawl_id": crawl_id, "line_no": n, "line": line}
            for n, line in zip(line_numbers, lines, strict=True)
        ]
    return rows


def _generate_documents(random: Random) -> list[dict]:
    days = [
        date(2024, 1, 1) + timedelta(days=offset)
        for offset in (0, 0, 30, 61, 61, 130, 141, 145, 400)
    ]
    url_suffixes = [""] * 6 + [
        "#a",
        ";JSESSIONID=1/x",
        "?utm_id=1&&source=a&sources=b",
        "?source",
        "?a=1#b?c",
    ]
    documents = []
    for doc_id in random.sample(range(-9, 5_000), 900):
        raw = _generate_raw_values(random)
        origin = random.choice(
            [BASE_URL] * 12 + ["HTTPS://Jobs.Example.org", "", "https://[x"]
        )
        link = f"{origin}/p/{random.randrange(50, 999)}{random.choice(url_suffixes)}"
        documents.append(
            {
                "doc_id": doc_id,
                **{name: raw[name] for name in ("title", "business")},
                "date": random.choice(
                    days * 3 + [None, date(1, 1, 1), date(9999, 12, 31)]
                ),
                "location": raw["location_parts"]
                and " ".join(filter(None, raw["location_parts"]))
                or None,
                "salary": random.choice(
                    [raw["salary"], f"${random.randrange(1500, 2500) / 100} hourly"]
                ),
                "job_link": random.choice([link] * 99 + [""]),
                "logo": random.choice([PROFILE["logo"], "old.gif", None]),
                "source": random.choice(
                    ["Example jobs"] * 3 + ["Third", "Third", "THIRD", None]
                ),
                "country": random.choice(["Canada", "Canada", "", None]),
                "captured_at": time_at(days=random.choice([-20_000, 0, 0, 10, 45])),
                "review_note": random.choice([None, None, "checked"]),
            }
        )
    return documents


def _generate_articles() -> list[dict]:
    bodies = [
        None,
        "<p>no body</p>",
        "<body></body><body><footer>second</footer></body>",
        "<nav><body><li><a href=/outside>x</a></li></body></nav>",
        "<BODY><nav><li><a>A<!-- c -->B</a><li><a href='/b?x=1&amp;y=2'> </a></nav><footer>&copy; me<p>more",
        "<body><article><h1><b>bold</h1><h1>next</h1></article><div class='ads'>no</div><div class='x ad'>yes",
    ]
    return [
        {"page_id": page_id, "url": "/", "html": html}
        for page_id, html in enumerate(bodies * 2)
    ]


def _generate_layouts() -> list[dict]:
    selectors = {"container": JOB_CARD.container} | {
        name: field.selector for name, field in JOB_CARD.fields.items()
    }
    defaults = {
        SELECTOR_COLUMNS[name]: selector for name, selector in selectors.items()
    }
    versions = [
        (1, 3, {}),
        (1, 20, {"card_selector": "article > a"}),
        (1, 20, {"title_selector": "li.business", "salary_selector": None}),
        (
            2,
            -9,
            {"salary_selector": ".salary", "location_selector": "article li.location"},
        ),
        (3, -9, {}),
        (3, 30, {"card_selector": "article "}),
    ]
    return [
        defaults
        | {"layout_id": layout_id, "site_id": site_id, "valid_from": time_at(days=day)}
        | overrides
        for layout_id, (site_id, day, overrides) in enumerate(versions)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    random = Random(seed)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + random.choices(rows, k=len(rows) // 8)
        random.shuffle(rows)
        return rows

    runs = _generate_runs(random)
    documents = _generate_documents(random)
    doc_ids = [document["doc_id"] for document in documents] + [77_777]
    tables = {
        "site_profiles": _generate_profiles(),
        "crawl_runs": runs,
        "raw_cards": with_duplicates(_generate_cards(random, runs)),
        "result_pages": with_duplicates(_generate_pages(random, runs)),
        "queued_items": with_duplicates(
            [
                _generate_snapshot(random, runs)
                | {"item_id": n, "payload": _generate_payload(random)}
                for n in range(700)
            ]
        ),
        "crawl_log": with_duplicates(_generate_log_lines(random)),
        "stored_postings": documents,
        "occupation_labels": [
            {
                "doc_id": doc_id,
                "occupation": random.choice(["food", ""]),
                "held_out": random.random() < 0.25,
            }
            for doc_id in doc_ids[::-5]
        ],
        "pair_labels": [
            {
                "pair_id": pair_id,
                "left_doc_id": left_doc_id,
                "right_doc_id": random.choice(doc_ids),
                "same_vacancy": random.random() < 0.5,
                "held_out": random.random() < 0.25,
            }
            for pair_id, left_doc_id in enumerate(doc_ids[::-5])
        ],
        "pages": _generate_articles(),
    }
    tables |= {
        "layout_pages": tables["result_pages"],
        "site_layouts": _generate_layouts(),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
    return str(output_dir)
