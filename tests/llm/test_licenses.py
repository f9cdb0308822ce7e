import textwrap
from collections import defaultdict
from pathlib import Path

import pytest

from tests.llm.corpus import assert_annotated_rows, documents, make_documents
from vacansift.llm.license_digests import LONG_LICENSE_DIGESTS
from vacansift.llm.license_texts import LICENSE_TEXTS, iter_license_texts
from vacansift.llm.licenses import (
    canonicalize_text,
    describe,
    read_catalogue,
    scan_licenses,
)

# The copyright holders in these tests are fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2019-2024 Example Works. All rights reserved."


@pytest.fixture(scope="module")
def published():
    """Return the license texts installed on Debian-based systems, keyed by file name."""
    texts = {
        path.name: path.read_text(encoding="utf-8")
        for path in Path("/usr/share/common-licenses").glob("*")
    }
    return texts or pytest.skip("this system has no published licence texts")


def format_as_comment(text: str, width: int) -> str:
    return "\n".join(
        f" * {line}"
        for paragraph in text.split("\n")
        for line in textwrap.wrap(paragraph, width)
    )


@pytest.mark.parametrize(
    ("variant", "plain"),
    [
        (
            "THE  “Licence”,\r\nsee HTTPS://a.example",
            'the "license" see http://a.example',
        ),
        (
            "© Someone\n1. Sub-license & sell\n(b) the copyright\nowner",
            "sublicense and sell the copyright holder",
        ),
        (f"# {COPYRIGHT_NOTICE}\n# All rights reserved.\n# Ｆree", "free"),
    ],
)
def test_canonicalization_ignores_allowed_variations(variant, plain):
    assert canonicalize_text(variant) == canonicalize_text(plain)


def test_each_canonical_text_maps_to_one_license():
    licenses_by_text = defaultdict(set)
    for name, text in iter_license_texts():
        licenses_by_text[canonicalize_text(text)].add(name)
    assert [names for names in licenses_by_text.values() if len(names) > 1] == []


def test_matches_full_texts_paragraphs_and_lines_but_not_mentions(spark):
    cases = [
        (f"{COPYRIGHT_NOTICE}\n\n{format_as_comment(text.upper(), 47)}", [name], True)
        for name, text in LICENSE_TEXTS.items()
    ]
    cases += [
        (
            f"The MIT Licence (MIT)\n\n{COPYRIGHT_NOTICE}\n{LICENSE_TEXTS['MIT']}",
            ["MIT"],
            True,
        ),
        (f"A story.\n\n{LICENSE_TEXTS['MPL-2.0']}\n\nThe end.", ["MPL-2.0"], False),
        (
            "Intro\n// SPDX-License-Identifier: Apache-2.0\nreleased under the GPLv3!",
            ["Apache-2.0", "GPL-3.0"],
            False,
        ),
        (f"A poem.\n{COPYRIGHT_NOTICE}", ["LicenseRef-All-Rights-Reserved"], False),
        (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), [], False),
        ("This is not released under the MIT License.", [], False),
    ]
    result = scan_licenses(
        documents(spark, make_documents(text for text, _, _ in cases))
    ).orderBy("doc_id")
    assert [
        (row.text, row.licenses, row.is_license_text) for row in result.collect()
    ] == cases


@pytest.mark.parametrize("width", [24, 47, 200])
def test_embedded_license_matches_only_when_complete(spark, width):
    long_texts = {name: text for name, text in LICENSE_TEXTS.items() if len(text) > 100}
    cases = []
    for name, text in long_texts.items():
        header = format_as_comment(
            text.replace("icense", "icence").replace("HOLDER", "OWNER"), width
        ).replace("\n", "\n *\n")
        cases.append(
            (
                f"Copyright Example Works\n{header}\nint main;",
                [(1, 1 + header.count("\n"), name)],
            )
        )
        cases.append((f"{header} except on Sundays\nint main;", []))
        cases.append((f"{header.rpartition(' ')[0]}\nint main;", []))
    result = scan_licenses(
        documents(spark, make_documents(text for text, _ in cases))
    ).orderBy("doc_id")
    # At one wrap width, the first line of the Apache header matches as a standalone notice even if the rest is modified.
    notice = " * Licenced under the Apache Licence, Version 2.0\n"
    expected = [
        [(0, 0, "Apache-2.0")] if text.startswith(notice) else matches
        for text, matches in cases
    ]
    assert [row.license_matches for row in result.collect()] == expected


def test_stored_digests_match_published_texts(published):
    for name in ("Apache-2.0", "CC0-1.0", "GPL-3", "LGPL-3", "MPL-2.0"):
        terms, end_marker, _ = published[name].partition("END OF TERMS AND CONDITIONS")
        stored_digests = {
            tuple(fields)
            for license_id, *fields in LONG_LICENSE_DIGESTS
            if license_id.startswith(name)
        }
        assert stored_digests == set(
            map(describe, [published[name], terms + end_marker, terms])
        )


def test_long_licenses_match_standalone_and_concatenated(spark, published):
    apache = published["Apache-2.0"].replace(
        "Copyright [yyyy] [name of copyright owner]", COPYRIGHT_NOTICE
    )
    cases = [
        (apache, ["Apache-2.0"], True),
        (
            published["GPL-3"]
            .upper()
            .replace("LICENSE", "LICENCE")
            .replace("\n", "\r\n# "),
            ["GPL-3.0"],
            True,
        ),
        (
            f"Terms\n{apache}\n{published['MPL-2.0']}{LICENSE_TEXTS['ISC']}",
            ["Apache-2.0", "ISC", "MPL-2.0"],
            False,
        ),
        (
            published["LGPL-3"].replace("You may convey", "You may not convey"),
            [],
            False,
        ),
    ]
    result = scan_licenses(
        documents(spark, make_documents(text for text, _, _ in cases))
    ).orderBy("doc_id")
    assert [(row.licenses, row.is_license_text) for row in result.collect()] == [
        case[1:] for case in cases
    ]


def test_reads_catalogue_from_directory_of_text_files(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text(
        LICENSE_TEXTS["Zlib"].replace("software", "recipe")
    )
    docs = documents(
        spark,
        make_documents(
            [
                f"Soup{LICENSE_TEXTS['Zlib'].replace('software', 'recipe')}Enjoy!",
                LICENSE_TEXTS["Zlib"],
            ]
        ),
    )

    result = scan_licenses(docs, read_catalogue(spark, str(tmp_path))).orderBy("doc_id")

    assert [row.licenses for row in result.collect()] == [["Own-1.0"], []]


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_with_custom_catalogue(spark, odd, odd_rows):
    entries = [
        ("Own", "Subscribe - now."),
        ("Own", "subscribe now"),
        ("Twin", "SUBSCRIBE NOW"),
        (None, "one"),
    ]
    catalogue = spark.createDataFrame(
        [*entries, ("Blank", "?"), ("Null", None)], "license string, text string"
    )

    def expected_matches(text):
        line_numbers = [
            i
            for i, line in enumerate((text or "").split("\n"))
            if "subscribe now" in line.lower()
        ]
        return [
            {"first_line": i, "last_line": i, "license": name}
            for i in line_numbers
            for name in ("Own", "Twin")
        ]

    expected = [
        row
        | {"license_matches": expected_matches(row["text"]), "is_license_text": False}
        for row in odd_rows
    ]
    assert_annotated_rows(scan_licenses(odd("licenses", "digest"), catalogue), expected)
