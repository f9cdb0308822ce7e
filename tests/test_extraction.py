import pyarrow as pa
import pytest

from tests.support import brute_force
from tests.support.examples import draw_examples, text_from_fragments
from tests.support.tables import (
    assert_same_rows,
    make_card,
    frame,
    make_page,
    collect_rows,
)
from vacansift.layouts import (
    Layout,
    all_text,
    attribute,
    first_text,
    joined_text,
    nested_text,
)
from vacansift.operators.extraction import extract_cards, extract_records

LAYOUT = Layout(
    container="div.job",
    fields={
        "first": first_text("ul li.a"),
        "all": all_text("li"),
        "joined": joined_text(".a.b"),
        "nested": nested_text("ul"),
        "href": attribute("a", "HREF"),
        "image": attribute("li img", "src"),
    },
)


def extract_rows(spark, pages, layout=LAYOUT, **options):
    table = pa.table(
        {"n": pa.array(range(len(pages))), "html": pa.array(pages, pa.string())}
    )
    return collect_rows(
        extract_records(spark.createDataFrame(table), layout, **options).orderBy(
            "n", "position"
        )
    )


def test_extraction_matches_stdlib_parser_on_malformed_html(spark):
    # Synthetic HTML fragments, concatenated at random.
    html_strategy = text_from_fragments(
        *[
            '<div class="job">',
            "<DIV class='x job'>",
            '<div class="Job">',
            "</div>",
            "<ul>",
            "<ul>",
            "</ul>",
        ],
        *[
            '<li class="a">',
            "<li class = 'b\ta' class=c>",
            "<li class=ab>",
            "</li>",
            "</LI >",
            "<b>",
            "</b>",
            "</p>",
        ],
        *[
            "<a>",
            '<a title="a > b" href="/p?a=1&amp;b=2">',
            "<a href>",
            "</a>",
            "<br>",
            "<img src=x/>",
            "<i/>",
        ],
        *[
            "text",
            " ",
            "\n",
            "&eacute;&#x24;",
            "<!-- <li class='a'> -->",
            "<script>'</div><li>'</script>",
        ],
        *[
            "<!-- <div class=job> -->",
            "<style><div class=job></style>",
            "<p title='<div class=job>'>",
        ],
        max_size=40,
    )
    pages = [
        f'<div class="job"><ul>{html}' for html in draw_examples(html_strategy, 1500)
    ]
    expected = [
        {"n": n, "position": position} | record
        for n, html in enumerate(pages)
        for position, record in enumerate(brute_force.records(html, LAYOUT))
    ]
    assert_same_rows(extract_rows(spark, pages), expected)


@pytest.mark.parametrize(
    ("inside", "texts"),
    [
        ("A &amp; B < C", ["A & B < C"]),
        (" <span>label</span>$20", [" ", "$20"]),
        ("A<br>B<!-- c -->C", ["A", "B", "C"]),
        ('cut in a tag<span class="la', ["cut in a tag"]),
        ("cut in a comment<!-- <li>no", ["cut in a comment"]),
        ("cut in a script<script>let li = '<li>no", ["cut in a script"]),
    ],
)
def test_extracts_text_nodes(spark, inside, texts):
    assert extract_rows(spark, [f'<div class="job"><li>{inside}'])[0]["all"] == texts


def test_duplicate_records_are_parsed_in_their_own_context(spark):
    record = '<div class="job"><li>a</p>b</li></div>'
    rows = extract_rows(
        spark, [record * 2, f"<p>{record}{record}", f"<!--{record}-->{record}"] * 20
    )
    assert [row["all"] for row in rows] == [
        ["a", "b"],
        ["a", "b"],
        ["a"],
        ["a", "b"],
        ["a", "b"],
    ] * 20


def test_query_parameters_are_not_decoded_as_html_entities(spark):
    (record,) = extract_rows(
        spark, ['<div class="job"><a href="/p?a=1&copy=2&region=3&amp;b=&#x24;">']
    )
    assert record["href"] == "/p?a=1&copy=2&region=3&b=$"


def test_only_pages_with_null_html_are_marked_bad(spark):
    pages = [None, "", "<p>no cards</p>"]
    assert extract_rows(spark, pages) == []
    assert [
        (row["n"], row["position"], row["all"])
        for row in extract_rows(spark, pages, mark_bad_pages=True)
    ] == [(0, None, None)]


def test_corrupt_pages_do_not_fail_the_job(spark):
    # Synthetic corruption: an invalid UTF-8 byte, and a numeric character reference too long to parse.
    corruption_expr = (
        "IF(id = 0, CAST(X'FF' AS string), concat('&#', repeat('9', 5000), ';'))"
    )
    pages = spark.range(2).selectExpr(
        "id", f"concat('<div class=job><li>a', {corruption_expr}) AS html"
    )
    records = (
        extract_records(pages, LAYOUT, mark_bad_pages=True)
        .orderBy("id")
        .select("position", "all")
    )
    assert records.collect() == [(0, ["a\N{REPLACEMENT CHARACTER}"])] * 2


def test_parses_layout_from_json():
    layout = Layout.from_json(
        '{"container": "p", "fields": {"t": ["first_text", "b"], "h": ["attribute", "a", "x"]}}'
    )
    assert layout == Layout("p", {"t": first_text("b"), "h": attribute("a", "x")})


def test_rejects_unsupported_selectors_before_running_a_job(spark):
    with pytest.raises(ValueError, match="unsupported selector"):
        extract_rows(spark, [], Layout("ul > li", {}))


def test_oversized_character_reference_does_not_drop_cards(spark):
    # Deliberately corrupted markup: these numbers exceed Python's digit limit for string-to-int conversion.
    oversized_ref, zero_padded_ref = f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"
    html = make_page(
        1, make_card(), make_card(title="TITLE", href="/HREF"), make_card()
    )["html"]
    html = html.replace("TITLE", f"a{oversized_ref}{zero_padded_ref}b").replace(
        "HREF", f"{oversized_ref}{zero_padded_ref}"
    )

    cards = (
        extract_cards(frame(spark, "result_pages", [make_page(1, html=html)]))
        .orderBy("card_pos")
        .collect()
    )

    corrupt_fields = "a\N{REPLACEMENT CHARACTER}Ab", "/\N{REPLACEMENT CHARACTER}A"
    assert [(card.title, card.href) for card in cards] == [
        ("cook", "/p/1"),
        corrupt_fields,
        ("cook", "/p/1"),
    ]
