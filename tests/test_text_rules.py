import sys
from datetime import UTC, date, datetime

import pytest
from hypothesis import strategies as st

from tests.support.examples import draw_examples, joined, text_from_fragments
from tests.support.tables import evaluate_expression
from vacansift.functions import dates, places, salaries, text
from vacansift.functions.syntax import struct_of


def test_whitespace_handling_matches_python(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    whitespace_chars = {character for character in characters if character.isspace()}
    all_chars = "".join(characters)

    (collapsed,) = evaluate_expression(
        spark, text.collapse_whitespace("t"), t=[all_chars]
    )
    stripped = evaluate_expression(spark, text.strip("t"), t=characters[:0x3100])

    assert len(whitespace_chars) == 29
    assert collapsed == " ".join(all_chars.split())
    assert stripped == [character.strip() for character in characters[:0x3100]]


def test_clean_title_collapses_whitespace_removes_marker_and_strips(spark):
    titles = draw_examples(
        text_from_fragments(
            "a",
            "[promo]",
            "[pro",
            "mo]",
            "[PROMO]",
            " ",
            "\n",
            "\xa0",
            "\N{ZERO WIDTH SPACE}",
        ),
        500,
    )
    expected = [
        " ".join(title.split()).replace("[promo]", "").strip() for title in titles
    ]
    assert evaluate_expression(
        spark, text.clean_title("t", "'[promo]'"), t=[*titles, None]
    ) == [*expected, None]


def test_trigrams_use_code_points(spark):
    texts = draw_examples(text_from_fragments("a", "b", "é", "🍳", "\n", " "), 300)
    expected = [
        list(dict.fromkeys(t[start : start + 3] for start in range(len(t) - 2)))
        for t in texts
    ]
    assert evaluate_expression(spark, text.trigrams("t"), t=texts) == expected


def test_parse_long_date_matches_strptime(spark):
    def parse_with_strptime(date_string):
        try:
            return datetime.strptime(date_string.strip(), "%B %d, %Y").date()
        except ValueError:
            return None

    months = ["February", "JULY", "october", "May", "Jul", "Juli", "Augustus"]
    years = [
        "2024",
        "2023",
        "1900",
        "2000",
        "1582",
        "0001",
        "9999",
        "0000",
        "24",
        "20245",
        "+2024",
    ]
    days = st.integers(0, 32).map(str) | st.sampled_from(
        ["03", "003", "29", "30", "31"]
    )
    date_strings = draw_examples(
        joined(
            months, [" ", " ", "\t\xa0"], days, [", ", ", ", ",\n ", ",", " "], years
        ),
        2000,
    )

    parsed = evaluate_expression(
        spark, dates.parse_long_date(text.collapse_whitespace("t")), t=date_strings
    )

    assert parsed == [parse_with_strptime(value) for value in date_strings]
    assert sum(day is not None for day in parsed) > 200


def test_parse_lenient_date_accepts_only_supported_formats(spark):
    valid_dates = [
        "2024-07-03",
        "Posted on 2024-07-03",
        "Jul 3, 2024",
        "jul 03,2024",
        "Posted on July 3,2024",
    ]
    invalid_dates = [
        "2024-7-3",
        "0000-07-03",
        "posted on July 3, 2024",
        "Posted on Posted on Jul 3, 2024",
        "Sept 3, 2024",
    ]
    parsed = evaluate_expression(
        spark, dates.parse_lenient_date("t"), t=valid_dates + invalid_dates
    )
    assert parsed == [date(2024, 7, 3)] * len(valid_dates) + [None] * len(invalid_dates)


def test_day_and_week_boundaries_use_utc(spark):
    timestamps = [
        datetime(2024, 6, 3, tzinfo=UTC),
        datetime(1969, 12, 28, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate_expression(spark, dates.utc_day("t"), t=timestamps) == [
        date(2024, 6, 3),
        date(1969, 12, 28),
    ]
    assert evaluate_expression(
        spark, dates.week_start(dates.utc_day("t")), t=timestamps
    ) == [date(2024, 6, 3), date(1969, 12, 22)]


def test_join_location_preserves_inner_whitespace_and_defaults_only_without_parts(
    spark,
):
    parts = [
        ["Laval\n", " (QC) "],
        [" ", "\n"],
        [""],
        ["A", None, "B"],
        [None],
        [],
        None,
    ]
    expected = ["Laval\n  (QC)", "", "", "A B", *["Not specified"] * 3]
    assert evaluate_expression(spark, places.join_location("p"), p=parts) == expected


@pytest.mark.parametrize(
    ("salary", "expected"),
    [
        ("Pay:\n$24.50 to $20 HOURLY + $5 daily", (20, 24.5, "hourly", 46_280)),
        ("$1,23 daily or $1,230.5 biweekly", (1230.5, 1230.5, "biweekly", 31_993)),
        ("$1 to $2 to $3 monthly", (2, 3, "monthly", 30)),
        ("$20. hourly", (None, None, None, None)),
    ],
)
def test_salary_parsing_uses_first_complete_match(spark, salary, expected):
    pay_expr = struct_of(
        salaries.parse_pay_range(salaries.extract_pay_terms("s")).values()
    )
    assert (
        tuple(evaluate_expression(spark, pay_expr, s=[salary])[0].values()) == expected
    )
