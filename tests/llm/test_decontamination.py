from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    BENCHMARK_QUESTION,
    assert_annotated_rows,
    documents,
    make_documents,
    make_edge_case_benchmark,
)
from vacansift.llm.decontamination import find_contamination, winnow
from vacansift.llm.support.arrays import split_words
from vacansift.llm.tables import read_benchmark

_WORD_STRATEGY = st.sampled_from("abc")


def make_benchmark(spark, texts):
    items = [{"item_id": item_id, "text": text} for item_id, text in enumerate(texts)]
    return items, spark.createDataFrame(pa.Table.from_pylist(items, BENCHMARK_SCHEMA))


@settings(deadline=None)
@given(
    st.lists(_WORD_STRATEGY),
    st.lists(_WORD_STRATEGY, min_size=1, max_size=20),
    st.lists(_WORD_STRATEGY),
)
def test_shared_window_yields_same_fingerprint_at_same_offset(prefix, shared, suffix):
    (position,), (fingerprint,) = winnow(
        split_words(pa.array([" ".join(shared)])), len(shared)
    )
    winnowed = winnow(
        split_words(pa.array([" ".join(prefix + shared + suffix)])), len(shared)
    )
    assert (len(prefix) + position, fingerprint) in zip(*winnowed, strict=True)


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_match_brute_force(spark, odd, odd_rows, odd_dir):
    result = find_contamination(
        odd("item_ids", "Contaminated", "window"), read_benchmark(spark, odd_dir)
    )
    assert_annotated_rows(
        result,
        brute_force.expected_contamination(odd_rows, make_edge_case_benchmark(), 10),
    )


def test_two_word_vocabulary_with_many_partial_matches(spark):
    rng = Random(8)
    rows = make_documents(
        " ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(150)
    )
    items, benchmark_df = make_benchmark(
        spark, [" ".join(rng.choices("ab", k=size)) for size in (7, 9, 10, 11, 25)]
    )
    result = find_contamination(documents(spark, rows), benchmark_df)
    assert_annotated_rows(
        result, brute_force.expected_contamination(rows, items, 10), clashing=False
    )


def test_flags_ten_word_overlap_but_not_nine(spark, empty_dir):
    words = BENCHMARK_QUESTION.split()
    docs = documents(
        spark,
        make_documents(
            [
                " ".join(words[1:10]),
                " ".join(words[10:]),
                "So: " + "-".join(words[1:11]),
            ]
        ),
    )

    result = (
        find_contamination(docs, make_benchmark(spark, [BENCHMARK_QUESTION])[1])
        .orderBy("doc_id")
        .collect()
    )

    assert [row.hit_spans for row in result] == [[], [], [(1, 11)]]
    assert (
        find_contamination(docs, read_benchmark(spark, empty_dir))
        .filter("NOT contaminated")
        .count()
        == 3
    )
