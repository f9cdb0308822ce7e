"""Tests for the corpus queries on sample, edge-case and empty tables."""

from collections import Counter
from zlib import crc32

import pytest

from tests.llm import brute_force
from tests.llm.brute_force import sha256_hex
from tests.llm.corpus import count_rows_by
from tests.llm.test_mixing import assert_meets_targets
from tests.support.tables import read_rows, collect_rows
from vacansift.llm import queries


@pytest.fixture(scope="module")
def sample(sample_dir):
    return read_rows(sample_dir, "documents")


def assert_result_equals(result, expected: list[dict]) -> None:
    assert count_rows_by(result, *result.columns) == count_rows_by(
        expected, *result.columns
    )


def test_near_duplicates(spark, sample_dir, sample):
    assert_result_equals(
        queries.near_duplicates(spark, sample_dir),
        brute_force.expected_near_duplicate_groups(sample, 2),
    )


def test_repeated_bytes(spark, sample_dir, sample):
    deduplicated = brute_force.expected_byte_dedup(sample, 50)
    expected = [
        row
        | {
            "n_spans": len(row["removed_spans"]),
            "kept_sha256": sha256_hex(row["kept_bytes"]),
        }
        for row in deduplicated
    ]
    assert_result_equals(queries.repeated_bytes(spark, sample_dir), expected)


def test_repeated_words(spark, sample_dir, sample):
    deduplicated = brute_force.expected_window_dedup(sample, 13)
    expected = [
        row | {"kept_sha256": sha256_hex(row["kept_text"])} for row in deduplicated
    ]
    assert_result_equals(queries.repeated_words(spark, sample_dir), expected)


def test_common_lines(spark, sample_dir, sample):
    expected = [
        row | {"kept_sha256": sha256_hex(row["kept_text"])}
        for row in brute_force.expected_line_dedup(sample, 10)
    ]
    assert_result_equals(queries.common_lines(spark, sample_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_contamination(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    annotated = brute_force.expected_contamination(
        read_rows(data_dir, "documents"), read_rows(data_dir, "benchmark"), 10
    )
    expected = [
        row
        | {
            "n_items": len(row["item_ids"]),
            "items_sha256": sha256_hex(",".join(sorted(map(str, row["item_ids"])))),
        }
        for row in annotated
    ]
    assert_result_equals(queries.contamination(spark, data_dir), expected)


def test_shards(spark, odd_dir, odd_rows):
    rows = collect_rows(queries.shards(spark, odd_dir))

    encoded_texts = [(row["doc_id"], (row["text"] or "").encode()) for row in odd_rows]
    expected = Counter(
        (doc_id, len(text) + 8, crc32(text), "key") for doc_id, text in encoded_texts
    )
    assert (
        Counter(
            (row["doc_id"], row["size"], row["text_crc32"], row["law"]) for row in rows
        )
        == expected
    )
    assert all(
        row["shard"] in range(24) and row["grown_shard"] in (row["shard"], 24)
        for row in rows
    )


def test_license_notices(spark, sample_dir, sample):
    expected_ids = {
        row["doc_id"]
        for row in sample
        if "icense" in row["text"] or "rights reserved" in row["text"]
    }
    actual_ids = {
        row["doc_id"]
        for row in collect_rows(queries.license_notices(spark, sample_dir))
        if row["licenses"]
    }
    assert actual_ids == expected_ids != set()


def test_source_mix(spark, sample_dir, sample):
    assert_meets_targets(collect_rows(queries.source_mix(spark, sample_dir)), sample)


@pytest.mark.parametrize(
    "query",
    [
        queries.languages,
        queries.near_duplicates,
        queries.repeated_bytes,
        queries.contamination,
        queries.shards,
        queries.common_lines,
        queries.license_notices,
        queries.source_mix,
        queries.repeated_words,
    ],
)
def test_handles_empty_tables_and_null_rows(spark, empty_dir, null_dir, query):
    assert [
        len(query(spark, data_dir).collect()) for data_dir in (empty_dir, null_dir)
    ] == [0, 3]
