"""Tests for each pipeline stage in isolation and for the pipeline end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_annotated_rows,
    make_edge_case_benchmark,
    count_rows_by,
)
from tests.support.tables import read_rows, collect_rows
from vacansift.llm.support.arrays import SMALL_ARROW_BATCHES
from vacansift.session import configured


@pytest.fixture
def apply(spark, odd, odd_dir):
    """Return a function that runs a stage on the edge-case rows and asserts that their schema and values are preserved."""
    docs = odd("kept", "score", "ambiguous", "contaminated", "shard", "shuffle_key")

    def run_stage(stage):
        result = stage(spark, docs, odd_dir)
        rows = collect_rows(result)
        assert result.dtypes == docs.dtypes
        assert (
            count_rows_by(rows, *docs.columns).keys()
            <= count_rows_by(docs, *docs.columns).keys()
        )
        return rows

    return run_stage


def test_language_filter_keeps_prose_and_drops_texts_without_letters(apply, odd_rows):
    filtered_rows = apply(corpus_pipeline.filter_languages)

    prose_rows = [
        row
        for row in odd_rows
        if row["lang"] and len(brute_force.split_words(row["text"])) > 10
    ]
    assert count_rows_by(prose_rows, *DOCUMENT_SCHEMA.names) <= count_rows_by(
        filtered_rows, *DOCUMENT_SCHEMA.names
    )
    assert all(any(map(str.isalpha, row["text"])) for row in filtered_rows)


def test_near_dedup_keeps_one_row_per_group(apply, odd_rows):
    deduplicated = apply(corpus_pipeline.remove_near_duplicates)

    component_ids = {
        row["component_id"]
        for row in brute_force.expected_near_duplicate_groups(odd_rows, 5)
    } - {None}
    null_id_texts = {row["text"] for row in odd_rows if row["doc_id"] is None}
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        component_ids
    ) + Counter({None: len(null_id_texts)})


def test_decontamination_drops_exactly_the_contaminated_rows(apply, odd_rows):
    expected = [
        row
        for row in brute_force.expected_contamination(
            odd_rows, make_edge_case_benchmark(), 10
        )
        if not row["contaminated"]
    ]
    assert count_rows_by(
        apply(corpus_pipeline.decontaminate), *DOCUMENT_SCHEMA.names
    ) == count_rows_by(expected, *DOCUMENT_SCHEMA.names)


def test_mixing_samples_each_row_at_most_three_times(apply, odd_rows):
    output_counts = count_rows_by(apply(corpus_pipeline.mix), *DOCUMENT_SCHEMA.names)
    input_counts = count_rows_by(odd_rows, *DOCUMENT_SCHEMA.names)
    assert max(count / input_counts[row] for row, count in output_counts.items()) == 3


def test_sharding_keeps_every_row(spark, odd, odd_dir, odd_rows):
    assert_annotated_rows(corpus_pipeline.shard(spark, odd("slot"), odd_dir), odd_rows)


def test_pipeline_output_has_no_near_duplicates_or_contamination(
    spark, small_dir, tmp_path
):
    corpus_pipeline.main([small_dir, f"{tmp_path}/shards"])

    rows = collect_rows(spark.read.parquet(f"{tmp_path}/shards"))
    distinct_docs = list({row["doc_id"]: row for row in rows}.values())
    assert len(distinct_docs) > 0.5 * len(read_rows(small_dir, "documents"))
    assert all(
        row["kept"]
        for row in brute_force.expected_near_duplicate_groups(distinct_docs, 5)
    )
    assert not any(
        row["n_hit"]
        for row in brute_force.expected_contamination(
            distinct_docs, read_rows(small_dir, "benchmark"), 10
        )
    )
    assert (
        len({(row["shard"], row["slot"]) for row in rows})
        == len(rows)
        > len(distinct_docs)
    )


def test_pipeline_handles_empty_corpus_and_restores_session_conf(spark, empty_dir):
    original_conf = dict.fromkeys(SMALL_ARROW_BATCHES, "12345678")
    with configured(spark, original_conf):
        assert corpus_pipeline.run(spark, empty_dir).collect() == []
        assert {key: spark.conf.get(key) for key in original_conf} == original_conf
