from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_annotated_rows,
    documents,
    make_documents,
    generate_text,
    apply_random_edits,
)
from vacansift.llm import near_dedup
from vacansift.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from vacansift.llm.support.circulant import CirculantMinHash
from vacansift.llm.support.prefix_filter import in_index_prefix, build_prefix_entries
from vacansift.operators.relational import with_columns


@pytest.mark.parametrize("shared", [0, 200, 800, 1000])
def test_minhash_agreement_estimates_jaccard_similarity(shared):
    hashes = np.random.PCG64(1).random_raw(2000)
    minhash = CirculantMinHash(2000)
    agreement = minhash.signature(hashes[:1000]) == minhash.signature(
        hashes[1000 - shared : 2000 - shared]
    )
    assert agreement.mean() == pytest.approx(shared / (2000 - shared), abs=0.035)


@pytest.mark.usefixtures("as_if_large")
def test_edge_cases_match_brute_force(odd, odd_rows):
    result = near_duplicate_groups(
        odd("component_id", "KEPT"), SimilarityConfig(shingle_words=2)
    )
    assert_annotated_rows(
        result, brute_force.expected_near_duplicate_groups(odd_rows, 2)
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_finds_similar_pairs_that_do_not_match_first_bucket_member(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(near_dedup, "_PATIENCE", 3)
    rng = Random(4)
    base_text = generate_text(rng, 100)
    variants = [apply_random_edits(rng, base_text, 9) for _ in range(40)]
    # Each pair either shares only shingles that also occur in earlier, dissimilar documents or is right at the threshold.
    texts = [
        f"{text} {generate_text(rng, 40)}" for text in variants for _ in range(3)
    ] + variants
    texts += [apply_random_edits(rng, text, 5) for text in variants]
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t", "A\tB c  d\ne"]
    rows = make_documents(texts)

    result = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(2, bands=12, band_rows=1, crowd=crowd)
    )

    expected = brute_force.expected_near_duplicate_groups(rows, 2)
    assert [row["kept"] for row in expected[-5:]] == [True, False, True, True, False]
    assert_annotated_rows(result, expected, clashing=False)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []

    def verify_spy(pairs, *args, original_verify=near_dedup._verified):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    return pair_counts


def test_near_duplicates_sharing_boilerplate_with_earlier_docs_need_few_comparisons(
    spark, compared
):
    rng = Random(5)
    boilerplate = generate_text(rng, 100)
    texts = [f"{boilerplate} {generate_text(rng, 30, 'bb')}" for _ in range(500)]
    texts += [apply_random_edits(rng, boilerplate, 1) for _ in range(500)]

    deduplicated = near_duplicate_groups(
        documents(spark, make_documents(texts)), SimilarityConfig(2)
    ).filter("kept")

    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(501))
    assert sum(compared) < 15 * len(texts)


def test_many_variants_just_below_threshold_need_few_comparisons(spark, compared):
    rng = Random(6)
    base_text = generate_text(rng, 200)
    rows = make_documents(apply_random_edits(rng, base_text, 4) for _ in range(500))

    result = near_duplicate_groups(documents(spark, rows), SimilarityConfig(5))

    assert_annotated_rows(
        result, brute_force.expected_near_duplicate_groups(rows, 5), clashing=False
    )
    assert sum(compared) < 15 * len(rows)


@pytest.mark.parametrize("percent", [50, 80])
def test_prefix_filter_has_no_false_negatives(spark, percent):
    rng = Random(percent)
    word_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(150)
    ]
    rows = [(node, node, " ".join(words)) for node, words in enumerate(word_sets)]
    entries = build_prefix_entries(
        spark.createDataFrame(rows, "node long, component long, text string"),
        1,
        percent,
    )
    entries = with_columns(entries, main="false")

    pairs = near_dedup._find_cross_component_pairs(
        entries.filter(in_index_prefix(percent)), entries, percent
    )

    all_pairs = combinations(enumerate(word_sets), 2)
    similar_pairs = {
        (a, b)
        for (a, set_a), (b, set_b) in all_pairs
        if 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    }
    candidate_pairs = set(map(tuple, pairs.collect()))
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 1.5 * len(similar_pairs)
