import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from tests.llm.corpus import (
    assert_annotated_rows,
    documents,
    make_documents,
    generate_text,
    apply_random_edits,
    with_conflicting_columns,
)
from vacansift.llm import simhash
from vacansift.llm.simhash import (
    count_near_duplicates,
    fingerprint_texts,
    find_near_pairs,
)


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    terms = set(re.split(r"[ \t\n\x0b\x0c\r.,;:!?]+", (text or "").lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), seed=42), min(len(term), 12))
        for term in terms
    ]
    bit_sums = (
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_fingerprints_match_reference_on_edge_case_rows(odd, odd_rows):
    expected = [
        {"doc_id": row["doc_id"], "fingerprint": reference_simhash(row["text"])}
        for row in odd_rows
    ]
    assert_annotated_rows(fingerprint_texts(odd("fingerprint", "_term")), expected)


def test_hamming_distance_grows_with_edit_count(spark):
    random = Random(6)
    original = generate_text(random, 600)
    texts = [apply_random_edits(random, original, edits) for edits in (0, 2, 100, 600)]

    fingerprints_df = fingerprint_texts(
        documents(spark, make_documents(texts))
    ).orderBy("doc_id")

    baseline, *variants = [row.fingerprint for row in fingerprints_df.collect()]
    small_distance, medium_distance, large_distance = (
        hamming_distance(baseline, variant) for variant in variants
    )
    assert small_distance <= 4 < medium_distance < 22 < large_distance


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 7)])
def test_near_duplicate_search_matches_brute_force(spark, monkeypatch, radius, blocks):
    random = Random(radius)
    cluster_centers = [0, 2**64 - 1, random.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in random.sample(range(64), random.randrange(5)))
        for _ in range(240)
    ]
    rows = [
        (doc_id, to_signed_int64(random.choice(cluster_centers) ^ mask))
        for doc_id, mask in enumerate(flip_masks)
    ]
    fingerprints_df = spark.createDataFrame(
        [*rows, (-1, None)], "doc_id long, fingerprint long"
    )
    fingerprints_df = with_conflicting_columns(fingerprints_df, "n_near")
    monkeypatch.setattr(simhash, "_TILE_FINGERPRINTS", 7)

    neighbors = {
        doc_id: [
            other_id
            for other_id, other in rows
            if hamming_distance(fingerprint, other) <= radius
        ]
        for doc_id, fingerprint in rows
    }
    expected = [
        {"doc_id": doc_id, "n_near": len(ids) - 1, "first_near_id": min(ids)}
        for doc_id, ids in neighbors.items()
    ]
    assert_annotated_rows(
        count_near_duplicates(fingerprints_df, radius, blocks),
        [*expected, dict.fromkeys(expected[0]) | {"doc_id": -1}],
    )
    distinct_pairs = combinations(sorted({fingerprint for _, fingerprint in rows}), 2)
    expected_pairs = [
        (left, right, hamming_distance(left, right))
        for left, right in distinct_pairs
        if hamming_distance(left, right) <= radius
    ]
    assert (
        sorted(map(tuple, find_near_pairs(fingerprints_df, radius, blocks).collect()))
        == expected_pairs
    )
