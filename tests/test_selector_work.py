"""Check that selector learning shuffles little more than the cards that match stored postings."""

from random import Random

from tests.support.tables import (
    PROFILE,
    make_card,
    make_document,
    frame,
    make_page,
    write_table,
)
from tests.support.work import measured
from vacansift.models.selectors import propose_selectors
from vacansift.session import BROADCAST_BYTES_KEY, configured


def test_does_not_shuffle_individual_votes_or_unmatched_cards(spark, tmp_path):
    rng = Random(1)
    matched_cards = [
        make_card(href=f"/p/{n}", title=f" trade\n{n}", date="June 3, 2024")
        for n in range(400)
    ]
    # Synthetic titles built from 1 MB of random bytes in total, so compression cannot hide them.
    unmatched_cards = [
        make_card(href=f"/other/{n}", title=rng.randbytes(5000).hex())
        for n in range(200)
    ]
    pages_df = frame(
        spark,
        "result_pages",
        [
            make_page(1, *matched_cards),
            make_page(2, *matched_cards[:50], *unmatched_cards),
        ],
    )
    stored_df = frame(
        spark,
        "stored_postings",
        [make_document(n, title=f"trade {n}") for n in range(400)],
    )
    profiles_df = spark.read.parquet(write_table(tmp_path, "site_profiles", [PROFILE]))
    # Simulate large inputs: the profiles can be broadcast but the stored postings cannot.
    broadcast_conf = {
        BROADCAST_BYTES_KEY: "4096",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    with configured(spark, broadcast_conf), measured(spark) as metrics:
        proposals = propose_selectors(pages_df, profiles_df, stored_df).collect()

    assert [
        (row.evidence, row.current_agreement, row.proposed_agreement)
        for row in proposals
    ] == [(400, 1, 1)] * 6
    assert 0 < metrics.shuffled_rows < 15 * len(matched_cards)
    assert metrics.shuffled_bytes < 1_000_000
