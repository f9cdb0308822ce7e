"""Test that duplicate deliveries are detected without shuffling the full rows of unique records."""

from random import Random

from tests.support.tables import PROFILE, make_card, make_item, make_page, write_table
from tests.support.work import measured
from vacansift.plans.inputs import output_paths
from vacansift.session import configured
from vacansift.streaming.ledger import deliveries_to_store, ledger_table
from vacansift.streaming.runner import StreamRun


def test_deduplication_shuffles_full_rows_only_for_duplicates(spark, tmp_path):
    rng = Random(1)
    # Synthetic incompressible titles, 2 MB of random bytes in total.
    cards = [make_card(n, title=rng.randbytes(2000).hex()) for n in range(1000)]
    write_table(tmp_path / "cards", "raw_cards", cards[:500] + cards[:10], "first")
    write_table(tmp_path / "cards", "raw_cards", cards[490:] + cards[495:505], "second")
    write_table(tmp_path / "pages", "result_pages", [make_page(1, html=None)] * 2)
    write_table(tmp_path / "items", "queued_items", [make_item(1, None)] * 2)
    inputs = {name: f"{tmp_path}/{name}" for name in ("pages", "cards", "items")}
    outputs = output_paths(spark, "store", "rejects", "ledger", "counted")
    profiles = write_table(tmp_path, "site_profiles", [PROFILE])
    run = StreamRun(f"{tmp_path}/progress", files_per_batch=1)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        deliveries_to_store(
            spark, run, profiles=profiles, **inputs, **outputs
        ).awaitTermination()

    totals = (
        ledger_table(spark, outputs["ledger"])
        .read()
        .select("delivery", "records", "saved")
    )
    assert sorted(totals.collect()) == [
        ("cards", 1000, 1000),
        ("items", 1, 0),
        ("pages", 1, 0),
    ]
    assert 0 < metrics.shuffled_bytes < 1_000_000
