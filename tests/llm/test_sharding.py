from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import assert_annotated_rows, count_rows_by
from tests.support.tables import collect_rows
from vacansift.llm.sharding import assign_shards, rendezvous_shard, write_shards

NUM_KEYS = 30_000


def count_shard_moves(spark, old_weights, new_weights) -> Counter:
    """Count keys per (old shard, new shard) pair when the weights change."""
    shards = (
        spark.range(NUM_KEYS)
        .selectExpr(
            rendezvous_shard("id", old_weights), rendezvous_shard("id", new_weights)
        )
        .toDF("a", "b")
    )
    return Counter(
        {(a, b): count for a, b, count in shards.groupBy("a", "b").count().collect()}
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 0, 3, 6]
    shares = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(spark, weights, weights).items()
    }
    assert shares == pytest.approx({0: 0.1, 2: 0.3, 3: 0.6}, abs=0.01)


def test_adding_shard_moves_only_its_share_of_keys(spark):
    moved = {
        pair: count
        for pair, count in count_shard_moves(spark, [1] * 24, [1] * 25).items()
        if pair[0] != pair[1]
    }
    assert moved.keys() == {(shard, 24) for shard in range(24)}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 25, rel=0.1)


def test_removing_shard_moves_only_its_keys(spark):
    assert count_shard_moves(spark, [1, 1, 2], [1, 0, 2]).keys() == {
        (0, 0),
        (2, 2),
        (1, 0),
        (1, 2),
    }


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("inf")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard("id", weights)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_get_contiguous_slots_regardless_of_row_order(odd, odd_rows):
    result = assign_shards(odd("Shard", "slot", "key_hash"), [1, 1, 2])

    assert_annotated_rows(result, odd_rows)
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in collect_rows(result):
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_doc[row["doc_id"]].add(row["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    columns = "doc_id", "text", "shard", "slot"
    assert count_rows_by(
        assign_shards(odd().repartition(5), [1, 1, 2]), *columns
    ) == count_rows_by(result, *columns)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_rows_get_adjacent_slots_across_multiple_tasks(spark):
    docs = spark.range(0, 9000, 1, 3).selectExpr(
        "IF(id < 6000, NULL, id) AS doc_id", "string(NULL) AS text"
    )

    rows = collect_rows(
        assign_shards(docs, [1]).selectExpr("*", "spark_partition_id() AS task")
    )

    hot_key_rows = [row for row in rows if row["doc_id"] is None]
    assert sorted(row["slot"] for row in rows) == list(range(9000))
    assert (
        max(row["slot"] for row in hot_key_rows)
        - min(row["slot"] for row in hot_key_rows)
        == 5999
    )
    assert max(Counter(row["task"] for row in hot_key_rows).values()) < 2000


def test_written_shards_are_sorted_by_slot(odd, odd_rows, tmp_path):
    write_shards(
        assign_shards(odd().select("doc_id", "text"), [1, 1]), f"{tmp_path}/shards"
    )

    files = [
        sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        for shard in (0, 1)
    ]
    slots = [
        [
            slot
            for file in shard_files
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_files in files
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(odd_rows)
