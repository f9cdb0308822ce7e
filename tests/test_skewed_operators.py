"""Check the generic operators against plain Python reference results on skewed data with a hot key."""

from collections import Counter
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.support import brute_force
from tests.support.tables import assert_same_rows, collect_rows
from vacansift.operators.bloom import required_blocks, build_filter, probe_filter
from vacansift.operators.components import connected_components
from vacansift.operators.cover import greedy_cover
from vacansift.operators.joins import lookup_join, salted_join, split_by_key_bitmap
from vacansift.operators.ordered import (
    collapse_runs,
    add_window_columns,
    find_value_changes,
)
from vacansift.operators.quantiles import exact_quantiles
from vacansift.operators.relational import with_columns, latest_by_key
from vacansift.operators.similarity import one_edit_edges, find_similar_pairs

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_shuffled_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(Random(0).sample(rows, len(rows)))
    )


def make_skewed_rows(count: int, change_prob: float = 0.5) -> list[dict]:
    """Generate rows sorted by `k` and `t`. Over half have the key 'hot'; `v` is resampled with probability `change_prob`."""
    rng, value, rows = Random(count), 1, []
    keys = sorted(
        rng.choice(["hot"] * 30 + ["a", "z", *map(str, range(20))])
        for _ in range(count)
    )
    for position, key in enumerate(keys):
        value = rng.choice([None, 1, 2, 7]) if rng.random() < change_prob else value
        rows.append({"k": key, "t": position, "v": value, "w": rng.randrange(5)})
    return rows


def group_rows_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row["k"])]


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row["task"]
        for row in collect_rows(with_columns(df, task="spark_partition_id()"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("count", [3, 17, 2000])
def test_add_window_columns(spark, count):
    rows = make_skewed_rows(count)
    expected = [
        row
        | {
            "before": group[n - 1]["v"] if n else None,
            "origin": group[0]["v"],
            "so_far": sum(window_row["w"] for window_row in group[: n + 1]),
            "size": len(group),
        }
        for group in group_rows_by_key(rows)
        for n, row in enumerate(group)
    ]
    result_df = add_window_columns(
        make_shuffled_df(spark, rows),
        ["k"],
        ["t"],
        previous={"before": "v"},
        first={"origin": "v"},
        running={"so_far": "w"},
        total={"size": "1"},
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("count", "change"), [(17, 0.3), (40, 0.3), (2000, 0.9), (2000, 0.01), (2000, 0)]
)
def test_collapse_runs(spark, count, change):
    rows = make_skewed_rows(count, change)
    expected = []
    for group in group_rows_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row["v"])]
        ends = [run[0]["t"] for run in runs[1:]] + [None]
        expected += [
            {"k": run[0]["k"], "v": run[0]["v"], "run_start": run[0]["t"]}
            | {"run_no": run_no, "run_end": end, "run_rows": len(run)}
            for run_no, (run, end) in enumerate(zip(runs, ends, strict=True), start=1)
        ]
    assert_same_rows(
        collapse_runs(make_shuffled_df(spark, rows + rows[::3]), ["k"], ["t"], ["v"]),
        expected,
    )


@pytest.mark.parametrize(("count", "change"), [(17, 0.3), (2000, 0.9), (2000, 0.003)])
def test_find_value_changes(spark, count, change):
    rows = make_skewed_rows(count, change)
    adjacent_pairs = (
        pair for group in group_rows_by_key(rows) for pair in pairwise(group)
    )
    expected = [
        row | {"before": {"v": prev_row["v"]}}
        for prev_row, row in adjacent_pairs
        if prev_row["v"] != row["v"]
    ]
    assert_same_rows(
        find_value_changes(
            make_shuffled_df(spark, rows + rows[::3]), ["k"], ["t"], ["v"]
        ),
        expected,
    )


def test_add_window_columns_spreads_single_group_across_partitions(spark):
    df = spark.range(8000).selectExpr("'hot' AS k", "id AS t")
    assert (
        largest_task_share(
            add_window_columns(df, ["k"], ["t"], previous={"before": "t"})
        )
        < 0.45
    )


def test_exact_quantiles(spark):
    rng = Random(1)
    rows = [
        row | {"v": row["v"] and round(rng.gauss(50, 20), 1)}
        for row in make_skewed_rows(1500)
    ]
    expected = []
    for group in group_rows_by_key(rows):
        values = [row["v"] for row in group if row["v"] is not None]
        q1, median = map(float, np.quantile(values, [0.25, 0.5]))
        counts = {"row_count": len(group), "value_count": len(values)}
        expected.append({"k": group[0]["k"], "low": q1, "middle": median} | counts)
    assert_same_rows(
        exact_quantiles(
            make_shuffled_df(spark, rows), ["k"], "v", low=0.25, middle=0.5
        ),
        expected,
    )


def test_latest_by_key_takes_all_columns_from_latest_row(spark):
    rows = make_skewed_rows(500)
    expected = [group[-1] | {"n": len(group)} for group in group_rows_by_key(rows)]
    assert_same_rows(
        latest_by_key(make_shuffled_df(spark, rows), ["k"], ["t"], n="count(*)"),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(spark, how):
    df = spark.range(0, 6000, numPartitions=32).selectExpr(
        "CASE WHEN id % 4 > 0 THEN 0 WHEN id > 0 THEN id END AS k"
    )
    lookup_df = spark.range(3000).selectExpr("id AS k", "id * 2 AS v")

    joined_df = lookup_join(df, lookup_df, ["k"], how)

    assert_same_rows(joined_df, df.join(lookup_df, "k", how))
    assert largest_task_share(joined_df) < 0.35


def test_salted_join_spreads_hot_key_from_single_input_partition(spark):
    df = spark.range(0, 8000, numPartitions=1).selectExpr(
        "0L AS k", "string(id) AS name", "map(id, id) AS extra"
    )
    assert (
        largest_task_share(
            salted_join(df, spark.range(10).toDF("k"), ["k"], max_rows=100)
        )
        < 0.3
    )


def test_key_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    df, keys_df = (
        spark.range(size).selectExpr("nullif(id, 7) AS k")
        for size in (300_000, 100_000)
    )
    candidates_df, unmatched_df = split_by_key_bitmap(df, keys_df, ["k"])
    assert unmatched_df.filter("k IS NULL OR k < 100000").isEmpty()
    assert 100_000 <= candidates_df.count() == 300_000 - unmatched_df.count() < 101_000


@pytest.mark.parametrize("shape", ["chain", "hub", "sparse", "loops"])
def test_connected_components(spark, shape):
    rng = Random(2)
    edges = {
        "chain": [(n, n + 1) for n in range(900)],
        "hub": [(500, n) for n in range(1000)],
        "sparse": [
            (rng.randrange(-700, 700), rng.randrange(-700, 700)) for _ in range(800)
        ],
        "loops": [(1, 1), (2, 2)],
    }[shape]
    components = brute_force.find_components(
        list({node for edge in edges for node in edge}), edges
    )
    expected = [
        {"node": node, "component": min(members)}
        for node, members in components.items()
        if len(members) > 1
    ]
    assert_same_rows(
        connected_components(
            make_shuffled_df(spark, [{"a": a, "b": b} for a, b in edges])
        ),
        expected,
    )


def test_one_edit_edges_handle_very_long_texts(spark):
    long_text = "".join(Random(3).choices("ab🍳", k=150_000))
    texts = [
        long_text,
        f"{long_text[:70_000]}x{long_text[70_000:]}",
        f"x{long_text[1:-1]}x",
    ]
    edges_df = one_edit_edges(
        make_shuffled_df(spark, [{"n": n, "t": text} for n, text in enumerate(texts)]),
        "n",
        "t",
    )
    assert edges_df.filter("a != b").distinct().collect() == [(1, 0)]


def test_one_edit_edges_match_single_edits_but_not_transpositions(spark):
    texts = ["market", "markets", "arket", "mar🍳et", "marekt", "xmarketx"]
    edges_df = one_edit_edges(
        make_shuffled_df(spark, [{"n": n, "t": text} for n, text in enumerate(texts)]),
        "n",
        "t",
    )
    assert {tuple(edge) for edge in edges_df.filter("a != b").collect()} == {
        (1, 0),
        (2, 0),
        (3, 0),
    }


@pytest.mark.parametrize("shortlist", [2, 20])
def test_greedy_cover_matches_reference_regardless_of_shortlist_size(spark, shortlist):
    rng = Random(3)
    groups = {
        1: {
            f"s{n}": set(rng.sample(range(60), rng.randrange(1, 25))) for n in range(40)
        },
        2: {"b": {1, 2}, "a": {1, 2}, "c": {2}, "d": {1}},
    }
    members = [
        {"group_id": group_id, "name": name, "element": element}
        for group_id, sets in groups.items()
        for name, elements in sets.items()
        for element in elements
    ]
    expected = [
        {"group_id": group_id, "pick": pick, "name": name, "gain": gain}
        for group_id, sets in groups.items()
        for pick, (name, gain) in enumerate(
            brute_force.greedy_set_cover(sets, 5), start=1
        )
    ]
    assert_same_rows(
        greedy_cover(make_shuffled_df(spark, members), 5, shortlist), expected
    )


def test_find_similar_pairs_handles_oversized_buckets(spark):
    rng = Random(4)
    base = "senior industrial mechanic at the northern paper mills"
    texts = [
        base[:pos] + rng.choice("xyz🍳") + base[pos + 1 :]
        for pos in range(len(base))
        for _ in range(2)
    ]
    texts += [base[:end] for end in range(30, len(base))]
    rows = [
        {"id": n, "block": "ab"[n % 7 == 0], "text": text}
        for n, text in enumerate([*texts, "x", "", "cook"])
    ]
    trigrams = [
        {row["text"][n : n + 3] for n in range(len(row["text"]) - 2)} for row in rows
    ]
    true_pairs = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(range(len(texts)), 2)
        if rows[a]["block"] == rows[b]["block"]
        and 5 * len(trigrams[a] & trigrams[b]) >= 4 * len(trigrams[a] | trigrams[b])
    }

    actual_pairs = find_similar_pairs(
        make_shuffled_df(spark, rows), 0.8, crowd=2
    ).collect()

    assert sorted(actual_pairs) == sorted(
        find_similar_pairs(make_shuffled_df(spark, rows), 0.8, crowd=1000).collect()
    )
    assert (
        len({(a, b) for a, b, _ in actual_pairs})
        == len(actual_pairs)
        >= 0.98 * len(true_pairs)
        > 500
    )
    assert all(true_pairs[a, b] == similarity for a, b, similarity in actual_pairs)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    links_df = spark.range(40_000).selectExpr("id", "concat('/p/', id) AS link")
    num_blocks = required_blocks(20_000)
    bloom_filter = build_filter(links_df.filter("id < 20000"), "link", num_blocks)

    result_df = probe_filter(links_df, "link", bloom_filter, num_blocks, "maybe")

    true_positives, false_positives = result_df.selectExpr(
        "count_if(maybe AND id < 20000)", "count_if(maybe AND id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 20
