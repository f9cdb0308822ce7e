from collections import Counter, defaultdict
from random import Random
from statistics import pvariance

import pytest

from tests.llm.brute_force import split_words
from tests.llm.corpus import assert_annotated_rows, documents, count_rows_by
from tests.support.tables import collect_rows
from vacansift.llm.mixing import (
    MixConfig,
    mix_sources,
    plan_mix,
    compute_source_targets,
    split_quotas,
)
from vacansift.session import ROWS_PER_TASK_KEY, configured


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float = 1.0, max_epochs: int = 3
) -> dict:
    """Cap each source at its epoch limit and redistribute the remaining budget until no source exceeds its cap."""
    capped = {source: 0 for source in sizes if not weights.get(source)}
    while uncapped := sizes.keys() - capped.keys():
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if scale * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_cap
    return capped


def assert_meets_targets(plan: list[dict], rows: list[dict]) -> None:
    """Assert that the plan meets the targets for source weights that cycle through 5, 2 and 1."""
    sized_rows = [row | {"size": len(split_words(row["text"]))} for row in rows]
    assert count_rows_by(plan, "doc_id", "source", "size") == count_rows_by(
        sized_rows, "doc_id", "source", "size"
    )
    sources = sorted(
        {row["source"] for row in rows}, key=lambda source: (source is None, source)
    )
    sizes = {
        source: sum(row["size"] for row in sized_rows if row["source"] == source)
        for source in sources
    }
    targets = compute_expected_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    )
    for source in sources:
        source_rows = [row for row in plan if row["source"] == source]
        draw_counts = {len(row["draws"]) for row in source_rows if row["size"]}
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        assert all(
            row["taken"] == row["size"] * len(row["draws"]) for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 0.5
        )
        assert max(draw_counts) <= min(3, min(draw_counts) + 1)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_mix_matches_plan_regardless_of_row_order(odd, odd_rows):
    config = MixConfig((5, 2, 1), min_shards=3)
    plan = collect_rows(plan_mix(odd("taken", "target"), config))
    mixed = mix_sources(odd("Shard", "draws").repartition(5), config)

    assert_meets_targets(plan, odd_rows)
    expected = [
        {"doc_id": row["doc_id"], "source": row["source"]} | draw
        for row in plan
        for draw in row["draws"]
    ]
    assert_annotated_rows(mixed, expected)


@pytest.mark.parametrize("budget", [0.3, 1.0, 2.5, 9.0])
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, budget):
    sizes = {"a": 10, "b": 90, "c": 1000, "d": 0, "unwanted": 50, None: 400}
    weights = {"a": 5, "b": 3, "c": 1, "d": 4, None: 2, "absent": 7}
    sources = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )

    targets = {
        row.source: row.target
        for row in compute_source_targets(sources, MixConfig(weights, budget)).collect()
    }

    assert targets == pytest.approx(compute_expected_targets(sizes, weights, budget))


def test_split_quotas_is_exact_and_hypergeometric(spark):
    quotas = {0: 6000, 1: 3000, 2: 1007, 3: 1, 4: 0}
    num_shards = 200
    leaves = collect_rows(
        split_quotas(
            spark.createDataFrame(list(quotas.items()), "source_no int, blocks long"),
            num_shards,
        )
    )

    blocks_by_source = defaultdict(list)
    shard_totals = Counter()
    for leaf in leaves:
        blocks_by_source[leaf["source_no"]] += range(
            leaf["first"], leaf["first"] + leaf["blocks"]
        )
        shard_totals[leaf["shard"]] += leaf["blocks"]
    assert all(
        sorted(blocks_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (sorted(shard_totals), set(shard_totals.values())) == (
        list(range(num_shards)),
        {50, 51},
    )
    variance = pvariance(leaf["blocks"] for leaf in leaves if leaf["source_no"] == 0)
    assert variance == pytest.approx(50 * 0.6 * 0.4, rel=0.3)


def test_split_quotas_is_independent_of_rows_per_task(spark):
    quotas = spark.createDataFrame(
        [(0, 700), (1, 299), (2, 2), (3, 0)], "source_no int, blocks long"
    )
    expected = sorted(split_quotas(quotas, 7).collect())
    with configured(spark, {ROWS_PER_TASK_KEY: "300"}):
        assert sorted(split_quotas(quotas, 7).collect()) == expected


def test_mix_of_heavily_duplicated_rows_is_independent_of_rows_per_task(spark):
    rows = [
        {"doc_id": n, "text": "w " * (1 + n % 7), "source": "ab"[n % 2]}
        for n in range(200)
    ]
    docs = documents(spark, rows + rows[:1] * 400)
    config = MixConfig((5, 2), min_shards=2, blocks_per_shard=16)
    expected = sorted(mix_sources(docs, config).drop("lang").collect())
    with configured(spark, {ROWS_PER_TASK_KEY: "50"}):
        assert sorted(mix_sources(docs, config).drop("lang").collect()) == expected


def test_shards_are_balanced_and_shuffled(spark):
    rng = Random(11)
    rows = [
        {"doc_id": n, "text": "w " * rng.randint(5, 15), "source": "ab"[n % 5 == 0]}
        for n in range(4000)
    ]

    mixed = collect_rows(
        mix_sources(
            documents(spark, rows),
            MixConfig({"a": 1, "b": 1}, min_shards=1, shard_words=11_000),
        )
    )

    for shard in range(4):
        shard_rows = [row for row in mixed if row["shard"] == shard]
        assert len(shard_rows) == pytest.approx(1000, rel=0.05)
        assert sum(row["source"] == "b" for row in shard_rows[:500]) == pytest.approx(
            250, abs=75
        )
        assert shard_rows == sorted(shard_rows, key=lambda row: row["shuffle_key"])
