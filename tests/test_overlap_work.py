"""Test that snapshot overlap scales by adding tasks rather than increasing task size."""

from tests.support.work import measured
from vacansift.analytics.crawls import snapshot_overlap
from vacansift.session import ROWS_PER_TASK_KEY, configured


def test_snapshot_overlap_bounds_rows_per_task_for_large_crawl(spark):
    # Each step has one link repeated 100 times plus 900 distinct links, half of which also appear in the previous step.
    cards = spark.range(20_000).selectExpr(
        "1L AS crawl_id",
        "id DIV 1000 AS page_id",
        "int(id DIV 1000) + 1 AS step_no",
        "int(id % 1000) AS card_pos",
        "IF(id % 1000 >= 900, 'sponsored', string(id DIV 1000 * 450 + id % 1000)) AS href",
    )

    with configured(spark, {ROWS_PER_TASK_KEY: "500"}), measured(spark) as metrics:
        steps = snapshot_overlap(cards.union(cards.filter("step_no = 3"))).collect()

    expected = [
        (1, step, 1000, 901, 450 if step > 1 else 901, 451 + 450 * step)
        for step in range(1, 21)
    ]
    assert sorted(row[:6] for row in steps) == expected
    assert 0 < metrics.most_rows_in_a_task < 1200
