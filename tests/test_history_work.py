"""Check that longer histories are split across more tasks, keeping the rows per task bounded."""

import pytest

from tests.support.work import measured
from vacansift.analytics import history
from vacansift.session import ROWS_PER_TASK_KEY, configured


@pytest.fixture
def sightings(spark):
    """Build skewed data: one hot link with 2,000 rows and 1,800 links with ten. Each title appears twice in a row."""
    constant_exprs = [
        f"'same' AS {name}" for name in ("date", "business", "location", "salary")
    ]
    order_exprs = [
        "timestamp_seconds(id) AS captured_at",
        "id AS page_id",
        "0 AS card_pos",
    ]
    link_expr = "IF(id < 2000, 'hot', string(id DIV 10)) AS job_link"
    return spark.range(20_000).selectExpr(
        link_expr, *constant_exprs, *order_exprs, "string(id DIV 2) AS title"
    )


def test_field_changes_bounds_rows_per_task(spark, sightings):
    with configured(spark, {ROWS_PER_TASK_KEY: "500"}), measured(spark) as metrics:
        changes = history.field_changes(sightings).collect()

    expected = [n for n in range(2, 20_000, 2) if n < 2000 or n % 10]
    assert sorted(row.page_id for row in changes) == expected
    assert 0 < metrics.most_rows_in_a_task < 1200


def test_posting_versions_bounds_rows_per_task(spark, sightings):
    with configured(spark, {ROWS_PER_TASK_KEY: "500"}), measured(spark) as metrics:
        versions = history.posting_versions(sightings).collect()

    assert [row.sightings for row in versions] == [2] * 10_000
    assert all(
        row.version == int(row.title) % (1000 if row.job_link == "hot" else 5) + 1
        for row in versions
    )
    assert 0 < metrics.most_rows_in_a_task < 1200
