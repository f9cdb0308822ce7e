"""Check that the similarity search does not shuffle one row per LSH band for every text."""

from random import Random

import pyarrow as pa
import pytest

from tests.support.work import measured
from vacansift.operators.similarity import find_similar_pairs
from vacansift.session import ROWS_PER_TASK_KEY, configured

PAIRS = [(n, 1000 + n) for n in range(20)]


@pytest.fixture
def texts(spark):
    """Return synthetic texts in blocks of 816 and 204 rows. The first 20 have a near-duplicate one character longer."""
    rng = Random(1)
    originals = [rng.randbytes(20).hex() for _ in range(1000)]
    all_texts = originals + [f"{text}x" for text in originals[:20]]
    rows = [
        {"id": n, "block": "ab"[n % 5 == 0], "text": text}
        for n, text in enumerate(all_texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_texts_in_singleton_buckets_are_not_shuffled_per_band(spark, texts):
    with measured(spark) as metrics:
        pairs = find_similar_pairs(texts, 0.8).collect()

    assert sorted(row[:2] for row in pairs) == PAIRS
    assert 0 < metrics.shuffled_rows < 10 * texts.count()


def test_blocks_exceeding_task_row_limit_return_same_pairs(spark, texts):
    with configured(spark, {ROWS_PER_TASK_KEY: "800"}):
        assert (
            sorted(row[:2] for row in find_similar_pairs(texts, 0.8).collect()) == PAIRS
        )
