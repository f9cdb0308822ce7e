"""Prefix filtering: prune pairs of shingle sets before comparison, with no false negatives (Xiao et al., 2008).

With shingles globally ordered from rare to common, two similar sets must share a shingle in their prefixes.
An *entry* indexes a set by one prefix shingle, its `bucket`, and records the `previous` shingle. It also summarizes
the suffix starting at that shingle: `rest` is its length, and each of its shingles flips one bit in the parity words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacansift.llm.support.arrays import split_batches
from vacansift.llm.support.circulant import shingle_hashes
from vacansift.operators.relational import aggregate, with_columns

_PARITY_COLUMNS = tuple(f"parity_{i}" for i in range(4))
ENTRY_COLUMNS = (
    "node",
    "component",
    "bucket",
    "previous",
    "size",
    "rest",
    *_PARITY_COLUMNS,
)

# The shingle order does not affect which pairs match. Sorting this many of the most frequent last saves the most work.
_MAX_RANKED_SHINGLES = 1 << 18


def build_prefix_entries(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Build the prefix index entries for each row of `node`, `component` and `text`."""
    batch_counts = texts.select("text").mapInArrow(
        partial(_count_shingles, shingle_words), "shingle bigint, texts bigint"
    )
    shared_shingles = aggregate(batch_counts, ["shingle"], texts="sum(texts)").filter(
        "texts > 1"
    )
    top_shingles = (
        shared_shingles.orderBy(F.desc("texts"), "shingle")
        .limit(_MAX_RANKED_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    ranking = texts.sparkSession.sparkContext.broadcast(
        (top_shingles["shingle"].to_numpy(), top_shingles["texts"].to_numpy())
    )
    schema = ", ".join(f"{name} bigint" for name in ENTRY_COLUMNS)
    return texts.mapInArrow(
        partial(_generate_prefix_entries, shingle_words, percent, ranking), schema
    )


def members_to_entries(members: DataFrame) -> DataFrame:
    """Convert members of other bucket types, for which only the set `size` is known, to index entries."""
    return with_columns(
        members, previous="0L", rest="size", **dict.fromkeys(_PARITY_COLUMNS, "0L")
    )


def in_index_prefix(percent: int) -> str:
    """Return a SQL predicate for whether an entry can be the first one shared with a similar set of equal or larger size."""
    return f"rest * {100 + percent} >= 2 * {percent:d} * size"


def may_be_similar(left: str, right: str, percent: int) -> str:
    """Return a SQL predicate for whether the sets of two entry structs can be similar if they share no rarer shingle.

    In that case all earlier shingles differ, and the parity bits give a lower bound on the suffix difference. Pairs with
    the same previous shingle are handled in that bucket, so near-duplicates are compared once instead of once per shingle.
    """
    hamming_distance = " + ".join(
        f"bit_count({left}.{column} ^ {right}.{column})" for column in _PARITY_COLUMNS
    )
    total_size = f"({left}.size + {right}.size)"
    min_diff = f"{total_size} - {left}.rest - {right}.rest + greatest(abs({left}.rest - {right}.rest), {hamming_distance})"
    is_first = f"({left}.rest = {left}.size OR {right}.rest = {right}.size OR {left}.previous != {right}.previous)"
    return f"{is_first} AND ({min_diff}) * {100 + percent} <= {100 - percent} * {total_size}"


def _count_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes = np.concatenate(list(shingle_hashes(batch["text"], shingle_words)))
        yield pa.record_batch(
            list(np.unique(hashes.view(np.int64), return_counts=True)),
            ["shingle", "texts"],
        )


def _generate_prefix_entries(
    shingle_words: int,
    percent: int,
    ranking: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    top_shingles, counts = ranking.value
    top_shingles, counts = np.append(top_shingles, np.iinfo(np.int64).max), np.append(
        counts, 0
    )

    def build_set_entries(hashes: np.ndarray) -> np.ndarray:
        size = len(hashes)
        indices = np.searchsorted(top_shingles, hashes)
        hashes = hashes[
            np.argsort(
                counts[indices] * (top_shingles[indices] == hashes), kind="stable"
            )
        ]
        bits = np.where(
            (hashes >> 6) % len(_PARITY_COLUMNS)
            == np.arange(len(_PARITY_COLUMNS))[:, None],
            1 << (hashes & 63),
            0,
        )
        parities = np.bitwise_xor.accumulate(bits[:, ::-1], axis=1)[:, ::-1]
        entries = np.vstack(
            [
                hashes,
                np.roll(hashes, 1),
                np.full(size, size),
                size - np.arange(size),
                parities,
            ]
        )
        return entries[:, : size * (100 - percent) // 100 + 1]

    for batch in split_batches(batches):
        entries = [
            build_set_entries(hashes.view(np.int64))
            for hashes in shingle_hashes(batch["text"], shingle_words)
        ]
        row_indices = np.repeat(
            np.arange(len(batch)), [set_entries.shape[1] for set_entries in entries]
        )
        columns = [
            *batch.select(["node", "component"]).take(row_indices).columns,
            *np.hstack(entries),
        ]
        yield pa.record_batch(columns, names=ENTRY_COLUMNS)
