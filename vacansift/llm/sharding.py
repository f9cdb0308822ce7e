"""Assign records to shards by weighted rendezvous hashing (Thaler and Ravishankar, 1998)."""

from collections.abc import Sequence
from math import ceil, isfinite

from pyspark.sql import DataFrame

from vacansift.functions.syntax import let
from vacansift.llm.support.ranking import add_running_totals
from vacansift.llm.support.rows import AliasedFrame
from vacansift.operators.relational import with_columns


def rendezvous_shard(key: str, weights: Sequence[float]) -> str:
    """Build a SQL expression that scores every shard for `key` and selects the highest-scoring one.

    Shards receive keys in proportion to their weights, and a weight of 0 disables a shard. Scores are
    independent, so adding, disabling or reweighting a shard only moves records into or out of that shard.
    """
    if not any(weights) or not all(
        isfinite(weight) and weight >= 0 for weight in weights
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64(shard, key_hash), 12) + 0.5D) / {1 << 52}"
    )
    weight_literals = ", ".join(f"{float(weight)!r}D" for weight in weights)
    scores_expr = f"transform(array({weight_literals}), (weight, shard) -> weight / -ln({uniform_expr}))"
    shard_expr = let(
        "scores", scores_expr, "int(array_position(scores, array_max(scores))) - 1"
    )
    return let("key_hash", f"xxhash64({key})", shard_expr)


def assign_shards(
    docs: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    content: Sequence[str] = ("text",),
) -> DataFrame:
    """Add each row's `shard` and `slot`, its contiguous zero-based index in a deterministic shuffle of the shard.

    There is one shard per entry in `weights`. Rows with the same `key`, including null, share a shard.
    The `content` columns spread them across its slots, and rows that also match on those get adjacent
    slots. No single task numbers an entire shard or a large group of duplicate rows. The shard depends
    only on the key, even if the text is null, empty or very long. Empty input returns no rows.
    """
    aliased = AliasedFrame(docs, [key, *content])
    columns = [f"`{name}`" for name in (key, *content)]
    sharded = with_columns(
        aliased.frame,
        shard=rendezvous_shard(columns[0], weights),
        _draw=f"xxhash64({', '.join(columns)})",
    )
    expected_max_rows = ceil(docs.count() * max(weights) / sum(weights))
    return aliased.restore(
        add_running_totals(
            sharded, "shard", ["_draw", *columns], expected_max_rows, slot="1"
        ),
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet directory partitioned by `shard`, with consecutive slots per file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")
