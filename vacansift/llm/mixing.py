"""Mix sources to target weights, and shard the result with a hypergeometric splitting tree.

1. Each source gets a target word count, and repeats its documents in random order to reach it.
2. That stream is split into fixed-size blocks, which gives the source an exact block quota.
3. A binary tree over the shards splits the quotas: each node samples its left child's blocks without
   replacement. Shards therefore get balanced block counts, distributed as in a global shuffle.
4. Each shard takes its own range of every source's permuted blocks, and shuffles them locally.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacansift.llm.support.ranking import add_running_totals, add_group_row_index
from vacansift.llm.support.rows import ROW_KEY, AliasedFrame, with_row_key
from vacansift.llm.support.text import word_count
from vacansift.operators.joins import lookup_join, salted_join
from vacansift.operators.relational import aggregate, with_columns, top_per_group
from vacansift.session import rows_per_task
from vacansift.sources.scratch import materialize_as_parquet

_CONTENT_COLUMNS = ("doc_id", "text", "source")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing and sharding.

    `weights` maps sources to weights; unlisted sources are excluded. A sequence is assigned round-robin
    to the sources sorted by name, nulls last. The mix has `budget` times the input word count, and uses
    each source at most `max_epochs` times. It has at least `min_shards` shards, and more if needed to
    keep each near `shard_words` words.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    min_shards: int = 16
    shard_words: int = 50_000_000
    blocks_per_shard: int = 128
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(weights) or not all(
            isfinite(value) and value >= 0 for value in (*weights, self.budget)
        ):
            raise ValueError(
                "weights and budget must be finite and not negative, and one weight must be positive"
            )
        if (
            min(
                self.max_epochs,
                self.min_shards,
                self.shard_words,
                self.blocks_per_shard,
            )
            < 1
        ):
            raise ValueError("epochs, shards, words and blocks must be at least 1")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the sampling plan without shuffling text: one row per row of `docs`, which must also have a `source`.

    Returns `doc_id`, `source`, `size` (word count), `source_size`, `target` (the source's target word
    count), `taken` (words the document contributes) and `draws`: one (`shard`, `shuffle_key`) each time it is
    sampled. Documents are never split, so a source misses its target by at most half its longest document.
    Sample counts within a source differ by at most one. The plan is deterministic for the same input rows.

    A null source is treated as a separate source. Null or blank texts have no words and are never sampled.
    Duplicate rows, and rows with duplicate or null ids, are separate documents. Other columns are ignored.
    """
    return _build_plan(AliasedFrame(docs, _CONTENT_COLUMNS).frame, config).drop(
        *ROW_KEY
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Execute the `plan_mix` plan, emitting a row with its `shard` and `shuffle_key` each time it is sampled.

    Each shard's rows are in a single partition, sorted by their random shuffle keys. Rows with the
    same id, text and source are all represented by one of those rows.
    """
    aliased = AliasedFrame(docs, _CONTENT_COLUMNS)
    draws_df = materialize_as_parquet(
        _build_plan(aliased.frame, config).selectExpr(*ROW_KEY, "inline(draws)")
    )
    deduped_df = top_per_group(
        with_row_key(aliased.frame, _CONTENT_COLUMNS), ROW_KEY, "source", 1
    )
    max_rows = rows_per_task(docs.sparkSession)
    # Salting costs an extra shuffle of the text, so only use it when duplicate rows heavily skew the join key.
    is_balanced = (
        aggregate(draws_df, ROW_KEY, _draws="count(*)")
        .filter(f"_draws > {max_rows}")
        .isEmpty()
    )
    sampled_df = (
        draws_df.join(deduped_df, list(ROW_KEY))
        if is_balanced
        else salted_join(draws_df, deduped_df, ROW_KEY, max_rows)
    )
    mixed_df = sampled_df.repartition("shard").sortWithinPartitions(
        "shard", "shuffle_key"
    )
    return aliased.restore(mixed_df, "shard", "shuffle_key")


def compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count and a `source_no` index, given one row per `source` with its `source_size`.

    Uses water-filling: demand above a source's cap is redistributed by weight until no source exceeds its cap.
    The final level is the maximum over the levels obtained by capping the k sources with the least capacity per weight.
    """
    indexed_df = with_columns(
        sources_df, source_no="row_number() OVER (ORDER BY source NULLS LAST) - 1"
    )
    weighted_df = indexed_df.withColumn("_weight", _source_weight(config.weights))
    capped_df = with_columns(
        weighted_df, _limit=f"IF(_weight > 0, {config.max_epochs:d} * source_size, 0)"
    )
    capped_words = (
        "(sum(_limit) OVER (ORDER BY try_divide(_limit, _weight), source_no) - _limit)"
    )
    remaining_weight = (
        "sum(_weight) OVER (ORDER BY try_divide(_limit, _weight) DESC, source_no DESC)"
    )
    level = f"try_divide({float(config.budget)!r}D * sum(source_size) OVER () - {capped_words}, {remaining_weight})"
    targets_df = with_columns(
        with_columns(capped_df, _level=level),
        target="least(double(_limit), _weight * max(_level) OVER ())",
    )
    return targets_df.select(*sources_df.columns, "source_no", "target")


def split_quotas(quotas_df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Distribute the `blocks` of each `source_no` across shards, so that shard totals differ by at most one.

    Returns `shard`, `source_no`, `first` and `blocks`: the shard takes that many of the source's
    permuted blocks, starting at `first`. Each tree node samples its left child's blocks without
    replacement, so the per-source counts follow the multivariate hypergeometric distribution. Large
    nodes near the root are split across tasks, which does not affect the result.
    """
    blocks_per_shard = ceil(
        quotas_df.selectExpr("coalesce(sum(blocks), 0)").first()[0] / num_shards
    )
    nodes_df = quotas_df.selectExpr(
        "0 AS shard", f"{num_shards:d} AS width", "source_no", "0L AS first", "blocks"
    )
    for level in range((num_shards - 1).bit_length()):
        max_node_blocks = blocks_per_shard * ceil(num_shards / 2**level)
        splits_df = with_columns(nodes_df, half="shiftright(width, 1)")
        left_quotas_df = with_columns(
            splits_df, share="sum(blocks) OVER (PARTITION BY shard) * half DIV width"
        )
        permuted_df = _explode_and_shuffle_blocks(
            left_quotas_df, "shard", max_node_blocks, f"{seed:d}, {level}"
        )
        counts_df = aggregate(
            permuted_df, splits_df.columns, drawn="count_if(_turn < share)"
        )
        children_expr = "shard, half, first, drawn, shard + half, width - half, first + drawn, blocks - drawn"
        nodes_df = counts_df.selectExpr(
            "source_no", f"stack(2, {children_expr}) AS (shard, width, first, blocks)"
        )
    return nodes_df.filter("blocks > 0").select("shard", "source_no", "first", "blocks")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_no") % len(weights)
        ]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())),
    )
    weight_col = F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(0.0))
    return F.when(F.col("source").isNull(), float(weights.get(None, 0))).otherwise(
        weight_col
    )


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    # Wrap the source in a struct for a null-safe join key: structs compare equal even when their fields are null.
    metadata_exprs = [
        *ROW_KEY,
        "doc_id",
        "struct(source) AS _source",
        f"{word_count('text')} AS size",
    ]
    sizes_df = materialize_as_parquet(
        with_row_key(docs, _CONTENT_COLUMNS).selectExpr(*metadata_exprs)
    )
    sources_df = aggregate(
        sizes_df, ["_source"], source_size="sum(size)", _rows="count(*)"
    )
    sources_df = materialize_as_parquet(
        compute_source_targets(
            with_columns(sources_df, source="_source.source"), config
        )
    )
    total_words, max_source_rows = sources_df.selectExpr(
        "coalesce(sum(bigint(target)), 0)", "coalesce(max(_rows), 0)"
    ).first()
    num_shards = max(ceil(total_words / config.shard_words), config.min_shards)
    words_per_block = max(ceil(total_words / (num_shards * config.blocks_per_shard)), 1)

    hashed_df = with_columns(
        lookup_join(sizes_df, sources_df, ["_source"]),
        _lot=f"xxhash64({config.seed:d}, _variant)",
    )
    ranked_df = add_running_totals(
        hashed_df,
        "source_no",
        ["_lot", *ROW_KEY],
        max_source_rows,
        _place="1",
        _before="size",
    )
    offsets_df = materialize_as_parquet(
        _with_stream_offsets(
            materialize_as_parquet(ranked_df.drop("_source", "_rows", "_lot"))
        )
    )
    draws_df = with_columns(
        with_columns(offsets_df, _offset="explode_outer(_offsets)"),
        _block=f"_offset DIV {words_per_block}",
    )
    quotas_df = materialize_as_parquet(
        aggregate(
            draws_df.filter("_block IS NOT NULL"),
            ["source_no"],
            blocks="max(_block) + 1",
        )
    )
    assigned_df = lookup_join(
        draws_df,
        _assign_blocks_to_shards(quotas_df, num_shards, config.seed),
        ["source_no", "_block"],
        "left",
    )

    draw_expr = f"IF(shard IS NULL, NULL, struct(shard, xxhash64({config.seed:d}, source_no, _offset) AS shuffle_key))"
    columns = [*ROW_KEY, "doc_id", "source", "size", "source_size", "target"]
    plan_df = aggregate(
        assigned_df,
        [*columns, "_place"],
        draws=f"sort_array(collect_list({draw_expr}))",
    )
    return plan_df.selectExpr(*columns, "size * size(draws) AS taken", "draws")


def _with_stream_offsets(ranked_df: DataFrame) -> DataFrame:
    """Add `_offsets`, the word offsets at which each document starts in its source's stream.

    After the full epochs, documents are added in rank order while they fit. The remaining document
    closest in size to the shortfall is then added, if that brings the total closer to the target.
    """
    ranked_df = with_columns(
        ranked_df, _epochs="bigint(coalesce(try_divide(round(target), source_size), 0))"
    )
    ranked_df = with_columns(
        ranked_df, _gap="bigint(round(target)) - _epochs * source_size - _before"
    )
    overflow_df = ranked_df.filter("size > _gap AND size > 0")
    cutoffs_df = materialize_as_parquet(
        aggregate(overflow_df, ["source_no"], _cut="min(_before)", _missing="max(_gap)")
    )
    candidates_df = lookup_join(overflow_df, cutoffs_df, ["source_no"]).filter(
        "size < 2 * _missing"
    )
    best_fit_df = aggregate(
        candidates_df,
        ["source_no", "_cut"],
        _filler="min_by(_place, struct(abs(size - _missing), _place))",
    )

    full_epoch_offsets = "transform(array_repeat(_before, int(_epochs)), (offset, epoch) -> epoch * source_size + offset)"
    partial_epoch_offset = "_epochs * source_size + CASE WHEN size <= _gap THEN _before WHEN _place = _filler THEN _cut END"
    offsets_expr = f"IF(size > 0, array_compact(array_append({full_epoch_offsets}, {partial_epoch_offset})), array()) AS _offsets"
    output_columns = [
        name for name in ranked_df.columns if name not in ("_epochs", "_gap", "_before")
    ]
    return lookup_join(
        ranked_df, materialize_as_parquet(best_fit_df), ["source_no"], "left"
    ).selectExpr(*output_columns, offsets_expr)


def _assign_blocks_to_shards(
    quotas_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the `shard` assigned to each (`source_no`, `_block`) pair."""
    max_source_blocks = quotas_df.selectExpr("coalesce(max(blocks), 0)").first()[0]
    permuted_df = _explode_and_shuffle_blocks(
        with_columns(quotas_df, first="0L"), "source_no", max_source_blocks, f"{seed:d}"
    )
    shard_ranks_df = with_columns(
        split_quotas(quotas_df, num_shards, seed),
        _turn="explode(sequence(first, first + blocks - 1))",
    )
    return materialize_as_parquet(
        permuted_df.join(shard_ranks_df, ["source_no", "_turn"]).select(
            "source_no", "_block", "shard"
        )
    )


def _explode_and_shuffle_blocks(
    ranges_df: DataFrame, group_col: str, max_group_blocks: int, seed_expr: str
) -> DataFrame:
    """Explode each (`first`, `blocks`) range into one row per `_block`, with a random rank `_turn` within `group_col`."""
    max_rows = rows_per_task(ranges_df.sparkSession)
    chunks_df = with_columns(
        ranges_df.filter("blocks > 0"),
        _piece=f"explode(sequence(first, first + blocks - 1, {max_rows}))",
    )
    if max_group_blocks > max_rows:
        chunks_df = materialize_as_parquet(chunks_df)
        num_partitions = ceil(
            chunks_df.selectExpr(
                f"sum(least({max_rows}, first + blocks - _piece))"
            ).first()[0]
            / max_rows
        )
        chunks_df = chunks_df.repartition(num_partitions, "source_no", "_piece")
    blocks_df = with_columns(
        chunks_df,
        _block=f"explode(sequence(_piece, least(_piece + {max_rows}, first + blocks) - 1))",
    )
    hashed_df = with_columns(
        blocks_df.drop("_piece"), _lot=f"xxhash64({seed_expr}, source_no, _block)"
    )
    return add_group_row_index(
        hashed_df, group_col, ["_lot", "source_no", "_block"], max_group_blocks
    )
