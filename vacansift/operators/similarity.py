"""Find similar texts without comparing all pairs."""

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacansift.functions.text import trigrams
from vacansift.operators.components import star_edges
from vacansift.operators.joins import lookup_join, salted_join, repartition_if_small
from vacansift.operators.prefixes import code_points, elements, prefix_hash, suffix_hash
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.session import rows_per_task, num_partitions_for
from vacansift.sources.scratch import materialize_as_parquet

_HASHES_PER_BAND = 8
_SKETCH_COLUMNS = ("id", "grams", "low", "high")
# Loosens the filter bounds so that rounding errors cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9


def one_edit_edges(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return edges connecting texts that differ by inserting, deleting or replacing one code point.

    Each text is keyed by every pattern formed by putting a wildcard in place of, or between, its code
    points. Texts that share a pattern are within edit distance 1, so candidates need no verification.
    Patterns are 128-bit cumulative hashes, so the cost per text is linear in its length.
    """

    def hash_pattern(is_insertion: bool) -> str:
        high, low = (
            f"{prefix_hash(id_col, seed)} ^ {suffix_hash(id_col, seed, inclusive=is_insertion)}"
            for seed in (0, 1)
        )
        return f"named_struct('high', {high}, 'low', {low})"

    positions = with_columns(
        elements(texts, id_col, code_points(text_col)),
        _patterns=f"array({hash_pattern(True)}, {hash_pattern(False)})",
    )
    # At the end of a text there is no code point to replace.
    patterns = positions.selectExpr(
        id_col, "inline(slice(_patterns, 1, IF(element IS NULL, 1, 2)))"
    )
    return star_edges(materialize_as_parquet(patterns), ["high", "low"], id_col)


def _band_keys(hashes_col: str, num_bands: int) -> Column:
    """Compute one MinHash key per band from a non-empty array of 32-bit trigram hashes."""
    shape = (num_bands, _HASHES_PER_BAND, 2)
    permutations = np.random.RandomState(0).randint(
        0, 1 << 32, shape, dtype=np.uint32
    ) | np.uint32(1)

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(hash_sets: pa.Array) -> pa.Array:
        gram_hashes = hash_sets.flatten().to_numpy().view(np.uint32)
        offsets = hash_sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        band_keys = np.zeros((num_bands, len(hash_sets)), np.uint64)
        for band, coefficients in enumerate(permutations):
            for multiplier, increment in coefficients:
                min_hashes = np.minimum.reduceat(
                    gram_hashes * multiplier + increment, starts
                )
                band_keys[band] = (
                    band_keys[band] * np.uint64(0x9E3779B97F4A7C15) + min_hashes
                )
        return pa.ListArray.from_arrays(
            np.arange(len(hash_sets) + 1) * num_bands,
            band_keys.T.ravel().view(np.int64),
        )

    return compute_band_keys(hashes_col)


def _gram_hashes(text_col: str) -> str:
    return f"transform({trigrams(text_col)}, gram -> hash(gram))"


def _compute_signatures(texts: DataFrame, num_bands: int) -> DataFrame:
    """Add each text's trigram count, 128-bit parity bitmap and band `keys`, dropping texts without trigrams."""
    hashed = with_columns_no_pushdown(
        repartition_if_small(texts, "id"), hashes=_gram_hashes("text")
    ).filter("array_size(hashes) > 0")
    parity_template = "aggregate(hashes, 0L, (bits, gram) -> IF(gram & 64 = {}, bits ^ shiftleft(1L, gram & 63), bits))"
    sketches = with_columns(
        hashed,
        grams="array_size(hashes)",
        low=parity_template.format(0),
        high=parity_template.format(64),
    )
    return sketches.withColumn("keys", _band_keys("hashes", num_bands)).drop("hashes")


def _prefix_columns(members: DataFrame, prefix: str) -> DataFrame:
    return members.selectExpr(
        "bucket", *(f"{column} AS {prefix}_{column}" for column in _SKETCH_COLUMNS)
    )


def _filter_by_parity_bound(candidates: DataFrame, threshold: float) -> DataFrame:
    """Prune candidate pairs (smaller set `x`, larger set `y`) by the Hamming distance of their parity bitmaps.

    That distance never exceeds the size of the sets' symmetric difference, so there are no false negatives.
    Spark evaluates the predicate inside the join, so pruned pairs are never materialized.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold) + _EPSILON
    within_bound = f"""(x_grams < y_grams OR x_grams = y_grams AND x_id < y_id)
        AND bit_count(x_low ^ y_low) + bit_count(x_high ^ y_high) <= (x_grams + y_grams) * {max_diff_ratio}D"""
    return candidates.filter(within_bound).selectExpr(
        "least(x_id, y_id) AS left_id", "greatest(x_id, y_id) AS right_id"
    )


def _match_by_rare_grams(
    members: DataFrame, texts: DataFrame, threshold: float, crowd: int
) -> DataFrame:
    """Generate candidate pairs in oversized buckets by prefix filtering on the rarest trigrams.

    With each set's trigrams sorted by ascending frequency, a similar pair must share a trigram within
    a short prefix of each (Xiao, Wang, Lin and Yu, 2008). This ignores the common wording that
    inflated the bucket without losing any similar pair.
    """
    grams = texts.join(members, "id", "left_semi").selectExpr(
        "id", "block", f"explode({_gram_hashes('text')}) AS gram"
    )
    gram_counts = materialize_as_parquet(
        aggregate(grams, ["block", "gram"], uses="count(*)")
    )
    by_frequency = "sort_array(collect_list(struct(uses, gram))).gram"
    sorted_grams = aggregate(
        lookup_join(grams, gram_counts, ["block", "gram"]), ["id"], rarest=by_frequency
    )

    def prefix_length_expr(min_overlap: float) -> str:
        return f"int(floor(grams * {1 - min_overlap + _EPSILON}D)) + 1"

    prefixes = members.join(materialize_as_parquet(sorted_grams), "id").selectExpr(
        *_SKETCH_COLUMNS,
        "bucket",
        f"posexplode(slice(rarest, 1, {prefix_length_expr(threshold)})) AS (position, gram)",
    )
    prefixes = with_columns(prefixes, bucket="xxhash64(bucket, gram)")
    # The smaller set of a pair shares a larger fraction of its trigrams, so a shorter prefix is enough.
    short_prefixes = prefixes.filter(
        f"position < {prefix_length_expr(2 * threshold / (1 + threshold))}"
    )
    return salted_join(
        _prefix_columns(prefixes, "y"),
        _prefix_columns(short_prefixes, "x"),
        ["bucket"],
        max_rows=crowd,
    )


def _assign_buckets(chunks: DataFrame) -> DataFrame:
    exploded = chunks.selectExpr(
        *_SKETCH_COLUMNS, "part", "posexplode(keys) AS (band, key)"
    )
    return exploded.selectExpr(
        *_SKETCH_COLUMNS, "part", "xxhash64(part, band, key) AS bucket"
    )


def _bucket_members(signatures: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per text and band with its LSH `bucket`, dropping singleton buckets.

    Most buckets are singletons. To find them without shuffling a row per band, keys are shuffled in chunks
    sized so that one task can process a chunk for the whole block. Blocks too large even for one key are not filtered.
    """
    spark = signatures.sparkSession
    max_rows = rows_per_task(spark)
    with_block = signatures.filter("block IS NOT NULL").select(
        *_SKETCH_COLUMNS, "block", "keys"
    )
    large_blocks = materialize_as_parquet(
        aggregate(with_block, ["block"], texts="count(*)").filter(
            f"texts * {num_bands:d} > {max_rows:d}"
        )
    )
    with_chunk_size = with_columns(
        lookup_join(with_block, large_blocks, ["block"], "left"),
        step=f"coalesce(int({max_rows:d} DIV texts), {num_bands:d})",
    )

    chunk_starts = with_columns(
        with_chunk_size.filter("step > 0"),
        start=f"explode(sequence(1, {num_bands:d}, step))",
    )
    chunks = chunk_starts.selectExpr(
        *_SKETCH_COLUMNS,
        "xxhash64(block, start) AS part",
        "slice(keys, start, step) AS keys",
    )
    members = _assign_buckets(
        chunks.repartition(
            num_partitions_for(spark, signatures.count() * num_bands), "part"
        )
    )
    non_singletons = with_columns(
        members, members="count(*) OVER (PARTITION BY bucket, part)"
    ).filter("members > 1")
    unfiltered = _assign_buckets(
        with_columns(with_chunk_size.filter("step = 0"), part="xxhash64(block, 0)")
    )
    return materialize_as_parquet(non_singletons.drop("part", "members")).unionByName(
        unfiltered.drop("part")
    )


def _candidate_pairs(
    signatures: DataFrame, num_bands: int, threshold: float, crowd: int
) -> DataFrame:
    """Return distinct candidate pairs that share a block and a band key and pass the parity filter."""
    members = _bucket_members(signatures, num_bands)
    large_buckets = materialize_as_parquet(
        aggregate(members, ["bucket"], members="count(*)").filter(
            f"members > {crowd:d}"
        )
    )

    num_partitions = num_partitions_for(members.sparkSession, members.count())
    small_bucket_members = (
        lookup_join(members, large_buckets, ["bucket"], "left")
        .filter("members IS NULL")
        .repartition(num_partitions, "bucket")
    )
    # Force a sort-merge join: Spark's size estimate ignores the per-band explode, so a broadcast is unsafe.
    candidates = (
        _prefix_columns(small_bucket_members, "x")
        .hint("merge")
        .join(_prefix_columns(small_bucket_members, "y"), "bucket")
    )
    if not large_buckets.isEmpty():
        large_bucket_members = lookup_join(members, large_buckets, ["bucket"])
        candidates = candidates.unionByName(
            _match_by_rare_grams(large_bucket_members, signatures, threshold, crowd)
        )
    return _filter_by_parity_bound(candidates, threshold).distinct()


def find_similar_pairs(
    texts: DataFrame, threshold: float, miss_rate: float = 0.002, crowd: int = 200
) -> DataFrame:
    """Return pairs within a block whose trigram sets have a Jaccard `similarity` of at least `threshold`.

    `texts` has a unique bigint `id`, a blocking key `block` and a `text`. Candidates come from MinHash LSH
    and are verified exactly, so there are no false positives. A pair exactly at the threshold is missed with
    probability `miss_rate`, and a more similar one less often. Buckets with more than `crowd` texts
    are split further, which affects performance but not the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    num_bands = ceil(log(miss_rate) / log(1 - threshold**_HASHES_PER_BAND))
    signatures = materialize_as_parquet(_compute_signatures(texts, num_bands))

    pairs = materialize_as_parquet(
        _candidate_pairs(signatures, num_bands, threshold, crowd)
    )
    for side in ("left", "right"):
        details = signatures.selectExpr(
            *(
                f"{column} AS {side}_{column}"
                for column in ("id", "block", "text", "grams")
            )
        )
        pairs = lookup_join(pairs, details, [f"{side}_id"])
    overlap_expr = f"array_size(array_intersect({trigrams('left_text')}, {trigrams('right_text')}))"
    with_overlap = with_columns_no_pushdown(
        pairs.filter("left_block = right_block"), shared=overlap_expr
    )
    scored = with_overlap.selectExpr(
        "left_id",
        "right_id",
        "shared / (left_grams + right_grams - shared) AS similarity",
    )
    return scored.filter(f"similarity >= {threshold}D")
