"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

Comparing all pairs in an LSH bucket is quadratic in the bucket size. An edge only matters if it
merges two connected components, so each stage reduces the candidates for the next:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id as the representative.
2. The smallest id in a bucket is its leader. Each document is compared with its most frequent leader
   across buckets, which merges most near-duplicates.
3. Only buckets that still span multiple components are searched further, and only for cross-component
   pairs. Large buckets usually come from shared boilerplate, so prefix filtering re-buckets their
   members by their rarest shingles. Any two similar documents must share one of these.
4. If a bucket still has too many pairs, a few pivot members are compared first. The remaining members
   are then compared only across components that the pivots did not merge.

Every stage preserves connectivity between similar documents that share a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from vacansift.functions.syntax import struct_of
from vacansift.llm.support.arrays import SMALL_ARROW_BATCHES, split_batches
from vacansift.llm.support.circulant import CirculantMinHash, shingle_hashes, shingles
from vacansift.llm.support.prefix_filter import (
    ENTRY_COLUMNS,
    members_to_entries,
    in_index_prefix,
    may_be_similar,
    build_prefix_entries,
)
from vacansift.llm.support.rows import (
    ROW_KEY,
    AliasedFrame,
    join_on_row_key,
    with_row_key,
)
from vacansift.operators.components import connected_components
from vacansift.operators.joins import lookup_join, salted_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    latest_by_key,
    top_per_group,
)
from vacansift.session import configured, rows_per_task
from vacansift.sources.scratch import materialize_as_parquet

# Search a bucket in a single pass if that costs at most this multiple of comparing only its pivots.
_PATIENCE = 64
# Cost of a row that holds text or has a high join fan-out, relative to an ordinary row.
_COST_PER_ROW = 100
_SKETCH_SCHEMA = "_id bigint, _variant bigint, doc_id bigint, n_shingles bigint, _set binary, _buckets array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    With the default `bands` and `band_rows`, the LSH false negative rate at exactly 80% similarity is one in
    two million. Buckets with more than `crowd` members use prefix filtering, which only affects performance.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_rows: int = 6
    crowd: int = 8

    def __post_init__(self):
        if (
            min(self.shingle_words, self.percent, self.bands, self.band_rows) < 1
            or self.percent > 100
        ):
            raise ValueError("sizes must be at least 1, and percent at most 100")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (smallest id in the connected component) and `kept` (the row has that id).

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size
    is a single shingle. Null or blank text has no shingles and never matches. Rows with the same id
    form one node with the edges of all their texts. Rows with a null id are never compared: they
    get a null `component_id` and are kept.
    """
    aliased = AliasedFrame(docs)
    keyed = with_row_key(aliased.frame)
    labelled = join_on_row_key(
        keyed, _compute_row_annotations(keyed, similarity), "inner"
    )
    return aliased.restore(
        with_columns(labelled, kept="doc_id <=> component_id"),
        "n_shingles",
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row per group of `near_duplicate_groups`. Rows with a null id are deduplicated by text."""
    aliased = AliasedFrame(docs)
    keyed = with_row_key(aliased.frame)
    candidates = _compute_row_annotations(keyed, similarity).filter(
        "component_id IS NULL OR component_id = _id"
    )
    with_dedup_key = with_columns(
        candidates, _anonymous="IF(component_id IS NULL, _variant, NULL)"
    )
    selected_keys = materialize_as_parquet(
        latest_by_key(with_dedup_key, ["_id", "_anonymous"], ["_variant"]).select(
            *ROW_KEY, "_repeats"
        )
    )

    deduplicated = join_on_row_key(
        keyed, selected_keys.filter("_repeats = 1"), "left_semi"
    )
    if not (duplicate_keys := selected_keys.filter("_repeats > 1")).isEmpty():
        deduplicated = deduplicated.union(
            top_per_group(
                join_on_row_key(keyed, duplicate_keys, "left_semi"), ROW_KEY, "_id", 1
            ).drop("rank")
        )
    return aliased.restore(deduplicated)


def _compute_row_annotations(
    keyed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `n_shingles`, `component_id` and the row count (`_repeats`) for each `ROW_KEY`."""
    texts = keyed.selectExpr(*ROW_KEY, "bigint(doc_id) AS doc_id", "text")
    with configured(keyed.sparkSession, SMALL_ARROW_BATCHES):
        sketches = materialize_as_parquet(
            texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
        )
        components = _find_components(
            texts, sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), similarity
        )
    row_counts = aggregate(
        with_columns(sketches, node="doc_id"),
        [*ROW_KEY, "node", "n_shingles"],
        _repeats="count(*)",
    )
    annotations = with_columns(
        lookup_join(row_counts, components, ["node"], "left"),
        component_id="coalesce(component, node)",
    )
    return materialize_as_parquet(annotations.drop("node", "component"))


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    duplicate_sets = aggregate(
        sketches, ["_set"], a="min(doc_id)", _last="max(doc_id)"
    ).filter("a != _last")
    with_representative = lookup_join(
        sketches, materialize_as_parquet(duplicate_sets.drop("_last")), ["_set"], "left"
    )
    duplicate_edges = with_representative.filter("doc_id != a").selectExpr(
        "a", "doc_id AS b"
    )

    representatives = with_representative.filter("a IS NULL OR doc_id = a")
    entries = representatives.selectExpr(
        "doc_id AS node", "n_shingles AS size", "explode(_buckets) AS bucket"
    )
    buckets = aggregate(
        entries, ["bucket"], leader="min(node)", members="count(*)"
    ).filter("members > 1")
    members = materialize_as_parquet(
        lookup_join(entries, materialize_as_parquet(buckets), ["bucket"])
    )
    candidate_nodes = materialize_as_parquet(members.select("node").distinct())
    texts = materialize_as_parquet(
        lookup_join(
            texts.selectExpr("doc_id AS node", "text"), candidate_nodes, ["node"]
        ).distinct()
    )

    node_leaders = aggregate(
        members.filter("node != leader"), ["node"], leader="mode(leader, true)"
    )
    leader_pairs = materialize_as_parquet(
        node_leaders.selectExpr("leader AS a", "node AS b")
    )
    components = connected_components(_verified(leader_pairs, texts, similarity))
    labelled = lookup_join(members.drop("leader"), components, ["node"], "left")
    unresolved = materialize_as_parquet(
        _filter_multi_component_buckets(
            with_columns(labelled, component="coalesce(component, node)")
        )
    )
    small_bucket_members = unresolved.filter(f"members <= {similarity.crowd:d}").drop(
        "members"
    )
    large_bucket_nodes = materialize_as_parquet(
        unresolved.filter(f"members > {similarity.crowd:d}")
        .select("node", "component")
        .distinct()
    )
    prefix_entries = build_prefix_entries(
        lookup_join(texts, large_bucket_nodes, ["node"]),
        similarity.shingle_words,
        similarity.percent,
    )
    entries = members_to_entries(small_bucket_members).unionByName(
        _filter_multi_component_buckets(materialize_as_parquet(prefix_entries))
    )

    edges = components.selectExpr("component AS a", "node AS b").union(duplicate_edges)
    return connected_components(
        edges.union(
            _find_cross_component_edges(entries, texts, leader_pairs, similarity)
        )
    )


def _find_cross_component_edges(
    entries: DataFrame,
    texts: DataFrame,
    compared_pairs: DataFrame,
    similarity: SimilarityConfig,
    num_pivots: int = 1,
) -> DataFrame:
    """Return enough edges to connect all similar documents that share a bucket, skipping `compared_pairs`.

    In buckets with too many pairs, about `num_pivots` members are compared first: the one with the least
    unique content, plus a random sample. Documents they merge are not compared with each other again.
    """
    entries = materialize_as_parquet(
        with_columns(entries, is_smaller=in_index_prefix(similarity.percent))
    )
    bucket_stats = aggregate(
        entries,
        ["bucket"],
        pairs="count_if(is_smaller AND NOT main) * count(*) + count_if(is_smaller AND main) * count_if(NOT main)",
        members="count(*)",
        central="max_by(node, struct(rest / size, xxhash64(node)))",
    )
    hot_buckets = materialize_as_parquet(
        bucket_stats.filter(f"pairs > {_PATIENCE * num_pivots}L * members").drop(
            "pairs"
        )
    )
    probe_condition = f"central IS NULL OR node = central OR (xxhash64(node) / pow(2, 64) + 0.5) * members < {num_pivots}"
    probes = lookup_join(
        entries.filter("is_smaller"), hot_buckets, ["bucket"], "left"
    ).filter(probe_condition)
    pairs = materialize_as_parquet(
        _find_cross_component_pairs(probes, entries, similarity.percent).join(
            compared_pairs, ["a", "b"], "anti"
        )
    )
    edges = _verified(pairs, texts, similarity)
    if hot_buckets.isEmpty():
        return edges

    components = connected_components(
        edges.union(entries.select("component", "node").distinct())
    )
    hot_entries = lookup_join(entries, hot_buckets.select("bucket"), ["bucket"]).drop(
        "component", "main"
    )
    relabelled = with_columns(
        lookup_join(hot_entries, components, ["node"], "left"),
        component="coalesce(component, node)",
    )
    unresolved = _filter_multi_component_buckets(relabelled)
    remaining_edges = _find_cross_component_edges(
        unresolved, texts, compared_pairs.union(pairs), similarity, 16 * num_pivots
    )
    return components.selectExpr("component AS a", "node AS b").union(remaining_edges)


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shape = similarity.bands, similarity.band_rows
    minhash = CirculantMinHash(shape[0] * shape[1])
    multipliers = np.random.PCG64(0).random_raw(shape).view(np.int64) | 1
    for batch in split_batches(batches):
        shingle_sets = list(shingle_hashes(batch["text"], similarity.shingle_words))
        buckets = [
            (
                (minhash.signature(hashes).reshape(shape) * multipliers).sum(axis=1)
                if len(hashes)
                else None
            )
            for hashes in shingle_sets
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*ROW_KEY, "doc_id")},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "_set": pa.array(
                    [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in shingle_sets
                    ]
                ),
                "_buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
        )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`a`, `b`) that meet the Jaccard threshold, comparing full shingle sets rather than hashes."""

    def is_similar(text_a: bytes | None, text_b: bytes | None) -> bool:
        shingles_a = shingles(text_a, similarity.shingle_words)
        shingles_b = shingles(text_b, similarity.shingle_words)
        overlap = len(shingles_a & shingles_b)
        return overlap > 0 and 100 * overlap >= similarity.percent * (
            len(shingles_a) + len(shingles_b) - overlap
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["text_a"], batch["text_b"], strict=True)
            yield batch.select(["a", "b"]).filter(
                pa.array(
                    [is_similar(a.as_py(), b.as_py()) for a, b in text_pairs], "bool"
                )
            )

    # Use a sort-merge join: similar texts compress so well that their size on disk underestimates the broadcast size.
    texts_a, texts_b = (
        texts.selectExpr(f"node AS {side}", f"binary(text) AS text_{side}").hint(
            "merge"
        )
        for side in "ab"
    )
    return _cost_aware_salted_join(pairs.join(texts_b, "b"), texts_a, ["a"]).mapInArrow(
        verify_pairs, "a bigint, b bigint"
    )


def _cost_aware_salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    return salted_join(
        rows, lookup_df, keys, max(rows_per_task(rows.sparkSession) // _COST_PER_ROW, 1)
    )


def _filter_multi_component_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose `bucket` spans multiple components; `main` flags those in its most frequent component."""
    component_sizes = aggregate(entries, ["bucket", "component"], _size="count(*)")
    main_components = aggregate(
        component_sizes,
        ["bucket"],
        main="max_by(component, struct(_size, component))",
        _parts="count(*)",
    )
    main_components = materialize_as_parquet(
        main_components.filter("_parts > 1").drop("_parts")
    )
    return with_columns(
        lookup_join(entries, main_components, ["bucket"]), main="component = main"
    )


def _find_cross_component_pairs(
    probes: DataFrame, entries: DataFrame, percent: int
) -> DataFrame:
    """Return candidate pairs (`a`, `b`) of a probe and a same-bucket entry, at least as large, in another component.

    Members of a bucket's main component get different join keys on each side, so they never join each other.
    Large buckets are salted across tasks, and pairs that fail the filter are never materialized.
    """
    entry_struct = struct_of(ENTRY_COLUMNS)
    x = probes.selectExpr("bucket", "main", f"{entry_struct} AS x")
    y = with_columns(
        entries,
        main="explode(IF(main, array(false), array(false, true)))",
        y=entry_struct,
    )
    candidate_condition = f"x.component != y.component AND x.size <= y.size AND {may_be_similar('x', 'y', percent)}"
    candidates = _cost_aware_salted_join(
        y.select("bucket", "main", "node", "y"), x, ["bucket", "main"]
    ).filter(candidate_condition)
    return candidates.selectExpr(
        "least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b"
    ).distinct()
