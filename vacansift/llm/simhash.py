"""SimHash fingerprints (Charikar, 2002), searched through permuted block tables (Manku et al., 2007)."""

from itertools import combinations

from pyspark.sql import DataFrame

from vacansift.functions.syntax import let
from vacansift.llm.support.rows import AliasedFrame
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.sources.scratch import materialize_as_parquet

FINGERPRINT_BITS = 64

_TERMS_EXPR = r"array_distinct(split(lower(text), r'[\s.,;:!?]+'))"
# Longer words tend to be rarer, so length is a corpus-independent proxy for inverse document frequency.
_TERM_WEIGHT_EXPR = "least(coalesce(length(_term), 0), 12L)"
_TILE_FINGERPRINTS = 512


def fingerprint_texts(texts: DataFrame) -> DataFrame:
    """Replace `text` with its bigint SimHash `fingerprint`. All other columns must have groupable types.

    Each bit is a majority vote over the hashes of the distinct lowercase terms, weighted by term
    length. Ties clear the bit. Identical texts get the same fingerprint in any corpus, and null
    text or text without terms gets 0. Votes are aggregated map-side, so only one small row per
    text is shuffled.
    """
    aliased = AliasedFrame(texts, ["text"])
    group_keys = aliased.frame.columns
    terms = with_columns(aliased.frame, _terms=_TERMS_EXPR, text="xxhash64(text)")
    terms = terms.selectExpr(
        *group_keys, "posexplode_outer(_terms) AS (_position, _term)"
    )
    weighted_terms = with_columns(
        terms, _hash="xxhash64(_term)", _weight=_TERM_WEIGHT_EXPR
    )
    bit_sum_exprs = {
        f"_bit_{bit}": f"sum((shiftright(_hash, {bit}) & 1) * _weight)"
        for bit in range(FINGERPRINT_BITS)
    }
    bit_sums = aggregate(
        weighted_terms,
        group_keys,
        _rows="count_if(coalesce(_position, 0) = 0)",
        _total="sum(_weight)",
        **bit_sum_exprs,
    )
    bit_exprs = ", ".join(
        f"IF(2 * _bit_{bit} > _total, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprints = with_columns(
        bit_sums,
        fingerprint=f"aggregate(array({bit_exprs}), 0L, (all, bit) -> all | bit)",
    )
    # Restore duplicate rows. Aggregating them together does not change the majority for any bit.
    expanded = with_columns(
        fingerprints, _repeat="explode(array_repeat(true, int(_rows)))"
    )
    return aliased.restore(expanded, "fingerprint").drop("text")


def hamming_similarity(left: str, right: str) -> str:
    """Build SQL for the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return f"1 - bit_count({left} ^ {right}) / {FINGERPRINT_BITS}D"


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Return each pair of distinct fingerprints within the Hamming `radius` once: `fingerprint`, `other`, `distance`.

    Documents with identical fingerprints form one group, which can be recovered from the input. Nulls are ignored.
    """
    neighbours = _find_neighbours(
        _group_by_fingerprint(
            with_columns(fingerprints.select("fingerprint"), doc_id="0L")
        ),
        radius,
        blocks,
    )
    pairs = neighbours.selectExpr(
        "fingerprint", "explode(_near.fingerprint) AS other"
    ).filter("fingerprint < other")
    return with_columns(pairs, distance="bit_count(fingerprint ^ other)")


def count_near_duplicates(
    fingerprints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Add `n_near`, the number of other rows whose `fingerprint` is within the Hamming `radius`, and `first_near_id`.

    `first_near_id` is the smallest non-null `doc_id` among those rows and the row itself. Pairs are
    counted without being materialized as rows. Both columns are null for a null fingerprint.
    """
    aliased = AliasedFrame(fingerprints, ["doc_id", "fingerprint"])
    groups = _group_by_fingerprint(aliased.frame)
    neighbour_counts = _find_neighbours(groups, radius, blocks).selectExpr(
        "fingerprint",
        "aggregate(_near._rows, 0L, (all, rows) -> all + rows) AS _rows",
        "array_min(_near._first) AS _first",
    )
    partial_counts = groups.unionByName(neighbour_counts)
    totals = aggregate(
        partial_counts,
        ["fingerprint"],
        n_near="sum(_rows) - 1",
        first_near_id="min(_first)",
    )
    annotated = lookup_join(
        aliased.frame, materialize_as_parquet(totals), ["fingerprint"], "left"
    )
    return aliased.restore(annotated, "n_near", "first_near_id")


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null = fingerprints.filter("fingerprint IS NOT NULL")
    return materialize_as_parquet(
        aggregate(non_null, ["fingerprint"], _rows="count(*)", _first="min(doc_id)")
    )


def _build_table_masks(radius: int, blocks: int) -> list[str]:
    """Return the prefix bitmask of each permuted table as a SQL literal.

    Fingerprints within the radius differ in at most `radius` blocks, so they have the same prefix
    in any table whose prefix excludes those blocks.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"the radius must be smaller than the number of blocks, which is at most {FINGERPRINT_BITS}"
        )
    block_masks = [
        (1 << FINGERPRINT_BITS * (block + 1) // blocks)
        - (1 << FINGERPRINT_BITS * block // blocks)
        for block in range(blocks)
    ]
    prefix_masks = (
        sum(subset) for subset in combinations(block_masks, blocks - radius)
    )
    return [
        f"{int.from_bytes(mask.to_bytes(8), signed=True)}L" for mask in prefix_masks
    ]


def _find_neighbours(groups: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Return each `fingerprint` with its neighbouring groups (`_near`), listed once each but possibly over several rows.

    Fingerprints with the same prefix in a table form a bucket. Buckets are split into tiles of
    bounded size and each member probes every tile, which spreads skewed buckets across tasks.
    """
    masks = _build_table_masks(radius, blocks)
    bucket_keys = ["_table", "_leading"]
    prefix_exprs = ", ".join(f"fingerprint & {mask}" for mask in masks)
    entries = groups.selectExpr(
        "*", f"posexplode(array({prefix_exprs})) AS (_table, _leading)"
    )
    bucket_sizes = aggregate(entries, bucket_keys, _members="count(*)").filter(
        "_members > 1"
    )
    bucket_sizes = materialize_as_parquet(
        bucket_sizes.selectExpr(
            *bucket_keys, f"ceil(_members / {_TILE_FINGERPRINTS}) AS _tiles"
        )
    )
    members = materialize_as_parquet(lookup_join(entries, bucket_sizes, bucket_keys))

    tiled_members = with_columns(members, _tile="pmod(xxhash64(fingerprint), _tiles)")
    tiles = aggregate(
        tiled_members,
        [*bucket_keys, "_tile"],
        _members="collect_list(struct(fingerprint, _rows, _first))",
    )
    probes = members.selectExpr(
        "fingerprint", *bucket_keys, "explode(sequence(0L, _tiles - 1)) AS _tile"
    )
    when_clauses = " ".join(
        f"WHEN changed & {mask} = 0 THEN {table}" for table, mask in enumerate(masks)
    )
    within_radius = (
        f"bit_count(fingerprint ^ other.fingerprint) BETWEEN 1 AND {radius:d}"
    )
    first_matching_table = let(
        "changed", "fingerprint ^ other.fingerprint", f"CASE {when_clauses} END"
    )
    candidates = probes.join(tiles, [*bucket_keys, "_tile"])
    neighbours = with_columns_no_pushdown(
        candidates,
        _near=f"filter(_members, other -> {within_radius} AND {first_matching_table} = _table)",
    )
    return neighbours.filter("size(_near) > 0").select("fingerprint", "_near")
