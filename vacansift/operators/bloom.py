"""A split-block Bloom filter stored as a table, so it never has to fit on a single machine.

A value hashes to one block, a row of eight 64-bit words, and sets one bit in each word. Building
is an aggregation and probing is a join. At 24 values per block the filter uses about three bytes
per value and has a false positive rate of roughly 1 in 5,000.
"""

from math import ceil

from pyspark.sql import DataFrame

from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import aggregate, with_columns

_VALUES_PER_BLOCK = 24
_MASKS = {
    f"word_{word_index}": f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))"
    for word_index in range(8)
}


def required_blocks(capacity: int) -> int:
    """Return the number of blocks needed for up to `capacity` values."""
    return max(1, ceil(capacity / _VALUES_PER_BLOCK))


def _with_block_and_hash(df: DataFrame, value_expr: str, num_blocks: int) -> DataFrame:
    return with_columns(
        df,
        block=f"pmod(xxhash64({value_expr}), {num_blocks:d})",
        _bits=f"xxhash64(1, {value_expr})",
    )


def build_filter(df: DataFrame, value_expr: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over `value_expr` and return its non-empty blocks."""
    word_exprs = {name: f"bit_or({mask})" for name, mask in _MASKS.items()}
    return aggregate(
        _with_block_and_hash(df, value_expr, num_blocks), ["block"], **word_exprs
    )


def probe_filter(
    df: DataFrame,
    value_expr: str,
    bloom_filter: DataFrame,
    num_blocks: int,
    output_column: str,
) -> DataFrame:
    """Add the boolean `output_column`: true if the value might be in the filter, false if it definitely is not."""
    all_bits_set = " AND ".join(
        f"({name} & {mask}) != 0" for name, mask in _MASKS.items()
    )
    probed = lookup_join(
        _with_block_and_hash(df, value_expr, num_blocks),
        bloom_filter,
        ["block"],
        "left",
    )
    return probed.selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS {output_column}"
    )
