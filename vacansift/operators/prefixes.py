"""Hash every prefix and suffix of a sequence in linear time.

A sequence's hash is the XOR of its element hashes, each mixed with the element's position, so a single
cumulative XOR yields all prefix hashes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def code_points(text_expr: str) -> str:
    """Return a SQL expression that splits a text into an array of strings, one per code point."""
    return f"regexp_extract_all({text_expr}, '(?s).', 0)"


def elements(
    df: DataFrame, id_col: str, array_expr: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each array into (`position`, `element`) rows, plus a trailing sentinel row with a null element.

    `remaining` counts the current and following elements. Rows are repartitioned by `id_col` before the
    explode, so the cumulative hashes need no further shuffle.
    """
    partitioned = df.selectExpr(
        id_col, *keep, f"{array_expr} AS _elements"
    ).repartition(id_col)
    exploded = partitioned.selectExpr(
        id_col,
        *keep,
        "array_size(_elements) AS _length",
        "array_append(_elements, NULL) AS _elements",
    ).selectExpr(
        id_col, *keep, "_length", "posexplode(_elements) AS (position, element)"
    )
    return exploded.selectExpr(
        id_col, *keep, "position", "element", "_length - position AS remaining"
    )


def prefix_hash(id_col: str, seed: int = 0) -> str:
    """Return a window expression over `elements` rows that hashes all preceding elements."""
    element_hash = f"xxhash64({seed:d}, position, element)"
    return f"(bit_xor({element_hash}) OVER (PARTITION BY {id_col} ORDER BY position) ^ {element_hash})"


def suffix_hash(id_col: str, seed: int = 0, *, inclusive: bool) -> str:
    """Like `prefix_hash`, but hash all following elements, plus the current one if `inclusive`."""
    element_hash = f"xxhash64({seed:d}, -1 - remaining, element)"
    cumulative_hash = (
        f"bit_xor({element_hash}) OVER (PARTITION BY {id_col} ORDER BY remaining)"
    )
    return cumulative_hash if inclusive else f"({cumulative_hash} ^ {element_hash})"
