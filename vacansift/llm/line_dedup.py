"""Remove boilerplate lines repeated across many documents, such as menus, footers and cookie notices."""

from pyspark.sql import DataFrame

from vacansift.llm.support.rows import (
    ROW_KEY,
    AliasedFrame,
    join_on_row_key,
    with_row_key,
)
from vacansift.llm.support.text import WHITESPACE, lower_ascii
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.sources.scratch import materialize_as_parquet

_LINES_EXPR = r"split(coalesce(text, ''), '\n', -1)"
# Two 64-bit hashes form a 128-bit key, making collisions negligible at any corpus size.
_HASH_COLUMNS = ("_high", "_low")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Drop every occurrence of a line whose deduplication key appears in at least `min_documents` documents.

    The key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Lines whose key
    has fewer than `min_chars` characters are always kept. Finding common lines shuffles only hashes
    and positions, with map-side partial aggregation.

    Adds `n_lines`, `n_dropped`, `dropped_lines` (zero-based positions) and `kept_text`. A null or empty
    text is treated as one empty line. Rows with the same id and text count as one document; rows with
    different texts count separately, even if their id is the same or null.
    """
    aliased = AliasedFrame(docs)
    keyed_df = with_row_key(aliased.frame)
    lines_df = keyed_df.selectExpr(
        *ROW_KEY, f"posexplode({_LINES_EXPR}) AS (_position, _line)"
    )
    lines_df = with_columns_no_pushdown(
        lines_df, _line=f"btrim(_line, {WHITESPACE})"
    ).filter(f"length(_line) >= {min_chars:d}")
    lines_df = with_columns(
        with_columns(lines_df, _line=lower_ascii("_line")),
        _high="xxhash64(_line)",
        _low="xxhash64(1, _line)",
    )
    lines_df = materialize_as_parquet(lines_df.drop("_line"))

    doc_counts_df = aggregate(
        lines_df.select(*_HASH_COLUMNS, *ROW_KEY).distinct(),
        _HASH_COLUMNS,
        _documents="count(*)",
    )
    common_df = materialize_as_parquet(
        doc_counts_df.filter(f"_documents >= {min_documents:d}").select(*_HASH_COLUMNS)
    )
    dropped_df = aggregate(
        lookup_join(lines_df, common_df, _HASH_COLUMNS),
        ROW_KEY,
        _dropped="sort_array(collect_set(_position))",
    )

    joined_df = join_on_row_key(keyed_df, materialize_as_parquet(dropped_df))
    joined_df = with_columns(
        joined_df, _lines=_LINES_EXPR, dropped_lines="coalesce(_dropped, array())"
    )
    kept_lines_expr = "transform(array_except(sequence(0, size(_lines) - 1), dropped_lines), position -> _lines[position])"
    count_exprs = {
        "n_lines": "bigint(size(_lines))",
        "n_dropped": "bigint(size(dropped_lines))",
    }
    result_df = with_columns(
        joined_df, **count_exprs, kept_text=rf"array_join({kept_lines_expr}, '\n')"
    )
    return aliased.restore(result_df, *count_exprs, "dropped_lines", "kept_text")
