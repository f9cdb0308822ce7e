"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of words, the k-gram with the minimum hash is selected as a *fingerprint*.
A window shared by a document and a benchmark item yields the same fingerprint in both, so joining
on fingerprints has no false negatives. Each candidate match is then extended word by word to verify
that it is part of a full shared window.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vacansift.llm.support import arrays
from vacansift.llm.support.rows import (
    ROW_KEY,
    AliasedFrame,
    join_on_row_key,
    with_row_key,
)
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.sources.scratch import materialize_as_parquet

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"r'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# `before` holds the words that can precede the k-gram in a window, nearest first; `after` starts at the k-gram.
_FINGERPRINT_SCHEMA = "window int, fingerprint bigint, position bigint, before array<binary>, after array<binary>"
_BLOOM_HASH_BITS = 26


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Flag the words in any sequence of `window` consecutive words that also occurs in a benchmark item.

    `benchmark_df` needs `item_id` and `text` columns. An item shorter than `window` is treated as a single
    window, and an item with no words is ignored. ASCII letters match case-insensitively, and all
    non-alphanumeric ASCII characters are word delimiters.

    Adds `n_words`, `n_hit`, `hit_spans` (maximal half-open ranges of zero-based word positions),
    `item_ids` (sorted and distinct) and `contaminated`. A null text has no words. Each row is evaluated
    on its own text, regardless of its ID. An item with a null ID flags words but is omitted from `item_ids`.
    """
    aliased = AliasedFrame(docs_df)
    keyed_df = with_row_key(aliased.frame)
    joined_df = join_on_row_key(
        keyed_df, _find_benchmark_matches(keyed_df, benchmark_df, window)
    )
    array_exprs = {
        "hit_spans": "coalesce(hit_spans, array())",
        "item_ids": "coalesce(item_ids, array())",
    }
    count_exprs = {
        "n_words": f"bigint(coalesce(regexp_count(text, {_WORD_PATTERN}), 0))",
        "n_hit": arrays.total_span_length("hit_spans"),
    }
    flagged_df = with_columns(
        with_columns(joined_df, **array_exprs),
        **count_exprs,
        contaminated="size(hit_spans) > 0",
    )
    return aliased.restore(flagged_df, *count_exprs, *array_exprs, "contaminated")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    aliased = AliasedFrame(docs_df)
    keyed_df = with_row_key(aliased.frame)
    return aliased.restore(
        join_on_row_key(
            keyed_df,
            _find_benchmark_matches(keyed_df, benchmark_df, window),
            "left_anti",
        )
    )


def winnow(words: arrays.TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash k-gram, taking the leftmost on ties."""
    starts, _ = arrays.window_starts(words.offsets, window)
    kgram_hashes = arrays.ngram_hashes(words.hashes, _choose_kgram_size(window))
    if len(starts):
        starts += sliding_window_view(
            kgram_hashes, window - _choose_kgram_size(window) + 1
        ).argmin(axis=1)[starts]
    positions = starts[arrays.run_start_mask(starts)]
    return positions, kgram_hashes[positions]


def _choose_kgram_size(window: int) -> int:
    """Choose a k large enough to make chance matches rare and small enough to keep fingerprints sparse."""
    return min(window, max(4, window * 2 // 3))


def _find_benchmark_matches(
    keyed_df: DataFrame, benchmark_df: DataFrame, window: int
) -> DataFrame:
    """Return the `hit_spans` and `item_ids` of each contaminated row."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = AliasedFrame(benchmark_df, ["item_id", "text"]).frame.select(
        "item_id", "text"
    )
    schema = f"item_id {items_df.schema['item_id'].dataType.simpleString()}, {_FINGERPRINT_SCHEMA}"
    item_fingerprints_df = items_df.mapInArrow(
        partial(_fingerprint_items, window), schema
    )
    # Group identical fingerprints and context so items that share a template do not fan out the join.
    item_fingerprints_df = aggregate(
        item_fingerprints_df,
        ["window", "fingerprint", "before", "after"],
        item_ids="collect_set(item_id)",
    )
    item_fingerprints_df = materialize_as_parquet(
        item_fingerprints_df.withColumnsRenamed(
            {"before": "item_before", "after": "item_after"}
        )
    )

    windows, bloom_filter = _build_bloom_filter(item_fingerprints_df)
    fingerprint_docs = partial(
        _fingerprint_documents,
        windows,
        keyed_df.sparkSession.sparkContext.broadcast(bloom_filter),
    )
    doc_fingerprints_df = keyed_df.select(*ROW_KEY, "text").mapInArrow(
        fingerprint_docs, f"_id bigint, _variant bigint, {_FINGERPRINT_SCHEMA}"
    )
    candidates_df = lookup_join(
        materialize_as_parquet(doc_fingerprints_df),
        item_fingerprints_df,
        ["window", "fingerprint"],
    )

    start_expr = f"position - {_common_prefix_length('before', 'item_before')}"
    stop_expr = f"position + {_common_prefix_length('after', 'item_after')}"
    matches_df = with_columns_no_pushdown(
        candidates_df, start=start_expr, stop=stop_expr
    ).filter("stop - start >= window")
    hit_positions_expr = "flatten(transform(collect_set(struct(start, stop)), span -> sequence(span.start, span.stop - 1)))"
    array_exprs = {
        "hit": hit_positions_expr,
        "item_ids": "flatten(collect_set(item_ids))",
    }
    doc_hits_df = aggregate(
        matches_df,
        ROW_KEY,
        **{
            name: f"sort_array(array_distinct({expr}))"
            for name, expr in array_exprs.items()
        },
    )
    span_starts_expr = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    span_ends_expr = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans_expr = f"zip_with({span_starts_expr}, {span_ends_expr}, (first, last) -> named_struct('start', first, 'stop', last + 1))"
    return materialize_as_parquet(
        doc_hits_df.selectExpr(*ROW_KEY, f"{spans_expr} AS hit_spans", "item_ids")
    )


def _common_prefix_length(left: str, right: str) -> str:
    """Return a SQL expression for the length of the common prefix of two arrays."""
    return f"(array_position(array_append(zip_with({left}, {right}, (a, b) -> a <=> b), false), false) - 1)"


def _build_bloom_filter(
    item_fingerprints_df: DataFrame,
) -> tuple[list[int], np.ndarray]:
    """Return the window sizes in use and an 8 MB single-hash Bloom filter of the benchmark fingerprints.

    A document fingerprint whose bit is unset cannot match, so it can be dropped before the join.
    """
    bit_indices_df = item_fingerprints_df.selectExpr(
        "window", f"shiftrightunsigned(fingerprint, {64 - _BLOOM_HASH_BITS}) AS bit"
    )
    bitmasks = with_columns(
        bit_indices_df, cell="shiftright(bit, 6)", bits="shiftleft(1L, int(bit & 63))"
    )
    bitmasks = aggregate(bitmasks, ["cell"], bits="bit_or(bits)").toArrow()
    bloom_filter = np.zeros(1 << _BLOOM_HASH_BITS - 6, np.int64)
    bloom_filter[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return (
        sorted(bit_indices_df.selectExpr("collect_set(window)").first()[0]),
        bloom_filter,
    )


def _fingerprint_items(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(batch["text"], _WORD_TRANSLATION_TABLE)
        word_counts = np.diff(words.offsets)
        window_size_by_word = np.repeat(np.minimum(word_counts, window), word_counts)
        for window_size in np.unique(window_size_by_word).tolist():
            positions, hashes = winnow(words, window_size)
            matches_size = window_size_by_word[positions] == window_size
            yield _build_fingerprint_batch(
                batch, words, window_size, positions[matches_size], hashes[matches_size]
            )


def _fingerprint_documents(
    windows: Sequence[int], sieve: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        words = arrays.split_words(batch["text"], _WORD_TRANSLATION_TABLE)
        for window in windows:
            positions, hashes = winnow(words, window)
            bit_indices = (hashes >> np.uint64(64 - _BLOOM_HASH_BITS)).view(np.int64)
            might_match = sieve.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
            yield _build_fingerprint_batch(
                batch, words, window, positions[might_match], hashes[might_match]
            )


def _build_fingerprint_batch(
    batch: pa.RecordBatch,
    words: arrays.TokenizedTexts,
    window: int,
    positions: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch with all input columns except `text`, followed by the `_FINGERPRINT_SCHEMA` columns."""
    row_indices = np.searchsorted(words.offsets, positions, side="right") - 1

    def collect_context(
        start_positions: np.ndarray, direction: int, lengths: np.ndarray
    ) -> pa.Array:
        run_indices, run_offsets = arrays.enumerate_runs(lengths)
        tokens = words.tokens.take(
            start_positions[run_indices] + direction * run_offsets
        ).cast(pa.binary())
        return pa.ListArray.from_arrays(
            np.cumulative_sum(lengths, include_initial=True), tokens
        )

    source_rows = batch.drop_columns("text").take(row_indices)
    fingerprint_columns = {
        "window": np.full(len(positions), window, np.int32),
        "fingerprint": hashes.view(np.int64),
        "position": positions - words.offsets[row_indices],
        "before": collect_context(
            positions - 1,
            -1,
            np.minimum(
                window - _choose_kgram_size(window),
                positions - words.offsets[row_indices],
            ),
        ),
        "after": collect_context(
            positions, 1, np.minimum(window, words.offsets[row_indices + 1] - positions)
        ),
    }
    return pa.record_batch(
        {name: source_rows[name] for name in source_rows.column_names}
        | fingerprint_columns
    )
