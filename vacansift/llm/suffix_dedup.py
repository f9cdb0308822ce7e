"""Remove duplicate byte substrings by comparing adjacent entries in suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus would not fit on one machine, so suffixes are partitioned by content.
A suffix's *anchor* is its minimizer: the smallest n-gram hash within its first `min_bytes` bytes.
Suffixes that share this prefix have the same anchor and land in the same array. Consecutive
suffixes usually share an anchor too, so they are shuffled together as one chunk of text (a *piece*).
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from vacansift.llm.support import arrays
from vacansift.llm.support.bundles import BUNDLE_BYTES, DocumentBundles, document_ids
from vacansift.llm.support.count_min import (
    MAX_COUNT_ESTIMATE,
    estimate_counts,
    read_estimates,
)
from vacansift.llm.support.parcels import (
    RecordShuffle,
    hash_partition_ids,
    pack_local_records,
    read_replies,
)
from vacansift.llm.support.repeats import (
    DUPLICATE_DTYPE,
    find_covered_spans,
    factorize_rows,
    occurs_in_earlier_doc,
    make_duplicate_records,
    deduplicate_within_bundle,
)
from vacansift.llm.support.rows import AliasedFrame
from vacansift.llm.support.suffix_sort import MAX_DEPTH, sort_suffixes
from vacansift.operators.relational import with_columns

# Batch sizes are chosen to keep the working set in the CPU cache.
_SCAN_BYTES = 1 << 15
_SORT_BATCH_SIZE = 1 << 11
_SINGLETON_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class _SuffixParams:
    """Anchor and piece sizes derived from `depth`, the number of leading bytes compared per suffix."""

    depth: int

    @property
    def anchor_bytes(self) -> int:
        return max(self.depth // 16 * 8, 8)

    @property
    def max_suffixes(self) -> int:
        return self.depth - self.anchor_bytes + 1

    @property
    def piece_bytes(self) -> int:
        return self.depth + self.max_suffixes - 1

    @property
    def piece(self) -> np.dtype:
        position_fields = [
            ("doc_id", np.int64),
            ("start", np.uint32),
            ("suffixes", np.uint8),
        ]
        return np.dtype(
            [
                ("anchor", np.uint32),
                *position_fields,
                ("text", np.uint8, (self.piece_bytes,)),
            ]
        )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    crowd: int = 4096,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Remove every byte covered by a `min_bytes`-byte substring that also occurs in a document with a smaller id.

    Suffixes whose anchor occurs only once in the corpus cannot match and are not shuffled. To limit skew, those
    whose anchor occurs at least `crowd` times are partitioned by their full `min_bytes` prefix instead, and each
    bundle shuffles only the first of any identical pieces. Neither optimization changes the result.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal zero-based, end-exclusive UTF-8 byte ranges) and
    `kept_bytes`, which is binary because a span may split a character. Null text is treated as empty.
    Duplicates within a document, or between rows with the same id, are kept. Null ids sort last.
    """
    if not 8 <= min_bytes <= MAX_DEPTH or not 2 <= crowd <= MAX_COUNT_ESTIMATE:
        raise ValueError(
            f"min_bytes must be from 8 to {MAX_DEPTH}, and crowd from 2 to {MAX_COUNT_ESTIMATE}"
        )
    shape = _SuffixParams(min_bytes)
    aliased = AliasedFrame(docs)
    bundles = DocumentBundles(aliased.frame, bundle_bytes)
    estimates = estimate_counts(
        bundles,
        lambda docs: _split_runs_by_anchor(shape, *arrays.texts_to_bytes(docs["text"]))[
            0
        ],
    )
    pieces = bundles.follow_up(
        estimates, partial(_emit_suffix_chunks, shape, crowd, bundles.post)
    )
    duplicates = bundles.post.answer(
        pieces, shape.piece, DUPLICATE_DTYPE, partial(_find_duplicate_suffixes, shape)
    )
    deduplicated = bundles.annotate(
        duplicates,
        partial(_remove_duplicate_spans, shape),
        f"removed_spans {arrays.SPANS_TYPE}, kept_bytes binary",
    )
    size_exprs = {
        "n_bytes": "bigint(coalesce(octet_length(text), 0))",
        "n_removed": arrays.total_span_length("removed_spans"),
    }
    return aliased.restore(
        with_columns(deduplicated, **size_exprs),
        *size_exprs,
        "removed_spans",
        "kept_bytes",
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix. Rows must be at least eight bytes wide."""
    hashes = np.zeros(len(rows), np.uint64)
    for offset in [*range(0, rows.shape[1] - 8, 8), rows.shape[1] - 8]:
        hashes += rows[:, offset : offset + 8].view("<u8")[:, 0]
        hashes *= arrays.HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes * arrays.HASH_MULTIPLIER


def _compute_anchors(shape: _SuffixParams, data: np.ndarray) -> np.ndarray:
    """Return the anchor of every suffix that is at least `depth` bytes long."""
    min_hashes = _hash_rows(sliding_window_view(data, shape.anchor_bytes))
    window_size = 1
    while step := min(window_size, shape.max_suffixes - window_size):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    return min_hashes


def _split_runs_by_anchor(
    shape: _SuffixParams, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text's suffixes into runs that share an anchor, and return their anchors, starts and lengths."""
    ends = np.maximum(offsets[1:] - shape.depth + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[ends] = True
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - shape.depth + 1, _SCAN_BYTES):
        overlap = min(batch_start, 1)
        batch_anchors = _compute_anchors(
            shape,
            data[batch_start - overlap : batch_start + _SCAN_BYTES + shape.depth - 1],
        )
        batch_boundaries = is_boundary[
            batch_start : batch_start + len(batch_anchors) - overlap
        ]
        batch_boundaries |= arrays.run_start_mask(batch_anchors)[overlap:]
        anchors.append(batch_anchors[overlap:][batch_boundaries])
    anchors = np.concatenate(anchors)
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[: len(anchors)]
    lengths = np.diff(bounds)[: len(anchors)]
    lengths[starts >= ends[np.searchsorted(offsets, starts, side="right") - 1]] = 0

    # Periodic text can repeat one anchor indefinitely, so split long runs to fit in a piece.
    run_indices, piece_indices = arrays.enumerate_runs(
        -(-lengths // shape.max_suffixes)
    )
    piece_offsets = piece_indices * shape.max_suffixes
    # Minimum hashes are biased towards small values, so rehash them to cover the full range.
    rehashed_anchors = anchors[run_indices] * arrays.HASH_MULTIPLIER
    return (
        rehashed_anchors,
        starts[run_indices] + piece_offsets,
        np.minimum(lengths[run_indices] - piece_offsets, shape.max_suffixes),
    )


def _emit_suffix_chunks(
    shape: _SuffixParams,
    crowd: int,
    post: RecordShuffle,
    bundle: int,
    docs: pa.Table,
    estimates: pa.Table,
) -> pa.Table:
    data, offsets = arrays.texts_to_bytes(docs["text"])
    byte_windows = sliding_window_view(
        np.pad(data, (0, shape.piece_bytes)), shape.piece_bytes
    )
    doc_ids, output_tables = document_ids(docs), []

    def build_deduplicated_pieces(
        starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces = np.zeros(len(starts), shape.piece)
        pieces["start"], pieces["suffixes"] = starts, lengths
        pieces["doc_id"] = doc_ids[np.searchsorted(offsets, starts, side="right") - 1]
        pieces["text"] = (
            byte_windows[starts]
            * np.tri(shape.piece_bytes, dtype=np.uint8)[lengths + shape.depth - 2]
        )
        group_ids = factorize_rows(
            np.column_stack([pieces["suffixes"], pieces["text"]])
        )
        local_duplicates, first_indices = deduplicate_within_bundle(
            group_ids, pieces, lengths
        )
        output_tables.append(pack_local_records(bundle, local_duplicates))
        return pieces.take(first_indices), first_indices

    def emit_pieces(pieces: np.ndarray, anchors: np.ndarray) -> None:
        pieces["anchor"] = anchors
        output_tables.append(
            post.ask(bundle, pieces, hash_partition_ids(anchors, post.count))
        )

    anchors, starts, lengths = _split_runs_by_anchor(shape, data, offsets)
    counts = read_estimates(anchors, estimates, post.count)
    candidate_indices = np.flatnonzero(counts > 1)
    pieces, unresolved_indices = build_deduplicated_pieces(
        starts[candidate_indices], lengths[candidate_indices]
    )
    candidate_indices = candidate_indices[unresolved_indices]
    is_hot = counts[candidate_indices] >= crowd
    emit_pieces(pieces.compress(~is_hot), anchors[candidate_indices[~is_hot]])

    run_indices, suffix_offsets = arrays.enumerate_runs(
        lengths[candidate_indices[is_hot]]
    )
    for suffix_starts in np.array_split(
        starts[candidate_indices[is_hot]][run_indices] + suffix_offsets,
        1 + len(run_indices) // _SINGLETON_BATCH_SIZE,
    ):
        singletons, _ = build_deduplicated_pieces(
            suffix_starts, np.ones(len(suffix_starts), np.int64)
        )
        emit_pieces(singletons, _hash_rows(singletons["text"][:, : shape.depth]))
    return pa.concat_tables(output_tables)


def _find_duplicate_suffixes(
    shape: _SuffixParams, pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each anchor's suffixes and mark those that match a suffix from an earlier document as duplicates."""
    anchor_order = np.argsort(pieces["anchor"], kind="stable")
    is_group_start = arrays.run_start_mask(pieces["anchor"][anchor_order])
    group_starts = np.flatnonzero(is_group_start)
    is_duplicate = np.zeros((len(pieces), shape.max_suffixes + 1), bool)
    for batch_start, batch_end in pairwise(
        [
            *group_starts[arrays.run_start_mask(group_starts // _SORT_BATCH_SIZE)],
            len(pieces),
        ]
    ):
        batch = pieces.take(anchor_order[batch_start:batch_end])
        piece_indices, suffix_offsets = arrays.enumerate_runs(batch["suffixes"])
        starts = piece_indices * shape.piece_bytes + suffix_offsets
        group_ids = np.cumsum(is_group_start[batch_start:batch_end])[piece_indices]
        suffixes, equals_previous = sort_suffixes(
            batch["text"].ravel(), starts, group_ids, shape.depth
        )
        in_earlier_doc = occurs_in_earlier_doc(
            np.cumsum(~equals_previous), batch["doc_id"][suffixes // shape.piece_bytes]
        )
        piece_indices, suffix_offsets = np.divmod(
            suffixes[in_earlier_doc], shape.piece_bytes
        )
        is_duplicate[anchor_order[batch_start + piece_indices], suffix_offsets] = True
    starts, stops = arrays.find_true_runs(is_duplicate.ravel())
    piece_indices, suffix_offsets = np.divmod(starts, is_duplicate.shape[1])
    return (
        make_duplicate_records(
            pieces["start"][piece_indices] + suffix_offsets, stops - starts
        ),
        piece_indices,
    )


def _remove_duplicate_spans(
    shape: _SuffixParams, docs: pa.Table, replies: pa.Table
) -> pa.Table:
    data, offsets = arrays.texts_to_bytes(docs["text"])
    spans, keep_mask = find_covered_spans(
        read_replies(replies, DUPLICATE_DTYPE), shape.depth, offsets
    )
    kept_bytes = arrays.bytes_to_texts(
        data[keep_mask], arrays.filter_offsets(offsets, keep_mask)
    )
    return pa.table(
        {"removed_spans": spans, "kept_bytes": kept_bytes.cast(pa.binary())}
    )
