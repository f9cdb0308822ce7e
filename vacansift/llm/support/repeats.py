"""Track which sliding windows in a bundle duplicate a window in an earlier document."""

import numpy as np
import pyarrow as pa

from vacansift.llm.support.arrays import run_start_mask, find_true_runs

# Marks `windows` consecutive windows from `start` as duplicates. If `follows` is non-zero, they instead
# inherit the duplicate status of the identical windows that start `follows` positions earlier.
DUPLICATE_DTYPE = np.dtype(
    [("start", np.uint32), ("windows", np.uint8), ("follows", np.uint32)]
)


def make_duplicate_records(
    starts: np.ndarray, num_windows: np.ndarray | int, distances: np.ndarray | int = 0
) -> np.ndarray:
    """Build an array of `DUPLICATE_DTYPE` records."""
    records = np.empty(len(starts), DUPLICATE_DTYPE)
    records["start"], records["windows"], records["follows"] = (
        starts,
        num_windows,
        distances,
    )
    return records


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Assign each row an integer code. Rows share a code if and only if they are byte-identical."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    row_bytes = pa.Array.from_buffers(
        row_type,
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())],
    )
    return row_bytes.dictionary_encode().indices.to_numpy()


def occurs_in_earlier_doc(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group also occurs with a smaller document ID."""
    return doc_ids > _group_minimum(group_ids, doc_ids)


def deduplicate_within_bundle(
    group_ids: np.ndarray, records: np.ndarray, num_windows: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return duplicate records for later occurrences, and the indices of first occurrences, which alone need shuffling.

    A copy in a later document is a confirmed duplicate. A copy in the same document back-references the first occurrence.
    """
    starts = records["start"].astype(np.int64)
    distances = starts - _group_minimum(group_ids, starts)
    duplicates = make_duplicate_records(
        starts,
        num_windows,
        np.where(occurs_in_earlier_doc(group_ids, records["doc_id"]), 0, distances),
    )
    return duplicates.compress(distances > 0), np.flatnonzero(distances == 0)


def find_covered_spans(
    duplicates: np.ndarray, window_size: int, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's maximal spans covered by duplicate windows, and a mask of the uncovered elements."""
    is_duplicate = np.zeros(offsets[-1], bool)
    confirmed = duplicates.compress(duplicates["follows"] == 0)
    backrefs = duplicates.compress(duplicates["follows"] > 0)
    # Resolve back-references twice: a run of windows may reference another run whose windows are back-references too.
    for records in (confirmed, backrefs, backrefs):
        for step in range(records["windows"].max(initial=0)):
            records = records.compress(records["windows"] > step)
            starts = records["start"].astype(np.int64) + step
            is_duplicate[starts] = (records["follows"] == 0) | is_duplicate[
                starts - records["follows"]
            ]

    starts, stops = find_true_runs(is_duplicate)
    # A run can only cross a text boundary when the window size is 1.
    boundaries = np.unique(offsets[(offsets > 0) & (offsets < offsets[-1])])
    boundaries = boundaries[is_duplicate[boundaries] & is_duplicate[boundaries - 1]]
    starts = np.union1d(starts, boundaries)
    stops = np.union1d(stops, boundaries) + window_size - 1

    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_span_start = run_start_mask(text_indices)
    is_span_start[1:] |= starts[1:] > stops[:-1]
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], stops - offsets[text_indices]],
        ["start", "stop"],
    )
    segment_lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=offsets[-1]
    )
    uncovered = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    return (
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(offsets))), spans
        ),
        uncovered,
    )


def _group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, np.ascontiguousarray(values))
    return minimums[group_ids]
