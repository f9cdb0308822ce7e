"""Sort suffixes with merge sort, comparing them using polynomial prefix hashes."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vacansift.llm.support.arrays import run_start_mask

# Modulo 2^64, some strings of 512 bytes or more collide for every base, so retrying would not help.
MAX_DEPTH = 256


class PrefixHashes:
    """Polynomial hashes of all prefixes of a text, for constant-time substring equality checks."""

    def __init__(self, text: np.ndarray, base: int):
        self._text = text
        self._powers = np.cumulative_prod(
            np.full(len(text), base, np.uint64), include_initial=True
        )
        self._sums = np.cumulative_sum(text * self._powers[:-1], include_initial=True)

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        sums, powers = self._sums, self._powers
        return (sums[left + length] - sums[left]) * powers[right] == (
            sums[right + length] - sums[right]
        ) * powers[left]

    def common_extensions(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Find the longest common prefix (LCP) length of each suffix pair by binary search, up to `depth` bytes."""
        lengths = np.full(len(left), depth)
        mismatches = np.flatnonzero(~self._agree(left, right, depth))
        left = left[mismatches]
        right = right[mismatches]
        lcp = np.zeros(len(mismatches), np.int64)
        for bit in reversed(range((depth - 1).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), depth - 1)
            lcp = np.where(self._agree(left, right, candidate_lcp), candidate_lcp, lcp)
        lengths[mismatches] = lcp
        return lengths

    def compare(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Compare the first `depth` bytes of each suffix pair: negative if `left` sorts first, zero if equal, else positive."""
        mismatch_offsets = np.minimum(
            self.common_extensions(left, right, depth), depth - 1
        )
        return (
            self._text[left + mismatch_offsets].astype(np.int16)
            - self._text[right + mismatch_offsets]
        )


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    depth: int,
    base: int = 0x100000001B3,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array for each group of suffixes, ordered by their first `depth` bytes.

    Returns `starts` sorted by group and suffix, and a mask of the suffixes with the same group and bytes
    as their predecessor. Suffixes are bucketed by their first four bytes and then merge-sorted within each
    bucket. Adjacent suffixes are verified byte by byte; if a hash collision corrupted the result, the
    sort is retried with a different odd `base`.
    """
    keys = (group_ids.astype(np.int64) << 32) | sliding_window_view(text, 4).view(
        ">u4"
    )[starts, 0]
    order = np.argsort(keys)
    is_bucket_start = run_start_mask(keys[order])
    inner_indices = np.flatnonzero(~is_bucket_start)
    substrings = sliding_window_view(text, depth).view(f"S{depth}")[:, 0]
    rng = np.random.PCG64(base)
    while True:
        hashes = PrefixHashes(text, base)
        suffixes = _merge_sort(starts[order], is_bucket_start, hashes, depth)
        previous = suffixes[inner_indices - 1]
        current = suffixes[inner_indices]
        is_match = hashes.common_extensions(previous, current, depth) == depth
        matches_verified = (
            substrings[previous[is_match]].tobytes()
            == substrings[current[is_match]].tobytes()
        )
        if (
            matches_verified
            and (substrings[previous[~is_match]] < substrings[current[~is_match]]).all()
        ):
            is_duplicate = np.zeros(len(suffixes), bool)
            is_duplicate[inner_indices] = is_match
            return suffixes, is_duplicate
        base = rng.random_raw() | 1


def _merge_sort(
    suffixes: np.ndarray, is_bucket_start: np.ndarray, hashes: PrefixHashes, depth: int
) -> np.ndarray:
    """Sort all buckets in place with a vectorized bottom-up merge sort."""
    bounds = np.append(np.flatnonzero(is_bucket_start), len(is_bucket_start))
    indices = np.arange(len(is_bucket_start))
    sizes = np.diff(bounds)
    local_indices = indices - np.repeat(bounds[:-1], sizes)
    sizes = np.repeat(sizes, sizes)
    width = 1
    while (unsorted := sizes > width).any():
        indices = indices[unsorted]
        local_indices = local_indices[unsorted]
        sizes = sizes[unsorted]
        in_right_run = local_indices & width != 0
        left = suffixes[indices[~in_right_run]]
        right = suffixes[indices[in_right_run]]
        run_end = indices[in_right_run] - (local_indices[in_right_run] & (width - 1))
        targets = indices[in_right_run] - _count_greater(
            suffixes, run_end, width, right, hashes, depth
        )
        # Suffixes from the left runs fill the remaining positions in their existing order.
        suffixes[indices] = -1
        suffixes[targets] = right
        suffixes[indices[suffixes[indices] < 0]] = left
        width *= 2
    return suffixes


def _count_greater(
    suffixes: np.ndarray,
    run_end: np.ndarray,
    width: int,
    probes: np.ndarray,
    hashes: PrefixHashes,
    depth: int,
) -> np.ndarray:
    """Count how many of the `width` sorted suffixes before each `run_end` are greater than the corresponding probe."""
    counts = (hashes.compare(suffixes[run_end - 1], probes, depth) > 0).astype(np.int64)
    active = np.flatnonzero(counts)
    step = width // 2
    while step and len(active):
        pivots = suffixes[run_end[active] - counts[active] - step]
        counts[active] += step * (hashes.compare(pivots, probes[active], depth) > 0)
        step //= 2
    return counts
