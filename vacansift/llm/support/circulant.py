"""Word shingling and circulant MinHash signatures (Li and Li, 2022)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from vacansift.llm.support import arrays

_LOWER_CASE = bytes(range(256)).lower()
_UNIVERSE_BITS = 20
_CHUNK_SHINGLES = 256


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `shingles`."""
    tokenized = arrays.split_words(texts, _LOWER_CASE)
    ngrams = arrays.ngram_hashes(tokenized.hashes, shingle_words)
    for start, stop in pairwise(tokenized.offsets):
        if stop - start >= shingle_words:
            hashes = np.sort(ngrams[start : stop - shingle_words + 1])
            yield hashes[arrays.run_start_mask(hashes)]
        else:
            yield arrays.ngram_hashes(
                tokenized.hashes[start:stop], max(stop - start, 1)
            )


def shingles(text: bytes | None, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased word n-grams. A text with too few words gives one shingle, or none if it has no words."""
    words = (text or b"").lower().split()
    return set(
        zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False
        )
    )


class CirculantMinHash:
    """MinHash with only two permutations: one permutes the input set, and circular shifts of the other rank it."""

    def __init__(self, num_hashes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._scatter, ranks = (
            rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32) for _ in range(2)
        )
        # Row i holds the rank of position i under each shift. This is a view, so the rows share memory.
        self._shifted_ranks = sliding_window_view(
            np.append(ranks, ranks[: num_hashes - 1]), num_hashes
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set of 64-bit hashes: its minimum rank under each shift."""
        positions = self._scatter[hashes >> np.uint64(64 - _UNIVERSE_BITS)]
        min_ranks = self._shifted_ranks[positions[0]].copy()
        for start in range(0, len(positions), _CHUNK_SHINGLES):
            np.minimum(
                min_ranks,
                self._shifted_ranks[positions[start : start + _CHUNK_SHINGLES]].min(
                    axis=0
                ),
                out=min_ranks,
            )
        return min_ranks
