"""NumPy helpers for batches of text: byte buffers, tokenization and n-gram hashing.

All texts in a batch are concatenated into one array, where text `i` spans `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
# The odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES = 1 << 20
# By default, Spark sends a Python worker 64 MB of text per batch and buffers the same amount in the JVM.
SMALL_ARROW_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * _BATCH_BYTES)
}


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, with two independent hashes per token."""

    tokens: pa.Array
    hashes: np.ndarray
    second_hashes: np.ndarray
    offsets: np.ndarray


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most one megabyte of `text`, excluding its last row."""
    for batch in batches:
        starts = texts_to_bytes(batch["text"])[1][:-1]
        split_points = np.flatnonzero(run_start_mask(starts // _BATCH_BYTES))
        yield from (
            batch[start:stop] for start, stop in pairwise([*split_points, len(batch)])
        )


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    combined = (
        pa.chunked_array(texts.cast(pa.large_binary())).fill_null(b"").combine_chunks()
    )
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode the texts. Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary())
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `texts_to_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation: bytes | None = None
) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, after applying the optional byte `translation` table."""
    data, offsets = texts_to_bytes(texts)
    if translation:
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    token_lists = pc.ascii_split_whitespace(
        bytes_to_texts(data, offsets).view(pa.large_string())
    )
    non_empty = pc.binary_length(token_lists.values).to_numpy() > 0
    tokens = token_lists.values.filter(non_empty).view(pa.large_binary())
    encoded = tokens.dictionary_encode()
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False))),
        np.uint64,
    )
    hashes, second_hashes = digests.reshape(-1, 2).T.take(
        encoded.indices.to_numpy(), axis=1
    )
    return TokenizedTexts(
        tokens,
        hashes,
        second_hashes,
        filter_offsets(token_lists.offsets.to_numpy(), non_empty),
    )


def filter_offsets(offsets: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Recompute the text offsets after filtering the elements by `mask`."""
    counts = [np.count_nonzero(mask[start:stop]) for start, stop in pairwise(offsets)]
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every word n-gram, including those that cross text boundaries."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for shift in range(ngram_size):
        ngrams += hashes[shift : shift + num_ngrams]
        ngrams *= HASH_MULTIPLIER
    return ngrams


def window_starts(
    offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every sliding window that fits within a single text."""
    text_indices, positions = enumerate_runs(
        np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    return offsets[text_indices] + positions, text_indices


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_ids,
        np.arange(len(run_ids))
        - np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)[run_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def total_span_length(spans_expr: str) -> str:
    """Return a SQL expression for the total length of the spans in a `SPANS_TYPE` array."""
    return (
        f"aggregate({spans_expr}, 0L, (total, span) -> total + span.stop - span.start)"
    )
