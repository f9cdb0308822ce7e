"""Remove duplicate word n-grams, using a count-min sketch as a prefilter."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vacansift.llm.support import arrays
from vacansift.llm.support.bundles import BUNDLE_BYTES, DocumentBundles, document_ids
from vacansift.llm.support.count_min import estimate_counts, read_estimates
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
from vacansift.operators.relational import with_columns

_WINDOW_DTYPE = np.dtype(
    [("digest", np.uint64, (2,)), ("doc_id", np.int64), ("start", np.uint32)]
)


def remove_repeated_windows(
    docs: DataFrame, window: int = 13, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every word covered by a `window`-word sequence that also occurs in a document with a smaller id.

    The first pass counts all windows in a count-min sketch. The second pass groups only the candidate
    duplicates, by the 128-bit digest of their words. The sketch never underestimates, so no duplicate
    is missed. Each bundle is deduplicated locally first, so even a very frequent window is shuffled
    only once per bundle.

    Adds `n_words`, `n_removed`, `removed_spans` (zero-based, end-exclusive word ranges) and
    `kept_text` (the remaining words, joined by single spaces). Words are split on ASCII whitespace and
    compared without normalization. Null or blank text has no words and yields ''. Duplicates within a
    document, or between rows with the same id, are kept. Null ids sort last.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    aliased = AliasedFrame(docs)
    bundles = DocumentBundles(aliased.frame, bundle_bytes)
    estimates = estimate_counts(bundles, partial(_hash_windows, window))
    candidates = bundles.follow_up(
        estimates, partial(_emit_candidate_windows, window, bundles.post)
    )
    duplicates = bundles.post.answer(
        candidates, _WINDOW_DTYPE, DUPLICATE_DTYPE, _find_duplicate_windows
    )
    annotation_schema = (
        f"n_words bigint, removed_spans {arrays.SPANS_TYPE}, kept_text binary"
    )
    deduplicated = bundles.annotate(
        duplicates, partial(_remove_duplicate_spans, window), annotation_schema
    )
    annotated = with_columns(
        deduplicated,
        n_removed=arrays.total_span_length("removed_spans"),
        kept_text="string(kept_text)",
    )
    return aliased.restore(
        annotated, "n_words", "n_removed", "removed_spans", "kept_text"
    )


def _hash_windows(window: int, docs: pa.Table) -> np.ndarray:
    words = arrays.split_words(docs["text"])
    return arrays.ngram_hashes(words.hashes, window)[
        arrays.window_starts(words.offsets, window)[0]
    ]


def _emit_candidate_windows(
    window: int, post: RecordShuffle, bundle: int, docs: pa.Table, estimates: pa.Table
) -> pa.Table:
    words = arrays.split_words(docs["text"])
    starts, doc_indices = arrays.window_starts(words.offsets, window)
    hashes = arrays.ngram_hashes(words.hashes, window)[starts]
    is_candidate = read_estimates(hashes, estimates, post.count) > 1

    windows = np.empty(is_candidate.sum(), _WINDOW_DTYPE)
    windows["start"], windows["doc_id"] = (
        starts[is_candidate],
        document_ids(docs)[doc_indices[is_candidate]],
    )
    windows["digest"][:, 0] = hashes[is_candidate]
    windows["digest"][:, 1] = arrays.ngram_hashes(words.second_hashes, window)[
        starts[is_candidate]
    ]

    local_duplicates, first_indices = deduplicate_within_bundle(
        factorize_rows(windows["digest"]), windows, 1
    )
    requests = post.ask(
        bundle,
        windows.take(first_indices),
        hash_partition_ids(windows["digest"][first_indices, 0], post.count),
    )
    return pa.concat_tables([requests, pack_local_records(bundle, local_duplicates)])


def _find_duplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_duplicate = occurs_in_earlier_doc(
        factorize_rows(windows["digest"]), windows["doc_id"]
    )
    return make_duplicate_records(windows["start"][is_duplicate], 1), is_duplicate


def _remove_duplicate_spans(window: int, docs: pa.Table, replies: pa.Table) -> pa.Table:
    words = arrays.split_words(docs["text"])
    spans, keep_mask = find_covered_spans(
        read_replies(replies, DUPLICATE_DTYPE), window, words.offsets
    )
    kept_words = pa.LargeListArray.from_arrays(
        arrays.filter_offsets(words.offsets, keep_mask), words.tokens.filter(keep_mask)
    )
    kept_text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )
    return pa.table(
        {
            "n_words": np.diff(words.offsets),
            "removed_spans": spans,
            "kept_text": kept_text,
        }
    )
