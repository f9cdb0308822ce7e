"""A distributed count-min sketch over the whole corpus (Cormode and Muthukrishnan, 2005).

To distinguish one occurrence from two, the sketch needs more cells than the corpus has items, so it
is too large for one machine. Its columns are partitioned by hash range. Each bundle builds a local
sketch, which is sparse and is therefore shuffled as a list of its non-zero addresses. Each partition
sums the counts it receives and replies to every bundle with the estimates for that bundle's addresses.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacansift.llm.support.bundles import DocumentBundles
from vacansift.llm.support.parcels import hash_partition_ids, read_replies

MAX_COUNT_ESTIMATE = np.iinfo(np.uint16).max

# With these settings, about 1 in 400 unique items is falsely reported as a duplicate.
_SKETCH_DEPTH = 4
_CELLS_PER_ADDRESS = 4

# An address maps to one cell in each row of its sketch partition.
_COUNT_DTYPE = np.dtype([("address", np.uint32), ("count", np.uint16)])
_ESTIMATE_DTYPE = np.dtype([("count", np.uint16)])


def estimate_counts(
    bundles: DocumentBundles, hash_items: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Sketch the 64-bit hashes from `hash_items` across all bundles. Decode the replies with `read_estimates`."""
    shuffle = bundles.post

    def sketch_bundle(bundle_id: int, docs: pa.Table) -> pa.Table:
        addresses, counts = np.unique(
            _sketch_addresses(hash_items(docs), shuffle.count), return_counts=True
        )
        records = np.empty(len(addresses), _COUNT_DTYPE)
        records["address"], records["count"] = addresses, np.minimum(
            counts, MAX_COUNT_ESTIMATE
        )
        return shuffle.ask(bundle_id, records, addresses >> np.uint64(32))

    return shuffle.answer(
        bundles.send(sketch_bundle), _COUNT_DTYPE, _ESTIMATE_DTYPE, _merge_slice
    )


def read_estimates(
    hashes: np.ndarray, replies: pa.Table, num_partitions: int
) -> np.ndarray:
    """Return each bundle item's estimated corpus count. Never underestimates, apart from the `MAX_COUNT_ESTIMATE` cap."""
    return read_replies(replies, _ESTIMATE_DTYPE)["count"][
        np.unique(_sketch_addresses(hashes, num_partitions), return_inverse=True)[1]
    ]


def _sketch_addresses(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    return (
        hash_partition_ids(hashes, num_partitions) << np.uint64(32)
    ) | hashes.astype(np.uint32)


def _merge_slice(records: np.ndarray) -> tuple[np.ndarray, slice]:
    addresses = records["address"].astype(np.uint64)
    counts = records["count"].astype(np.float32)
    # Float counters saturate, whereas narrow integers would overflow and wrap around to a low count.
    counters = np.empty(_CELLS_PER_ADDRESS * len(records), np.float32)
    estimates = np.full(len(records), MAX_COUNT_ESTIMATE, np.float32)
    for multiplier in np.random.PCG64(0).random_raw(_SKETCH_DEPTH) | np.uint64(1):
        cells = hash_partition_ids(addresses * multiplier, len(counters)).view(np.int64)
        counters.fill(0)
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates.astype(np.uint16).view(_ESTIMATE_DTYPE), slice(None)
