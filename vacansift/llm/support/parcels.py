"""Pack many small records into a few rows to reduce Spark's shuffle overhead.

Duplicate detection needs a record for nearly every word. As individual rows, these records would be
several times the size of the corpus. Instead, each sender packs them into one compressed *block* row per
hash partition. Spark groups the blocks by partition, and replies return to the senders the same way.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacansift.llm.support.arrays import run_start_mask

SHUFFLE_BLOCK_SCHEMA = "address bigint, kind tinyint, records int, payload binary"

# Block kinds: routed to a relay, routed directly to the receiver, or local (addressed to its own sender).
_RELAYED, _DIRECT, _NOTE = range(3)
_MAX_DIRECT_PARTITIONS = 8192


def hash_partition_ids(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each 64-bit hash to one of `num_partitions` equal-width ranges, using its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_partitions)) >> np.uint64(32)


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles structured NumPy records between `count` senders and `count` hash partitions.

    With very many partitions, each block would hold a single record. The shuffle then runs in two stages: each
    group of `district` senders writes to one relay per group of partitions, which repacks the records by partition.
    """

    count: int
    district: int

    @classmethod
    def among(cls, num_senders: int) -> Self:
        """Create a shuffle for `num_senders` senders, using relays if needed to keep blocks large."""
        return cls(
            num_senders,
            1 if num_senders <= _MAX_DIRECT_PARTITIONS else isqrt(num_senders),
        )

    def ask(
        self, sender: int, records: np.ndarray, partition_ids: np.ndarray
    ) -> pa.Table:
        """Pack the records into `SHUFFLE_BLOCK_SCHEMA` rows that route each record to its partition."""
        routed = _add_routing_fields(records, sender, partition_ids)
        if self.district == 1:
            return _serialize_blocks(routed, routed["receiver"], _DIRECT)
        relay_ids = (routed["receiver"] // self.district).astype(
            np.int64
        ) * self.count + sender // self.district
        return _serialize_blocks(routed, relay_ids, _RELAYED)

    def answer(
        self,
        blocks: DataFrame,
        request_dtype: np.dtype,
        reply_dtype: np.dtype,
        handler: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | slice]],
    ) -> DataFrame:
        """Apply `handler` to each partition's requests, and set each reply's `address` to the requesting sender.

        `handler` returns the replies and the request index of each reply. Local blocks pass through unchanged.
        """

        def process_partition(key, incoming):
            requests = _deserialize_blocks(
                _filter_by_kind(incoming, _DIRECT), request_dtype
            )
            replies, request_indices = handler(requests)
            outgoing = self.ask(
                key[0].as_py(), replies, requests["sender"][request_indices]
            )
            return pa.concat_tables(
                [outgoing, _filter_by_kind(incoming, _NOTE).cast(outgoing.schema)]
            )

        return self._relay(
            self._relay(blocks, request_dtype)
            .groupBy("address")
            .applyInArrow(process_partition, SHUFFLE_BLOCK_SCHEMA),
            reply_dtype,
        )

    def _relay(self, blocks: DataFrame, dtype: np.dtype) -> DataFrame:
        def repack_blocks(incoming):
            routed = _deserialize_blocks(_filter_by_kind(incoming, _RELAYED), dtype)
            outgoing = _serialize_blocks(routed, routed["receiver"], _DIRECT)
            return pa.concat_tables(
                [outgoing, _filter_by_kind(incoming, _NOTE).cast(outgoing.schema)]
            )

        return (
            blocks
            if self.district == 1
            else blocks.groupBy("address").applyInArrow(
                repack_blocks, SHUFFLE_BLOCK_SCHEMA
            )
        )


def pack_local_records(sender: int, records: np.ndarray) -> pa.Table:
    """Pack records into a local block, which is returned to the sender along with its replies."""
    routed = _add_routing_fields(records, sender, sender)
    return _serialize_blocks(routed, routed["receiver"], _NOTE)


def read_replies(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize reply blocks into records, ordered by source partition and then by write order."""
    routed = _deserialize_blocks(blocks, dtype)
    return routed.take(np.argsort(routed["sender"], kind="stable"))


def _filter_by_kind(blocks: pa.Table, kind: int) -> pa.Table:
    return blocks.filter(blocks["kind"].to_numpy() == kind)


def _routed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([*dtype.descr, ("sender", np.uint32), ("receiver", np.uint32)])


def _add_routing_fields(
    records: np.ndarray, sender: int, receivers: np.ndarray | int
) -> np.ndarray:
    routed = np.empty(len(records), _routed_dtype(records.dtype))
    routed[list(records.dtype.names)], routed["sender"], routed["receiver"] = (
        records,
        sender,
        receivers,
    )
    return routed


def _serialize_blocks(routed: np.ndarray, addresses: np.ndarray, kind: int) -> pa.Table:
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    bounds = np.append(np.flatnonzero(run_start_mask(addresses[order])), len(order))
    block_fields = (
        _field_byte_views(routed.take(order[start:stop]))
        for start, stop in pairwise(bounds)
    )
    payloads = [
        pa.compress(b"".join(map(np.ndarray.tobytes, fields)), "zstd", asbytes=True)
        for fields in block_fields
    ]
    columns = {
        "address": addresses[order[bounds[:-1]]].astype(np.int64),
        "kind": np.full(len(payloads), kind, np.int8),
        "records": np.diff(bounds).astype(np.int32),
        "payload": pa.array(payloads, pa.binary()),
    }
    return pa.table(columns)


def _deserialize_blocks(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    bounds = np.cumulative_sum(blocks["records"].to_numpy(), include_initial=True)
    routed = np.empty(bounds[-1], _routed_dtype(dtype))
    for payload, (start, stop) in zip(blocks["payload"], pairwise(bounds), strict=True):
        data = np.frombuffer(
            pa.decompress(payload.as_buffer(), routed[start:stop].nbytes, "zstd"),
            np.uint8,
        )
        for field in _field_byte_views(routed[start:stop]):
            field[...], data = (
                data[: field.size].reshape(field.shape),
                data[field.size :],
            )
    return routed


def _field_byte_views(records: np.ndarray) -> list[np.ndarray]:
    """Return a byte view of each field. For better compression, numbers are split into byte planes and text stays in order."""
    matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    fields = [
        (dtype, matrix[:, offset : offset + dtype.itemsize])
        for dtype, offset in records.dtype.fields.values()
    ]
    return [field if dtype.shape else field.T for dtype, field in fields]
