"""Partition documents into bundles of a few megabytes for corpus-wide lookups of their content.

Each bundle emits requests, and Spark cogroups the replies with the requesting bundle. The documents
are shuffled only once across all passes, and a reply can reference a word by its offset in the bundle.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vacansift.llm.support.parcels import SHUFFLE_BLOCK_SCHEMA, RecordShuffle
from vacansift.llm.support.rows import MAX_DOC_ID
from vacansift.operators.relational import aggregate, with_columns
from vacansift.sources.scratch import materialize_as_parquet

BUNDLE_BYTES = 8 << 20


class DocumentBundles:
    """Documents hash-partitioned into bundles with the same row order in every pass. `post` is their `RecordShuffle`."""

    def __init__(self, docs: DataFrame, bundle_bytes: int):
        row_hash = "xxhash64(doc_id, text)"
        row_sizes = docs.selectExpr(
            f"{row_hash} AS row", "coalesce(octet_length(text), 0) + 64L AS bytes"
        )
        row_counts = aggregate(row_sizes, row_sizes.columns, copies="count(*)")
        total_bytes, max_duplicate_bytes = row_counts.selectExpr(
            "sum(bytes * copies)", "max(bytes * (copies - 1))"
        ).first()
        num_bundles = max(
            ceil((total_bytes or 0) / bundle_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        self.post = RecordShuffle.among(num_bundles)
        if (max_duplicate_bytes or 0) <= bundle_bytes:
            self._rows = with_columns(docs, _bundle=f"pmod({row_hash}, {num_bundles})")
        else:
            # A content hash cannot spread duplicate rows. Partition by position, which is only stable once materialized.
            self._rows = materialize_as_parquet(
                with_columns(
                    docs,
                    _bundle=f"pmod(xxhash64(monotonically_increasing_id()), {num_bundles})",
                )
            )

    def send(self, build_blocks: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
        """Apply `build_blocks` to each bundle's ID and documents, and return the resulting shuffle blocks."""

        def process_bundle(key, docs):
            return build_blocks(key[0].as_py(), _sort_documents(docs))

        return self._rows.groupBy("_bundle").applyInArrow(
            process_bundle, SHUFFLE_BLOCK_SCHEMA
        )

    def follow_up(
        self,
        replies: DataFrame,
        build_blocks: Callable[[int, pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Like `send`, but also pass each bundle's `replies` to `build_blocks`."""

        def process_bundle(key, docs, blocks):
            return build_blocks(key[0].as_py(), _sort_documents(docs), blocks)

        return (
            self._rows.groupBy("_bundle")
            .cogroup(replies.groupBy("address"))
            .applyInArrow(process_bundle, SHUFFLE_BLOCK_SCHEMA)
        )

    def annotate(
        self,
        replies: DataFrame,
        build_columns: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Append the columns in the DDL `schema`, computed by `build_columns` from each bundle's documents and `replies`."""

        def process_bundle(docs, blocks):
            docs = _sort_documents(docs)
            annotations = build_columns(docs, blocks)
            return pa.table(
                [*docs.columns, *annotations.columns],
                [*docs.column_names, *annotations.column_names],
            )

        output_schema = StructType([*self._rows.schema, *StructType.fromDDL(schema)])
        return (
            self._rows.groupBy("_bundle")
            .cogroup(replies.groupBy("address"))
            .applyInArrow(process_bundle, output_schema)
        )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def document_ids(docs: pa.Table) -> np.ndarray:
    """Return a bundle's document IDs, replacing nulls with `MAX_DOC_ID` so that they sort last."""
    return docs["doc_id"].cast(pa.int64()).fill_null(MAX_DOC_ID).to_numpy()
