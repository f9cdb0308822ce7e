"""Storage for the latest valid version of each posting, keyed by link. Postings are never deleted."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vacansift.functions.syntax import struct_of
from vacansift.operators.merge import (
    FIELD_SEQ_TYPE,
    SEQ_TYPE,
    combine_updates,
    unmanaged_columns,
    merge_by_key,
    to_full_updates,
)
from vacansift.operators.relational import with_columns, empty_frame, latest_by_key
from vacansift.schemas import DOCUMENT_ORDER, POSTING_SCHEMA, VALUE_FIELDS
from vacansift.sources.scratch import materialize
from vacansift.sources.versioned import Table


class PostingStore:
    """The posting store at `path`. Reading a store that does not exist yet returns no rows."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{POSTING_SCHEMA}, seq {SEQ_TYPE}, field_seq {FIELD_SEQ_TYPE}"
        self.table = Table(
            spark,
            path,
            schema,
            fold=partial(combine_updates, tiebreak="commit_no"),
            keys=["job_link"],
        )

    def read(self) -> DataFrame:
        """Return one row per link with the nine posting fields, `captured_at` and any imported columns."""
        return self.table.read().drop("seq", "field_seq")

    def changes_since(self, label: str) -> DataFrame:
        """Return the nine fields of each posting inserted or changed since the commit with this label.

        `action` is 'inserted' or 'changed'. Postings with no net change (seen again or reverted) are excluded.
        """
        previous_df, current_df = self.table.then_and_now(label)
        old_df = previous_df.selectExpr(
            "job_link", f"{struct_of(VALUE_FIELDS)} AS _old"
        )
        changes_df = current_df.join(old_df, "job_link", "left").filter(
            f"_old IS DISTINCT FROM {struct_of(VALUE_FIELDS)}"
        )
        return changes_df.selectExpr(
            "job_link",
            *VALUE_FIELDS,
            "IF(_old IS NULL, 'inserted', 'changed') AS action",
        )

    def import_documents(self, documents_df: DataFrame) -> None:
        """Upsert a document database dump, keeping all columns of the latest document for each link."""
        latest_df = latest_by_key(documents_df, ["job_link"], DOCUMENT_ORDER)
        self.upsert_combined(
            to_full_updates(latest_df, "stored", keep=unmanaged_columns(latest_df))
        )

    def dump_documents(self) -> DataFrame:
        """Assign and persist any missing `doc_id` values, then return the store with the `stored_postings` columns."""
        extra_columns_df = empty_frame(
            self.table.spark, "doc_id bigint, review_note string"
        )
        postings_df = self.table.read().unionByName(
            extra_columns_df, allowMissingColumns=True
        )
        (max_id,) = postings_df.selectExpr("coalesce(max(doc_id), 0)").first()
        with_ids_df = with_columns(
            postings_df,
            doc_id=f"coalesce(doc_id, {max_id + 1} + monotonically_increasing_id())",
        )
        self.table.replace(with_ids_df)
        return self.read()

    def upsert(
        self,
        postings_df: DataFrame,
        delivery: str,
        label: str | None = None,
        metadata: Mapping | None = None,
    ) -> None:
        """Upsert all fields of the latest posting for each link, unless the stored version is newer."""
        updates_df = to_full_updates(postings_df, delivery)
        self.upsert_combined(
            latest_by_key(updates_df, ["job_link"], ["seq"]), label, metadata
        )

    def upsert_partial(
        self,
        updates_df: DataFrame,
        label: str | None = None,
        metadata: Mapping | None = None,
    ) -> None:
        """Apply partial updates, which may leave optional fields unchanged."""
        self.upsert_combined(combine_updates(updates_df), label, metadata)

    def upsert_combined(
        self,
        updates_df: DataFrame,
        label: str | None = None,
        metadata: Mapping | None = None,
    ) -> None:
        """Apply updates that have already been reduced to one row per link."""
        self.table.append(updates_df, label, metadata)

    def merge(self, postings_df: DataFrame, delivery: str) -> DataFrame:
        """Upsert a large batch by rewriting the store, and return the result with each link's `action`."""
        updates_df = latest_by_key(
            to_full_updates(postings_df, delivery), ["job_link"], ["seq"]
        )
        merged_df = materialize(merge_by_key(self.table.read(), updates_df))
        self.table.replace(merged_df.drop("action"))
        return merged_df.drop("seq", "field_seq")
