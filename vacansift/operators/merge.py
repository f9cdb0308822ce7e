"""Last-writer-wins merging of postings by link.

An update is a posting with a `seq`, which orders it among all updates of its link. A partial update
also has `field_seq`: for each optional field, the `seq` that set it, or null if it is unset. A
null `field_seq` means that `seq` set every field. Because each row stores its own ordering,
merging is associative, commutative and idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vacansift.functions.syntax import changed_fields, struct_of
from vacansift.operators.relational import aggregate
from vacansift.schemas import OPTIONAL_FIELDS, VALUE_FIELDS

# Delivery types, from lowest to highest precedence when capture times tie, mapped to
# the columns that order the records of each type.
DELIVERIES = {
    "stored": ("doc_id", "0"),
    "items": ("item_id", "0"),
    "cards": ("page_id", "card_pos"),
    "pages": ("page_id", "card_pos"),
}

SEQ_TYPE = "struct<captured_at: timestamp, delivery: int, id: bigint, position: int>"
FIELD_SEQ_TYPE = (
    f"struct<{', '.join(f'{name}: {SEQ_TYPE}' for name in OPTIONAL_FIELDS)}>"
)
UPDATE_COLUMNS = ("job_link", *VALUE_FIELDS, "captured_at", "seq", "field_seq")


def seq_expr(delivery: str) -> str:
    """Build the `seq` expression for records of the given delivery type."""
    record_id, position = DELIVERIES[delivery]
    precedence = list(DELIVERIES).index(delivery)
    return f"struct(captured_at, {precedence} AS delivery, {record_id} AS id, {position} AS position)"


def to_full_updates(
    postings: DataFrame, delivery: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert postings to updates that set every field, including nulls, followed by the `keep` columns."""
    return postings.selectExpr(
        "job_link",
        *VALUE_FIELDS,
        "captured_at",
        f"{seq_expr(delivery)} AS seq",
        f"CAST(NULL AS {FIELD_SEQ_TYPE}) AS field_seq",
        *(f"`{name}`" for name in keep),
    )


def unmanaged_columns(postings: DataFrame) -> list[str]:
    """Return the columns that no update sets, such as notes written by other applications."""
    return [name for name in postings.columns if name not in UPDATE_COLUMNS]


def combine_updates(updates: DataFrame, tiebreak: str = "0") -> DataFrame:
    """Combine each link's updates into one that is equivalent to applying them all in order.

    Among updates with the same `seq`, the greatest `tiebreak` wins. Unmanaged columns are preserved.
    """
    required = [name for name in VALUE_FIELDS if name not in OPTIONAL_FIELDS] + [
        "captured_at",
        "seq",
    ]
    latest_aggs = {"_latest": f"max_by({struct_of(required)}, struct(seq, {tiebreak}))"}
    for name in OPTIONAL_FIELDS:
        effective_seq = f"IF(field_seq IS NULL, seq, field_seq.{name})"
        latest_aggs[f"_{name}"] = (
            f"max(struct({effective_seq} AS seq, {tiebreak}, {name} AS value))"
        )
    unmanaged_aggs = {
        name: f"max_by(`{name}`, IF(`{name}` IS NULL, NULL, {tiebreak}))"
        for name in unmanaged_columns(updates)
    }

    is_full_update = " AND ".join(
        f"_{name}.seq <=> _latest.seq" for name in OPTIONAL_FIELDS
    )
    column_exprs = {
        "job_link": "job_link",
        **{name: f"_latest.{name}" for name in required},
        **{name: f"_{name}.value" for name in OPTIONAL_FIELDS},
        "field_seq": f"IF({is_full_update}, NULL, {struct_of(f'_{name}.seq AS {name}' for name in OPTIONAL_FIELDS)})",
    }
    return aggregate(updates, ["job_link"], **latest_aggs, **unmanaged_aggs).selectExpr(
        *(f"{column_exprs[name]} AS {name}" for name in UPDATE_COLUMNS),
        *(f"`{name}`" for name in unmanaged_aggs),
    )


def merge_by_key(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert full updates into a target, both with one row per link, and record each link's `action`.

    The action is 'inserted', 'changed', 'refreshed' (the update was applied but changed no field),
    'outdated' (it was stale) or 'untouched'. The target's unmanaged columns are preserved, and no rows are deleted.
    """
    updatable = UPDATE_COLUMNS[1:]
    unmanaged = [f"`{name}`" for name in unmanaged_columns(target)]
    existing = target.selectExpr(
        "job_link", f"{struct_of(updatable)} AS _old", *unmanaged
    )
    incoming = updates.selectExpr("job_link", f"{struct_of(updatable)} AS _new")
    action = f"""CASE
        WHEN _new IS NULL THEN 'untouched'
        WHEN _old IS NULL THEN 'inserted'
        WHEN _new.seq < _old.seq THEN 'outdated'
        WHEN {changed_fields("_old", "_new", VALUE_FIELDS)} IS NULL THEN 'refreshed'
        ELSE 'changed' END"""
    latest = "IF(_new IS NULL OR _new.seq < _old.seq, _old, _new)"
    return (
        existing.join(incoming, "job_link", "full_outer")
        .selectExpr(
            "job_link", f"{latest} AS _winner", *unmanaged, f"{action} AS action"
        )
        .selectExpr("job_link", "_winner.*", *unmanaged, "action")
    )
