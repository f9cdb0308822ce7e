"""Row indices and running totals within groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import aggregate, with_columns
from vacansift.session import rows_per_task
from vacansift.sources.scratch import materialize_as_parquet

_MIN_SLICE_BITS = 8


def add_running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    max_group_rows: int,
    /,
    **exprs: str,
) -> DataFrame:
    """Add a column for each SQL expression in `exprs`, holding its sum over the preceding rows in the group.

    `group_col` must be non-null, and the first `order_by` column must be a 64-bit hash. Its leading bits
    split a group of up to `max_group_rows` rows into task-sized slices. Slices skewed by a single hash are
    split further into parts, with those rows in arbitrary order. Only the per-part totals go to a single task.
    """
    task_rows = rows_per_task(df.sparkSession)
    slice_bits = max((max_group_rows // task_rows).bit_length(), _MIN_SLICE_BITS)
    sliced = with_columns(
        df, _slice=f"{order_by[0]} & shiftleft(-1L, {64 - slice_bits})", _part="0L"
    )
    offsets = _compute_slice_offsets(sliced, group_col, exprs)
    if not (skewed := offsets.filter(f"_members > {2 * task_rows}")).isEmpty():
        sliced = _split_skewed_slices(
            sliced, skewed.select(group_col, "_slice"), order_by[0], task_rows
        )
        offsets = _compute_slice_offsets(sliced, group_col, exprs)

    partition_by = [group_col, "_slice", "_part"]
    local_sums = {
        f"_local_{name}": _preceding_sum(expr, partition_by, order_by)
        for name, expr in exprs.items()
    }
    # The window already partitions the rows by the join keys, so the join does not shuffle them again.
    joined = with_columns(sliced, **local_sums).join(offsets, partition_by)
    return with_columns(
        joined, **{name: f"{name} + _local_{name}" for name in exprs}
    ).select(*df.columns, *exprs)


def add_group_row_index(
    df: DataFrame, group_col: str, order_by: Sequence[str], max_group_rows: int
) -> DataFrame:
    """Add `_turn`, the zero-based row index within each group. Uses `add_running_totals` unless groups fit in one task."""
    if max_group_rows <= rows_per_task(df.sparkSession):
        return with_columns(df, _turn=_preceding_sum("1", [group_col], order_by))
    return add_running_totals(df, group_col, order_by, max_group_rows, _turn="1")


def _preceding_sum(
    expr: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> str:
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    return f"coalesce(sum({expr}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"


def _compute_slice_offsets(
    sliced: DataFrame, group_col: str, exprs: Mapping[str, str]
) -> DataFrame:
    """Compute each slice part's row count (`_members`) and the sums of `exprs` over the preceding parts in its group."""
    sums = {name: f"sum({expr})" for name, expr in exprs.items()}
    totals = aggregate(
        sliced, [group_col, "_slice", "_part"], _members="count(*)", **sums
    )
    preceding_sums = {
        name: _preceding_sum(name, [group_col], ["_slice", "_part"]) for name in exprs
    }
    return materialize_as_parquet(with_columns(totals, **preceding_sums))


def _split_skewed_slices(
    sliced: DataFrame, skewed: DataFrame, hash_col: str, max_rows: int
) -> DataFrame:
    """Give each hash in the `skewed` slices its own slice, split into parts of at most `max_rows` rows."""
    flagged = lookup_join(
        sliced,
        materialize_as_parquet(with_columns(skewed, _flooded="true")),
        skewed.columns,
        "left",
    )
    # Identical rows differ only by their position in a task. Materialize it so that a task retry cannot change it.
    salted = with_columns(
        flagged.filter("_flooded"),
        _slice=hash_col,
        _part=f"monotonically_increasing_id() DIV {max_rows:d}",
    )
    return (
        flagged.filter("_flooded IS NULL")
        .unionByName(materialize_as_parquet(salted))
        .drop("_flooded")
    )
