"""Skew-resistant window operations over ordered groups.

A plain window sends each group to one task, which stalls when one link or title accounts for a large
share of the table. Here the rows are first range-partitioned by (keys, order) into balanced slices, and
windows run within each slice. Only a group's boundary rows (its first and last row in each slice) go to
one task, where the partial results are merged. All rows are shuffled twice; later shuffles move only a few.
The number of slices, and of tasks in every stage, scales with the row count.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacansift.functions.syntax import struct_of
from vacansift.operators.relational import aggregate, with_columns
from vacansift.session import num_partitions_for
from vacansift.sources.scratch import materialize_as_parquet

_EMPTY_MAPPING: Mapping[str, str] = MappingProxyType({})
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int, str, str]:
    """Return the deduplicated rows with their `_slice`, the slice count, and the `_slice` and `_lane` window specs.

    Duplicate rows land in the same slice, so deduplication needs no extra shuffle.
    Callers set `_lane` to -1 for boundary rows and to the slice ID for all other rows.
    """
    # Materialize the input so that the count and the range sampling do not recompute it.
    materialized = materialize_as_parquet(df)
    num_slices = num_partitions_for(materialized.sparkSession, materialized.count())
    sliced = with_columns(
        materialized.repartitionByRange(num_slices, *keys, *order_by).distinct(),
        _slice="spark_partition_id()",
    )
    window = f"{', '.join(keys)} ORDER BY {', '.join(order_by)}"
    slice_window = f"PARTITION BY _slice, {window}"
    lane_window = f"PARTITION BY _lane, {window}"
    return (
        sliced.repartitionById(num_slices, "_slice"),
        num_slices,
        slice_window,
        lane_window,
    )


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Mapping[str, str] = _EMPTY_MAPPING,
    first: Mapping[str, str] = _EMPTY_MAPPING,
    running: Mapping[str, str] = _EMPTY_MAPPING,
    total: Mapping[str, str] = _EMPTY_MAPPING,
) -> DataFrame:
    """Add window columns computed over each group. `order_by` must be unique within a group.

    Each mapping goes from an output column name to a SQL expression. The column holds the expression's
    value on the `previous` row or the group's `first` row, its `running` sum, or its group `total`.
    """
    sliced, _, slice_window, _ = _slice(df, keys, order_by)
    sums = {**running, **total}

    # Compute partial results per slice. A group's last row in a slice holds its subtotals.
    partials = with_columns(
        sliced,
        _closes=f"lead(true) OVER ({slice_window}) IS NULL",
        _opens=f"lag(true) OVER ({slice_window}) IS NULL",
        **{
            name: f"lag({expr}) OVER ({slice_window})"
            for name, expr in previous.items()
        },
        **{
            name: f"first({expr}) OVER ({slice_window} {_RUNNING_FRAME})"
            for name, expr in first.items()
        },
        **{
            name: f"sum({expr}) OVER ({slice_window} {_RUNNING_FRAME})"
            for name, expr in running.items()
        },
        **{
            name: f"sum({expr}) OVER ({slice_window} {_UNBOUNDED_FRAME})"
            for name, expr in total.items()
        },
    )
    partials = with_columns(materialize_as_parquet(partials), _group=struct_of(keys))

    # Only a slice's first and last group can span other slices, so each slice yields at most two boundary rows.
    summary = struct_of(
        [
            "_group",
            *(f"{expr} AS {name}" for name, expr in previous.items()),
            *first,
            *sums,
        ]
    )
    boundary_expr = (
        f"array_distinct(array(min_by({summary}, _group), max_by({summary}, _group)))"
    )
    boundaries = aggregate(
        partials.filter("_closes"), ["_slice"], _outer=boundary_expr
    ).selectExpr("_slice", "inline(_outer)")
    group_window = "PARTITION BY _group ORDER BY _slice"
    cross_slice_values = boundaries.selectExpr(
        "_slice",
        "_group",
        *(f"lag({name}) OVER ({group_window}) AS _beyond_{name}" for name in previous),
        *(
            f"first({name}) OVER ({group_window} {_RUNNING_FRAME}) AS _beyond_{name}"
            for name in first
        ),
        *(
            f"sum({name}) OVER ({group_window} {_PRECEDING_FRAME}) AS _beyond_{name}"
            for name in running
        ),
        *(
            f"sum({name}) OVER ({group_window} {_UNBOUNDED_FRAME}) AS _beyond_{name}"
            for name in total
        ),
        "true AS _is_edge",
    )
    merged = with_columns(
        partials.join(F.broadcast(cross_slice_values), ["_slice", "_group"], "left"),
        **{name: f"IF(_opens, _beyond_{name}, {name})" for name in previous},
        **{name: f"IF(_is_edge, _beyond_{name}, {name})" for name in (*first, *total)},
        **{name: f"{name} + coalesce(_beyond_{name}, 0)" for name in running},
    )
    return merged.selectExpr(*df.columns, *previous, *first, *sums)


def find_value_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return rows whose `value_cols` differ from the group's previous row, with the old values in the `before` struct."""
    sliced, num_slices, slice_window, lane_window = _slice(df, keys, order_by)
    value = struct_of(value_cols)
    run_starts = with_columns(
        sliced, before=f"lag({value}) OVER ({slice_window})"
    ).filter(f"before IS DISTINCT FROM {value}")
    with_lane = with_columns(
        run_starts,
        _lane=f"IF(before IS NULL OR lead(true) OVER ({slice_window}) IS NULL, -1, _slice)",
    )
    by_lane = with_lane.repartition(num_slices, "_lane", *keys)
    merged = with_columns(
        by_lane, before=f"coalesce(before, lag({value}) OVER ({lane_window}))"
    )
    return merged.filter(f"before != {value}").select(*df.columns, "before")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse each group's consecutive rows with equal `value_cols` into one row per run (gaps and islands).

    The result has the keys, the values, `run_no` (1-based), `run_rows`, `run_start` and `run_end`. `run_start` is
    the first `order_by` column of the run's first row. `run_end` is the next run's start, or null for the last run.
    """
    sliced, num_slices, slice_window, lane_window = _slice(df, keys, order_by)
    value = struct_of(value_cols)
    start_col = order_by[0]

    # Collapse each slice independently into partial runs.
    numbered = with_columns(
        sliced,
        _row=f"row_number() OVER ({slice_window})",
        _rows=f"count(*) OVER ({slice_window} {_UNBOUNDED_FRAME})",
        _repeats=f"{value} <=> lag({value}) OVER ({slice_window})",
    )
    partial_runs = with_columns(
        numbered.filter("NOT _repeats"),
        _piece=f"row_number() OVER ({slice_window})",
        _closes=f"lead(true) OVER ({slice_window}) IS NULL",
        run_rows=f"coalesce(lead(_row) OVER ({slice_window}), _rows + 1) - _row",
        run_end=f"lead({start_col}) OVER ({slice_window})",
    )

    # In the boundary lane, number the runs and merge the partial runs that continue across slices. In
    # the other lanes every partial run gets a distinct number, so nothing is merged there.
    linked = with_columns(
        with_columns(
            partial_runs, _lane="IF(_piece = 1 OR _closes, -1, _slice)"
        ).repartition(num_slices, "_lane", *keys),
        _continues=f"_piece = 1 AND {value} <=> lag({value}) OVER ({lane_window})",
        run_end=f"IF(_closes, lead({start_col}) OVER ({lane_window}), run_end)",
    )
    run_increment = "IF(_piece = 1, int(NOT _continues), _piece - 1)"
    with_run_no = with_columns(
        linked, run_no=f"sum({run_increment}) OVER ({lane_window} {_RUNNING_FRAME})"
    )
    run_window = f"PARTITION BY _lane, {', '.join(keys)}, run_no ORDER BY {', '.join(order_by)} {_UNBOUNDED_FRAME}"
    merged = with_columns(
        with_run_no,
        run_rows=f"sum(run_rows) OVER ({run_window})",
        run_end=f"last(run_end) OVER ({run_window})",
    )

    # Number the interior runs relative to the first in their slice, then drop the continuation rows.
    by_slice = merged.repartitionById(num_slices, "_slice")
    runs = with_columns(
        by_slice,
        run_no=f"first(run_no) OVER ({slice_window} {_RUNNING_FRAME}) + _piece - 1",
    )
    return runs.filter("NOT _continues").selectExpr(
        *keys, "run_no", *value_cols, f"{start_col} AS run_start", "run_end", "run_rows"
    )
