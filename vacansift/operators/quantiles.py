"""Compute exact quantiles without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vacansift.operators.ordered import add_window_columns
from vacansift.operators.relational import aggregate


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, /, **quantiles: float
) -> DataFrame:
    """Return `row_count`, `value_count` (non-null values) and each named quantile of `value_col` per group.

    Quantile q lies at position q * (n - 1) of the n sorted values, interpolated linearly. Values are
    aggregated into a histogram first, so only distinct values are ranked.
    """
    histogram = aggregate(
        df, [*keys, value_col], _rows="count(*)", _weight=f"count({value_col})"
    )
    ranked = add_window_columns(
        histogram,
        keys,
        [value_col],
        running={"_upto": "_weight"},
        total={"_total": "_weight"},
    )

    def interpolate(quantile: float) -> str:
        position = f"({quantile}D * (_total - 1))"
        lower = f"max(IF(_upto - _weight <= floor({position}), {value_col}, NULL))"
        upper = f"max(IF(_upto - _weight <= ceil({position}), {value_col}, NULL))"
        fraction = f"max({position} - floor({position}))"
        return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    quantile_exprs = {
        name: interpolate(quantile) for name, quantile in quantiles.items()
    }
    return aggregate(
        ranked,
        keys,
        row_count="sum(_rows)",
        value_count="sum(_weight)",
        **quantile_exprs,
    )
