"""Exact medians computed from value counts, to avoid loading a large group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def median_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    *agg_exprs: Column,
) -> DataFrame:
    """Return one row per group with its ``median`` and any additional ``agg_exprs``.

    ``counts`` must have one row per group and distinct value. Null values are ignored. For an
    even number of values, the median is the mean of the middle two.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_non_null = F.sum(expr(f"if({value_col} IS NULL, 0, {count_col})"))
    is_middle = f"_total BETWEEN 2 * (_so_far - {count_col}) AND 2 * _so_far"
    return (
        counts.withColumns(
            {"_so_far": n_non_null.over(window), "_total": n_non_null.over(full_window)}
        )
        .groupBy(*group_cols)
        .agg(expr(f"avg({value_col}) FILTER (WHERE {is_middle}) AS median"), *agg_exprs)
    )
