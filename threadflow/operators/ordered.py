"""Running aggregates and lag/lead values within groups of any size.

A standard window sends a whole group to one task. These operators range-partition the rows and
apply the window within each partition. Other partitions only depend on a partition's first and
last rows, so a boundary table with two rows per partition is enough to complete the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from threadflow.workspace import materialize


def scan_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column | str] | None = None,
    peaks: Mapping[str, Column | str] | None = None,
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute window columns for each group in ascending ``order``, which must not have ties.

    ``totals`` and ``peaks`` define running sums and maxima, including the current row. If
    ``neighbours`` is given, the structs ``previous`` and ``following`` hold the lag and lead of
    those columns, and are null at group boundaries. Empty ``group_cols`` scans the whole table.
    """
    totals, peaks = totals or {}, peaks or {}
    local_window = Window.partitionBy("_range", *group_cols).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_exprs = {
        name: F.sum(value).over(running_window) for name, value in totals.items()
    }
    local_exprs |= {
        name: F.max(value).over(running_window) for name, value in peaks.items()
    }
    if neighbours:
        local_exprs["previous"] = lag(struct(*neighbours)).over(local_window)
        local_exprs["following"] = lead(struct(*neighbours)).over(local_window)

    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order)
        .withColumn("_range", spark_partition_id())
        .withColumns(local_exprs)
    ).withColumn("_group", struct(isnull("_range").alias("_any"), *group_cols))

    boundary_state = _compute_boundary_state(
        partitioned_df, [*group_cols, *order], list(totals), list(peaks), neighbours
    )
    global_exprs = {
        name: expr(f"coalesce({name} + _{name}, {name}, _{name})") for name in totals
    }
    global_exprs |= {name: greatest(name, f"_{name}") for name in peaks}
    global_exprs |= {
        name: coalesce(name, f"_{name}")
        for name in local_exprs
        if name not in global_exprs
    }
    return (
        partitioned_df.join(broadcast(boundary_state), ["_range", "_group"], "left")
        .withColumns(global_exprs)
        .select(*df.columns, *local_exprs)
    )


def _compute_boundary_state(
    partitioned_df: DataFrame,
    sort_key: Sequence[str],
    totals: Sequence[str],
    peaks: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    """Compute group state carried across partition boundaries, at most two rows per partition."""

    def get_boundary_row(agg_func, is_last: bool) -> Column:
        row = struct(
            lit(is_last).alias("_is_last"), "_group", *totals, *peaks, *neighbours
        )
        return agg_func(row, struct(*sort_key))

    boundary_rows = (
        partitioned_df.groupBy("_range")
        .agg(
            array(
                get_boundary_row(min_by, False), get_boundary_row(max_by, True)
            ).alias("ends")
        )
        .select("_range", inline("ends"))
    )
    boundary_window = "PARTITION BY _group ORDER BY _range, _is_last"
    prior_window = "PARTITION BY _group ORDER BY _range RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    state_exprs = {
        f"_{name}": f"sum(if(_is_last, {name}, NULL)) OVER ({prior_window})"
        for name in totals
    }
    state_exprs |= {f"_{name}": f"max({name}) OVER ({prior_window})" for name in peaks}
    if neighbours:
        struct_sql = f"struct({', '.join(neighbours)})"
        state_exprs["_previous"] = (
            f"if(_is_last, NULL, lag({struct_sql}) OVER ({boundary_window}))"
        )
        state_exprs["_following"] = (
            f"if(_is_last, lead({struct_sql}) OVER ({boundary_window}), NULL)"
        )
    return (
        boundary_rows.selectExpr(
            "_range",
            "_group",
            *(f"{sql} AS {name}" for name, sql in state_exprs.items()),
        )
        .groupBy("_range", "_group")
        .agg(*(expr(f"first({name}) IGNORE NULLS AS {name}") for name in state_exprs))
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, in ascending ``order``."""
    return scan_in_order(df, group_cols, order, totals={output_col: lit(1)})
