"""Sessionize events into activity spans separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros, when

from threadflow.functions.times import MICROS_PER_SECOND, period_start


def aggregate_into_spans(
    events: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *agg_exprs: Column
) -> DataFrame:
    """Pre-aggregate events into ``started``/``ended`` spans by tumbling windows of ``gap_seconds``.

    A full gap cannot fit inside one window, so no session boundary is lost. Each group is
    reduced to one row per window, regardless of its event count.
    """
    return (
        events.groupBy(
            *group_cols, period_start(time_col, gap_seconds).alias("_period")
        )
        .agg(
            F.min(time_col).alias("started"), F.max(time_col).alias("ended"), *agg_exprs
        )
        .drop("_period")
    )


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_seconds`` apart, adding a 1-based ``span``."""
    window = Window.partitionBy(*group_cols).orderBy("started", "ended")
    prev_max_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        unix_micros("started") - unix_micros(prev_max_end)
        <= gap_seconds * MICROS_PER_SECOND
    )
    return (
        spans.withColumn("_opens", when(is_within_gap, 0).otherwise(1))
        .withColumn("span", F.sum("_opens").over(window).cast("int"))
        .groupBy(*group_cols, "span")
        .agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"), *agg_exprs
        )
    )
