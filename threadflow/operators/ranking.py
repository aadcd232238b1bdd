"""Top-N selection and deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so group size does not matter. This
    only holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit:d}")


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the latest row for each key, ranked by ``order_cols`` descending."""
    return top_n_per_group(
        df, key_cols, [desc(name) for name in order_cols], 1, "_place"
    ).drop("_place")


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical."""
    return get_latest_rows(df, key_cols, key_cols[-1])
