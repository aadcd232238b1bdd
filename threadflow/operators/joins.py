"""Joins for skewed keys and for selective key lookups in large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, struct, xxhash64

from threadflow.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from threadflow.workspace import stage, task_count

MAX_RANGES = 64
# Key type -> (SQL function to convert to a number, its inverse, initial bucket width).
_NUMERIC_CONVERSIONS = {
    "timestamp": (
        "unix_micros",
        "timestamp_micros",
        SECONDS_PER_DAY * MICROS_PER_SECOND,
    ),
    "date": ("unix_date", "date_from_unix_date", 1),
    "bigint": ("bigint", "bigint", 2**16),
    "int": ("bigint", "int", 2**16),
}
PAIRS_PER_TASK = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it has at most ``max_rows`` rows.

    Use when the other side of the join is so large that Spark's threshold is too conservative.
    """
    return broadcast(df) if df.count() <= max_rows else df


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which AQE can always split skewed keys of ``left``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Joining rows to their own group
    aggregates breaks that condition; packing the join key into a struct restores it. The join
    is null-safe, and key types must match on both sides.
    """
    # Put the hash first because Spark sorts numbers much faster than structs.
    join_keys = {"_hash": xxhash64(*on), "_key": struct(*on)}
    keyed_right = right.withColumns(join_keys).drop(*on)
    return (
        left.withColumns(join_keys)
        .join(keyed_right, list(join_keys), how)
        .drop(*join_keys)
    )


def fanout_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: str,
    salt_col: str,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Perform a salted many-to-many inner join. Both inputs are read twice.

    AQE only sees a join's input size, so each key is salted according to its output size.
    ``large_df`` is salted by hashing ``salt_col``, and ``small_df`` is replicated for every salt.
    """
    counts = [
        df.groupBy(on).agg(count("*").alias(name))
        for df, name in ((large_df, "a"), (small_df, "b"))
    ]
    n_salts = ceil(col("a") * col("b") / pairs_per_task).alias("_parts")
    salt_counts = counts[0].join(counts[1], on).select(on, n_salts)
    salted_dfs = (
        skew_join(df, salt_counts, [on])
        .withColumn("_part", expr(salt_sql))
        .drop("_parts")
        for df, salt_sql in (
            (large_df, f"pmod(xxhash64({salt_col}), _parts)"),
            (small_df, "explode(sequence(0, _parts - 1))"),
        )
    )
    left, right = (
        df.repartition(task_count(large_df.sparkSession), on, "_part")
        for df in salted_dfs
    )
    return left.join(right, [on, "_part"]).drop("_part")


def compute_key_ranges(keys: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return numeric (min, max) ranges covering all values of an id, date or timestamp column.

    Each non-empty day or id bucket gets its own range, so one old key does not widen the range
    of recent keys. Buckets are widened until there are at most ``MAX_RANGES``.
    """
    to_numeric, _, bucket_width = _NUMERIC_CONVERSIONS[dict(keys.dtypes)[column]]
    values = keys.selectExpr(f"{to_numeric}({column}) AS value").dropna()
    while True:
        buckets = values.groupBy(expr(f"value DIV {bucket_width}")).agg(
            F.min("value"), F.max("value")
        )
        bounds = buckets.take(MAX_RANGES + 1)
        if len(bounds) <= MAX_RANGES:
            return sorted((low, high) for _, low, high in bounds)
        bucket_width *= MAX_RANGES // 2


def filter_by_ranges(
    df: DataFrame, column: str, ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Keep rows whose ``column`` falls in one of the ranges from ``compute_key_ranges``."""
    _, from_numeric, _ = _NUMERIC_CONVERSIONS[dict(df.dtypes)[column]]
    predicates = [
        f"{column} >= {from_numeric}({low}) AND {column} <= {from_numeric}({high})"
        for low, high in ranges
    ]
    return df.filter(" OR ".join(predicates) or "false")


def filter_by_key_ranges(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` falls in the ranges covering its values in ``keys``.

    Apply before a join to enable Parquet data skipping: for a time column or an increasing id,
    recent keys only read recent files.
    """
    return filter_by_ranges(df, column, compute_key_ranges(keys, column))


def filter_by_keys(
    df: DataFrame, keys: DataFrame, day_col: str | None = None
) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all key columns, the first of which must not be null.

    The keys are staged first, and a small key set filters ``df`` without a shuffle. ``day_col``
    names a partition column of ``df`` that holds the first key column as days since the epoch.
    """
    keys = stage(keys.distinct())
    ranges = compute_key_ranges(keys, keys.columns[0])
    if day_col:
        day_ranges = [
            (
                low // (SECONDS_PER_DAY * MICROS_PER_SECOND),
                high // (SECONDS_PER_DAY * MICROS_PER_SECOND),
            )
            for low, high in ranges
        ]
        df = filter_by_ranges(df, day_col, day_ranges)
    renamed_keys = keys.toDF(*(f"_{name}" for name in keys.columns))
    condition = expr(" AND ".join(f"{name} <=> _{name}" for name in keys.columns))
    return filter_by_ranges(df, keys.columns[0], ranges).join(
        renamed_keys, condition, "left_semi"
    )
