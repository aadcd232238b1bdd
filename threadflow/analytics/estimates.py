"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from threadflow.functions.text import tokenize
from threadflow.functions.times import utc_day
from threadflow.operators.similarity import find_similar_sets
from threadflow.plans.comments import join_parent_comments

# 2**14 registers: at most 16 KB for a standard error of 0.8%.
AUTHOR_SKETCH_BITS = 14
QUANTILE_ACCURACY = 2_000
TASKS_PER_MERGE = 256


def build_daily_author_sketches(comments: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of authors per community and day."""
    return (
        comments.filter("created IS NOT NULL")
        .groupBy("community", utc_day("created").alias("day"))
        .agg(hll_sketch_agg(xxhash64("author"), AUTHOR_SKETCH_BITS).alias("sketch"))
    )


def estimate_active_authors(sketches: DataFrame, period_days: int = 7) -> DataFrame:
    """Estimate distinct authors per day and trailing window; a null community is the total."""
    overall = sketches.groupBy("day").agg(hll_union_agg("sketch").alias("sketch"))
    return (
        sketches.unionByName(overall, allowMissingColumns=True)
        .withColumn("age", expr(f"explode(sequence(0, {period_days - 1:d}))"))
        .groupBy("community", date_add("day", "age").alias("day"))
        .agg(
            expr(
                "hll_sketch_estimate(hll_union_agg(if(age = 0, sketch, NULL))) AS authors_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS authors_week"),
        )
        .filter("authors_day > 0")
    )


def estimate_reply_delays(comments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 reply delay in seconds for each community."""
    return (
        join_parent_comments(
            comments.filter("created IS NOT NULL"), "community", "created"
        )
        .selectExpr(
            "community", "unix_seconds(created) - unix_seconds(parent_created) AS delay"
        )
        .filter("delay >= 0")
        .groupBy("community")
        .agg(
            count("*").alias("n_replies"),
            percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("p"),
        )
        .selectExpr(
            "community", "n_replies", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def estimate_frequent_phrases(
    comments: DataFrame, min_share: float = 0.0004, max_error: float = 0.0001
) -> DataFrame:
    """Find trigrams with a relative frequency of at least ``min_share`` in a single pass.

    Estimates are off by at most ``max_error`` of the total, so trigrams up to ``2 * max_error``
    below the threshold may appear. Per-task frequent-item sketches are merged in two stages.
    """
    # The sketch's error bound is 3.5 / slots of the total, and its load factor is 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / max_error)
    max_results = math.ceil(1 / (min_share - 2 * max_error))
    token_slices = (f"slice(tokens, {start}, size(tokens))" for start in (1, 2, 3))
    trigrams = (
        comments.select(tokenize("body").alias("tokens"))
        .selectExpr(
            f"inline(arrays_zip({', '.join(token_slices)})) AS (first, second, third)"
        )
        .filter("third IS NOT NULL")
        .selectExpr(
            "concat_ws(' ', first, second, third) AS phrase",
            f"spark_partition_id() DIV {TASKS_PER_MERGE} AS tasks",
        )
    )
    partial_sketch = expr(
        f"approx_top_k_accumulate(phrase, {max_items_tracked}) AS sketch"
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch")
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    return (
        trigrams.groupBy("tasks")
        .agg(partial_sketch, count("*").alias("n"))
        .groupBy(lit("all"))
        .agg(merged_sketch, F.sum("n").alias("n"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {max_results}))", "n")
        .toDF("phrase", "estimate", "n_total")
        .filter(col("estimate") >= col("n_total") * (min_share - max_error))
    )


def estimate_audience_overlap(comments: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Estimate which community pairs have an author Jaccard similarity of at least ``threshold``."""
    audiences = comments.selectExpr("community AS name", "author AS member")
    pairs = find_similar_sets(audiences, threshold, margin=0.05)
    return pairs.toDF("community_a", "community_b", "overlap")
