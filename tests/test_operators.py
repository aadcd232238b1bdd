"""Test the generic operators against standard window functions and brute-force results."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, spark_partition_id, struct

from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows
from threadflow.operators.graphs import connected_components, pagerank
from threadflow.operators.joins import skew_join
from threadflow.operators.medians import median_from_counts
from threadflow.operators.ordered import number_rows, scan_in_order
from threadflow.operators.ranking import get_latest_rows, top_n_per_group
from threadflow.operators.similarity import find_similar_sets


@pytest.fixture
def lopsided(spark):
    """Skewed DataFrame with about a third of its rows on the null key and half on one hot key."""
    rng = random.Random(3)
    groups = [None] * 2 + ["hot"] * 3
    rows = [
        (
            rng.choice([*groups, f"g{n % 9}"]),
            n,
            None if n < 150 else rng.randint(-9, 99),
        )
        for n in range(600)
    ]
    return create_df(spark, rows, "name string, step int, value int")


@pytest.mark.parametrize("group", [["name"], []], ids=["by name", "whole table"])
def test_scan_in_order_matches_window_functions(lopsided, many_tasks, group):
    actual_df = scan_in_order(
        lopsided,
        group,
        ["step"],
        totals={"total": "value"},
        peaks={"peak": "value"},
        neighbours=["value"],
    )
    window = Window.partitionBy(*group).orderBy("step")
    row = struct("value")
    exprs = [F.sum("value"), F.max("value"), lag(row), lead(row)]
    assert_rows_equal(
        actual_df, lopsided.select("*", *(expr.over(window) for expr in exprs))
    )


def test_scan_in_order_distributes_hot_key_across_partitions(lopsided, many_tasks):
    numbered_df = number_rows(
        lopsided.filter("name = 'hot'"), ["name"], ["step"], "number"
    )
    partition_sizes = [
        row["count"]
        for row in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_ranking_applies_group_limit_before_shuffle(lopsided):
    top_df = top_n_per_group(lopsided, ["name"], ["step"], 5)
    for ranked_df in (top_df, get_latest_rows(lopsided, ["name"], "step")):
        before_shuffle = get_physical_plan(ranked_df).partition("Exchange")[2]
        assert "WindowGroupLimit" in before_shuffle


def test_skew_join_splits_hot_key_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 10 > 0, 0, id % 500) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    count_expr = F.expr("count_if(id >= 0)")
    joined_df = (
        skew_join(df, counts_df, ["key"]).groupBy("key", "count").agg(count_expr)
    )
    assert all(row[1] == row[2] for row in joined_df.collect())
    assert "skew=true" in get_physical_plan(joined_df)


def test_medians_from_counts_are_exact(spark):
    groups = {
        "odd": [5, 1, 1],
        "even": [1, 2, 2, 7, 9, 9],
        "one": [4],
        "gaps": [None, 3, None, 8],
    }
    counts = [
        (name, *item)
        for name, values in groups.items()
        for item in Counter(values).items()
    ]
    df = create_df(
        spark, [*counts, ("none", None, 2)], "name string, value int, n long"
    )
    expected = [
        (name, float(statistics.median(value for value in values if value is not None)))
        for name, values in groups.items()
    ]
    assert_rows_equal(
        median_from_counts(df, ["name"], "value", "n"), [*expected, ("none", None)]
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_pagerank_matches_power_iteration(spark, iterations):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "c", 2), ("e", "a", 1)]
    ranks = dict.fromkeys("abcde", 0.2)
    for _ in range(iterations):
        contributions = dict.fromkeys(ranks, ranks["c"] / 5)
        for source, target, weight in edges:
            contributions[target] += (
                ranks[source] * weight / sum(e[2] for e in edges if e[0] == source)
            )
        ranks = {node: 0.03 + 0.85 * total for node, total in contributions.items()}
    edges_df = create_df(spark, edges, "source string, target string, weight long")
    assert_rows_equal(pagerank(edges_df, iterations, 0.85), ranks.items())


def test_connected_components_finds_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(501, 550)), (600, 601)]
    edges_df = create_df(
        spark, edges + [edge[::-1] for edge in edges], "source long, target long"
    )
    actual_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), count("*"))
    )
    assert_rows_equal(actual_df.drop("component"), [(0, 400), (500, 50), (600, 2)])


def test_jaccard_estimate_is_within_tolerance_for_sets_larger_than_sketch(spark):
    ranges = [
        (0, 30_000),
        (500, 30_000),
        (23_900, 30_400),
        (15_000, 60_000),
        (58_000, 90_000),
    ]
    ranges += [(-4, 0), (-1, 1), (-9, -8)]
    sets = {f"set{n}": {-9, *range(*bounds)} for n, bounds in enumerate(ranges)}
    members = [(name, member) for name in sets for member in sets[name]]
    pairs_df = find_similar_sets(
        create_df(spark, members, "name string, member long"), 0.2, 0.05
    )
    actual = {(a, b): jaccard for a, b, jaccard in collect_rows(pairs_df)}
    for a, b in combinations(sets, 2):
        jaccard = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if jaccard >= 0.2 or (a, b) in actual:
            assert jaccard >= 0.1 and actual[a, b] == pytest.approx(jaccard, abs=0.03)
