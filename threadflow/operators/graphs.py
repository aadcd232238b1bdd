"""PageRank and connected components over a table of edges (``source``, ``target``)."""

from functools import reduce
from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from threadflow.operators.joins import skew_join
from threadflow.workspace import materialize, stage

STEPS_PER_CHECKPOINT = 5


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``rank`` of each ``node`` after exactly ``iterations`` from a uniform start.

    Edges must be distinct and have a ``weight``. Dangling nodes distribute their rank evenly.
    All rank that does not follow an edge restarts uniformly, so the result is a weighted sum of
    the uniform vector propagated 0, 1, 2, ... steps. These steps need no global aggregation, so
    several of them run in one job.
    """
    transitions = stage(_build_transitions(edges, damping))
    state = transitions.filter("stays").selectExpr("source AS node", "1D AS after_0")
    checkpoints = [state]
    for steps in batched(range(1, iterations + 1), STEPS_PER_CHECKPOINT):
        for step in steps:
            propagated = expr(f"sum(after_{step - 1} * share) AS after_{step}")
            prior_cols = (f"after_{prior_step}" for prior_step in range(steps[0], step))
            state = (
                skew_join(
                    transitions, state.withColumnRenamed("node", "source"), ["source"]
                )
                .groupBy(expr("target AS node"))
                .agg(
                    *(
                        expr(f"sum(if(stays, {name}, 0)) AS {name}")
                        for name in prior_cols
                    ),
                    propagated,
                )
            )
        state = materialize(state)
        checkpoints.append(state)

    walks = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), checkpoints
    ).fillna(0.0)
    step_cols = [f"after_{step}" for step in range(iterations + 1)]
    step_totals = walks.agg(*map(F.sum, step_cols)).first()
    # Each iteration's restart weight is the rank mass lost by earlier walks, split across all nodes.
    restart_weights: list[float] = []
    for _ in step_cols if step_totals[0] else ():
        retained_mass = sum(
            weight * total for weight, total in zip(restart_weights, step_totals[1:])
        )
        restart_weights.insert(0, (1 - retained_mass) / step_totals[0])
    rank_sql = (
        " + ".join(
            f"{weight!r}D * {name}" for weight, name in zip(restart_weights, step_cols)
        )
        or "0D"
    )
    return walks.groupBy("node").agg(expr(f"sum({rank_sql}) AS rank"))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build damped transition probabilities, plus a self-loop per node to carry prior steps."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = skew_join(edges, out_weights, ["source"]).selectExpr(
        "source",
        "target",
        f"{damping!r}D * weight / outgoing AS share",
        "false AS stays",
    )
    nodes = edges.selectExpr("explode(array(source, target)) AS source").distinct()
    self_loops = nodes.selectExpr(
        "source", "source AS target", "0D AS share", "true AS stays"
    )
    return transitions.unionByName(self_loops)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` must contain both directions and is read several times. Each iteration merges every
    node into its minimum-hash neighbour, contracting the graph by a constant factor, so even a
    chain converges in a logarithmic number of iterations.
    """
    labels = edges.selectExpr("source AS node", "source AS component").distinct()
    for iteration in count(1):
        if edges.isEmpty():
            return labels
        leaders = stage(_find_leaders(edges, seed=iteration))
        labels = _replace_with_leaders(labels, "component", leaders)
        if iteration % STEPS_PER_CHECKPOINT == 0:
            labels = materialize(labels)
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "source", leaders), "target", leaders
        )
        edges = materialize(contracted.filter("source != target").distinct())


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's leader by taking two hops to the minimum-hash neighbour (or itself)."""
    key_template = f"struct(xxhash64({seed}, {{0}}) AS lot, {{0}} AS node)"
    leader = expr(
        f"min(least({key_template.format('source')}, {key_template.format('target')})).node AS leader"
    )
    first_hop = edges.groupBy("source").agg(leader)
    return _replace_with_leaders(first_hop, "leader", first_hop)


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = skew_join(df, leaders.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
