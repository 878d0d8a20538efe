"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize, materialize_with_cleanup

# After this many contraction steps, every second step selects leaders by hash instead of by id.
SIMPLE_CONTRACTION_STEPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`one`, `other`) with a representative node of its `component`.

    Each step contracts every node into a leader in its neighbourhood, until no edges remain. Selecting the
    smallest id as leader collapses a star of any size at once. The hash-based steps (Bögeholz, Brand
    and Todor, 2020) ensure that even a long chain converges in a logarithmic number of steps.
    """
    return materialize_with_cleanup(
        edges.sparkSession,
        lambda: _contract_graph(materialize(edges.select("one", "other"))),
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    leader_mappings: list[DataFrame] = []
    while not (leader_mappings and edges.isEmpty()):
        leader_mappings.append(
            materialize(_select_leaders(edges, step=len(leader_mappings) + 1))
        )
        for endpoint in ("one", "other"):
            with_leader = skew_join(
                edges, leader_mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = with_leader.drop(endpoint).withColumnRenamed("leader", endpoint)
        canonical = edges.filter("one != other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges = materialize(canonical.distinct())

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        labelled = skew_join(
            leaders, components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = labelled.selectExpr("node", "nvl(component, leader) AS component")
    return components


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    neighbours = edges.selectExpr(
        "stack(4, one, other, other, one, one, one, other, other) AS (node, other)"
    )
    leader_expr = (
        "min(other)"
        if step <= SIMPLE_CONTRACTION_STEPS or step % 2
        else f"min_by(other, xxhash64({step}, other))"
    )
    return neighbours.groupBy("node").agg(F.expr(f"{leader_expr} AS leader"))
