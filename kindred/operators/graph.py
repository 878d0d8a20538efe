"""Graph algorithms on the neighbour table: user clustering and PageRank centrality."""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.plans.components import connected_components
from kindred.plans.joins import skew_join, union_all
from kindred.plans.scratch import iterate, materialize

# PageRank damping factor: the fraction of each score propagated along edges.
DAMPING = 0.85

# Number of PageRank iterations between convergence checks.
STEPS_PER_CHECK = 10

# Over-relaxation by this factor halves the iteration count on graphs whose edges are mostly mutual.
RELAXATION_FACTOR = 1.28


def taste_groups(users: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Cluster `users` into connected components of mutual, positive `neighbors`. `group_id` is the smallest member id."""
    mutual_edges = (
        neighbors.filter("similarity > 0")
        .groupBy(
            F.expr("least(user_id, neighbor_id) AS one"),
            F.expr("greatest(user_id, neighbor_id) AS other"),
        )
        .count()
        .filter("count = 2")
    )
    labelled = users.join(
        connected_components(mutual_edges.select("one", "other")),
        F.expr("user_id = node"),
        "left",
    )
    labelled = materialize(
        labelled.selectExpr("user_id", "nvl(component, user_id) AS component")
    )
    groups = labelled.groupBy("component").agg(
        F.expr("min(user_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return skew_join(labelled, groups, "component").drop("component")


def neighbor_influence(
    users: DataFrame,
    neighbors: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute in-degree (`n_followers`) and similarity-weighted PageRank (`influence`) over positive `neighbors`.

    Scores have a mean of 1, and each is within the relative `tolerance` of its exact value. Dangling nodes
    (users without neighbours) distribute their score uniformly. This only rescales the result, so it is
    omitted from the iteration and handled by the final normalisation.
    """
    edges = neighbors.filter("similarity > 0").selectExpr(
        "user_id",
        "neighbor_id",
        "similarity / sum(similarity) OVER (PARTITION BY user_id) AS share",
    )
    # Collect outgoing edges, since out-degree is bounded but in-degree is not. A self-loop with a null
    # `share` carries each user's own state between iterations.
    adjacency = materialize(
        union_all([edges, users.selectExpr("user_id", "user_id AS neighbor_id")])
        .groupBy("user_id")
        .agg(F.expr("collect_list(struct(neighbor_id, share)) AS edges"))
    )

    # If no value changes by more than e * (1 - damping) in an iteration, the relative error is at most e.
    # The final normalisation can double that error.
    convergence_threshold = tolerance / (2 + tolerance) * (1 - damping)
    delta, relaxation = inf, RELAXATION_FACTOR

    def run_iterations(state: DataFrame) -> DataFrame:
        for _ in range(STEPS_PER_CHECK):
            state = _run_pagerank_step(adjacency, state, damping, relaxation)
        return state

    def advance_unless_converged(state: DataFrame) -> DataFrame | None:
        nonlocal delta, relaxation
        prev_delta, delta = (
            delta,
            state.selectExpr("nvl(max(abs(influence - last_guess)), 0D)").first()[0],
        )
        if delta > prev_delta * damping**STEPS_PER_CHECK:
            # Over-relaxation oscillates on long directed cycles. Plain power iteration always converges.
            relaxation = 1.0
        return run_iterations(state) if delta > convergence_threshold else None

    state = iterate(
        run_iterations(
            adjacency.selectExpr("user_id", "1D AS guess", "1D AS last_guess")
        ),
        advance_unless_converged,
    )
    rescaled = (
        F.col("influence") / state.selectExpr("least(avg(influence), 1D)").scalar()
    )
    return state.select("user_id", "n_followers", rescaled.alias("influence"))


def _run_pagerank_step(
    adjacency: DataFrame, state: DataFrame, damping: float, relaxation: float
) -> DataFrame:
    """Run one PageRank iteration: compute `influence` from the current estimate (`guess`), then update the estimate."""
    return (
        adjacency.join(state.hint("shuffle_hash"), "user_id")
        .selectExpr("guess", "last_guess", "inline(edges)")
        .groupBy(F.expr("neighbor_id AS user_id"))
        .agg(
            F.expr("count(share) AS n_followers"),
            F.expr(
                f"{1 - damping}D + {damping}D * nvl(sum(guess * share), 0D) AS influence"
            ),
            F.expr("max(guess) FILTER (WHERE share IS NULL) AS last_guess"),
            F.expr("max(last_guess) FILTER (WHERE share IS NULL) AS older_guess"),
        )
        .selectExpr(
            "*", f"older_guess + {relaxation}D * (influence - older_guess) AS guess"
        )
    )
