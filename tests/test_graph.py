import numpy as np
import pytest

from kindred.operators import graph
from kindred.plans.components import connected_components
from kindred.queries import similarity
from kindred.queries.inputs import load_training_set
from tests.brute_force import DenseRatings
from tests.compare import assert_rows
from tests.sample_data import create_df


def test_connected_components_handles_long_chains(spark):
    edges = [(node, node + 1) for node in range(299) if node != 199] + [
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    components = connected_components(create_df(spark, edges, "one long, other long"))
    members = {}
    for node, component in components.collect():
        members.setdefault(component, set()).add(node)
    assert sorted(members.values(), key=min) == [
        {-3, -2, -1},
        set(range(200)),
        set(range(200, 300)),
    ]


def test_pagerank_is_within_one_percent_of_exact_solution(spark, awkward_dir):
    dense = DenseRatings(load_training_set(spark, awkward_dir).ratings.collect())
    n_users = len(dense.users)
    adjacency = np.zeros((n_users, n_users))
    for user, neighbor, score, _, _ in dense.neighbors(30):
        adjacency[dense.row_of[user], dense.row_of[neighbor]] = max(score, 0)
    in_degrees = (adjacency > 0).sum(axis=0)
    assert (adjacency.sum(axis=1) == 0).any()
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(n_users) - 0.85 * transition_matrix.T, np.full(n_users, 0.15)
    )

    result = (
        similarity.neighbor_centrality(spark, awkward_dir)
        .toArrow()
        .sort_by("user_id")
        .to_pydict()
    )
    assert (result["user_id"], result["n_followers"]) == (dense.users, list(in_degrees))
    assert result["influence"] == pytest.approx(exact, rel=0.01)
    assert sum(result["influence"]) == pytest.approx(n_users)


def test_pagerank_converges_on_directed_cycle(spark):
    rows = [(0, 1, 1.0), (1, 2, 1.0), (2, 0, 1.0), (3, 0, 1.0)]
    edges = create_df(spark, rows, "user_id long, neighbor_id long, similarity double")
    node_0_score = 0.15 * (1 + 2 * 0.85 + 0.85**2) / (1 - 0.85**3)
    node_1_score = 0.15 + 0.85 * node_0_score
    expected = [
        (0, 2, node_0_score),
        (1, 1, node_1_score),
        (2, 1, 0.15 + 0.85 * node_1_score),
        (3, 0, 0.15),
    ]
    assert_rows(
        graph.neighbor_influence(edges.select("user_id"), edges),
        expected,
        tolerance=0.005,
    )
