"""Test the latent factor top-N search against brute-force scoring of all user-item pairs."""

import numpy as np
import pyarrow as pa
import pytest

from kindred.operators.learning import factor_search
from kindred.plans.joins import union_all
from tests.compare import assert_rows
from tests.sample_data import create_df


def get_actual_and_expected(spark, users, items, seen):
    """Return the search results and the brute-force top five per user. The first column of `items` is the bias."""
    scores = np.round(items[:, 0] + users @ items[:, 1:].T, 9)
    for pair in seen:
        scores[pair] = -np.inf
    expected = [
        (user, int(item), float(user_scores[item]), rank)
        for user, user_scores in enumerate(scores)
        for rank, item in enumerate(np.argsort(-user_scores, kind="stable")[:5], 1)
        if user_scores[item] > -np.inf
    ]
    item_columns = {
        "item_id": range(len(items)),
        "item_bias": items[:, 0],
        "item_vector": items[:, 1:].tolist(),
    }
    actual = factor_search.best_unseen(
        spark.createDataFrame(
            pa.table({"user_id": range(len(users)), "user_vector": users.tolist()})
        ),
        spark.createDataFrame(pa.table(item_columns)),
        create_df(spark, seen, "user_id long, item_id long"),
        rank=users.shape[1],
        n=5,
    )
    return actual, expected


@pytest.fixture
def count_offers(monkeypatch):
    """Return a function that counts the group-item and user-item candidates evaluated by the search."""
    candidate_dfs = []
    original_offer = factor_search._offer

    def record_candidates(*args):
        candidate_dfs.append(original_offer(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(factor_search, "_offer", record_candidates)
    return lambda: union_all(df.select("item_id") for df in candidate_dfs).count()


def test_handles_near_ties_and_users_with_few_unseen_items(spark):
    rng = np.random.default_rng(1)
    users = rng.integers(-2, 3, (40, 2)).astype(float)
    items = rng.integers(-1, 2, (300, 3)) + rng.choice(
        [0, 3e-10, 7e-10, -7e-10], (300, 1)
    ) * [1, 0, 0]
    seen = [(0, item) for item in range(300)] + 2 * [
        (1, item) for item in range(3, 300)
    ]
    seen += [(2, item) for item in range(300) if items[item] @ [1, *users[2]] > -0.5]
    assert_rows(*get_actual_and_expected(spark, users, items, seen))


def test_breaks_ties_by_item_id_when_all_scores_are_equal(spark, count_offers):
    assert_rows(
        *get_actual_and_expected(spark, np.zeros((60, 4)), np.zeros((500, 5)), [(3, 0)])
    )
    assert count_offers() < 6 * (60 + 500)


def test_search_prunes_most_user_item_pairs(spark, count_offers):
    rng = np.random.default_rng(2)
    seen = [tuple(pair) for pair in rng.integers(0, 3000, (9000, 2)).tolist()]
    assert_rows(
        *get_actual_and_expected(
            spark, rng.normal(0, 0.4, (3000, 4)), rng.normal(0, 0.4, (3000, 5)), seen
        )
    )
    assert count_offers() < 0.05 * 3000 * 3000
