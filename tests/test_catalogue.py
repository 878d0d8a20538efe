"""Test the catalogue search against brute-force scoring of all user-item pairs."""

import random

import pytest

from kindred.operators import catalogue
from kindred.operators.baseline import BaselineModel
from kindred.operators.recommend import recommend_all
from tests.compare import assert_rows
from tests.sample_data import create_df


def get_actual_and_expected(spark, means, deviations, seen):
    users, items = (
        [(key, 1, value) for key, value in enumerate(values)]
        for values in (means, deviations)
    )
    model = BaselineModel(
        create_df(spark, users, "user_id long, n_user_ratings long, user_avg double"),
        create_df(
            spark, items, "item_id long, n_item_ratings long, item_deviation double"
        ),
    )
    titles = create_df(
        spark,
        [(item, "") for item in range(len(deviations))],
        "item_id long, title string",
    )
    expected = []
    for user, mean in enumerate(means):
        scores = [
            round(mean + d * (5 - mean if d > 0 else mean - 1), 9) for d in deviations
        ]
        unseen = sorted(
            (-score, item)
            for item, score in enumerate(scores)
            if (user, item) not in seen
        )
        expected += [
            (user, rank, item, "", -score)
            for rank, (score, item) in enumerate(unseen[:5], 1)
        ]
    return (
        recommend_all(
            model, create_df(spark, sorted(seen), "user_id long, item_id long"), titles
        ),
        expected,
    )


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per search pass."""
    calls = []
    original_read = catalogue._read_positions

    def spy_read(*args):
        calls.append(args)
        return original_read(*args)

    monkeypatch.setattr(catalogue, "_read_positions", spy_read)
    return calls


def test_near_ties_and_heavy_users_require_multiple_passes(spark, monkeypatch, passes):
    monkeypatch.setattr(catalogue, "BROADCAST_CHUNKS", 2)
    monkeypatch.setattr(catalogue, "CHUNKS_PER_ROW", 4)
    rng = random.Random(3)
    deviations = [
        rng.choice([rng.uniform(-1, 0.9), 0.9 - rng.random() * 1e-9, 0.0, -1e-11])
        for _ in range(700)
    ]
    means = [1.0, 5.0, 5 - 1e-10, 1 + 1e-10, 4.999, 3.0, 2.2, 3.7, 4.1]
    seen = {(7, item) for item, deviation in enumerate(deviations) if deviation > -0.8}
    seen |= {(8, item) for item in range(3, 700)}
    assert_rows(*get_actual_and_expected(spark, means, deviations, seen))
    assert len(passes) > 1


def test_many_tied_top_scores_resolve_in_one_pass(spark, passes):
    deviations = [-0.5] * 100 + [0.0] * 100 + [0.5] * 1500
    assert_rows(
        *get_actual_and_expected(
            spark, [1.0, 2.3, 10 / 3, 5.0], deviations, {(1, 200), (3, 100)}
        )
    )
    assert len(passes) == 1
