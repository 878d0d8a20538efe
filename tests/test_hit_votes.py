"""Test that hot item predictions from pre-aggregated rater sums match all-rater predictions at linear cost."""

import numpy as np
import pytest

from kindred.operators.predictors import TrainingSet, predict_hot_items, predict_many
from kindred.operators.similarity import hit_votes
from kindred.operators.similarity.hits import Hits
from kindred.operators.similarity.tiles import Tiles
from kindred.operators.similarity.votes import NeighborVoting
from tests.brute_force import DenseRatings
from tests.compare import assert_rows
from tests.plan_metrics import measure_shuffle_bytes
from tests.sample_data import create_df, generate_hot_item_ratings

METRICS = ("cosine", "jaccard")


@pytest.fixture
def work(monkeypatch):
    """Record row counts of joins and running totals between target users and raters, plus tile product counts."""
    counts, original_run = [], Tiles.run

    def record_row_count(func):
        def wrapper(*args):
            df = func(*args)
            counts.append(df.count())
            return df

        return wrapper

    def spy_run(tiles, *args, **kwargs):
        counts.append(tiles.products)
        return original_run(tiles, *args, **kwargs)

    monkeypatch.setattr(Tiles, "run", spy_run)
    for name in ("skew_join", "spread_join", "running_totals"):
        monkeypatch.setattr(hit_votes, name, record_row_count(getattr(hit_votes, name)))
    return counts


def test_hot_item_prediction_cost_scales_linearly_with_users(spark, configure, work):
    configure({"spark.kindred.hit_raters": 100})
    costs = []
    for n_users in (1000, 4000):
        rows = generate_hot_item_ratings(3, n_users)
        targets = sorted(
            {(user, item) for user in range(n_users) for item in range(3)}
            - {row[:2] for row in rows}
        )
        actual = predict_many(
            TrainingSet(create_df(spark, rows)),
            create_df(spark, targets).drop("rating"),
            METRICS,
        )
        cosine_rows, jaccard_rows = (
            DenseRatings(rows).predictions(targets, None, metric=metric)
            for metric in METRICS
        )
        assert_rows(
            actual,
            [
                (*cosine, jaccard[2])
                for cosine, jaccard in zip(cosine_rows, jaccard_rows)
            ],
            tolerance=1e-8,
        )
        costs.append(sum(work))
        work.clear()
    assert costs[1] < 4.3 * costs[0] and costs[1] < len(targets) * 4000 / 3 / 50


@pytest.mark.parametrize("n_hits", [6, 70])
def test_deviations_are_exact_with_shared_hot_items_and_already_rated_targets(
    spark, configure, n_hits
):
    configure({"spark.kindred.part_raters": 5})
    rng = np.random.default_rng(0)
    rows = [
        row
        for row in generate_hot_item_ratings(n_hits, 150)
        if row[1] >= 1000 or rng.random() < (row[0] / 150) ** 2
    ]
    # The terms of users 900 and 901 cancel exactly, and 902 has a zero vector. No other user rates their hot items.
    rows += [
        (900, -1, 5.0),
        (900, -2, 5.0),
        (900, 5000, 1.0),
        (901, -1, 5.0),
        (901, -2, 1.0),
        (902, -1, 3.0),
    ]
    dense = DenseRatings(rows)
    hot_items = Hits([*range(-2, n_hits)], are_dense=False)
    targets = [
        (user, item)
        for user in dense.users
        for item in (-1, 0, 1, user % n_hits, 1000 + user % 9)
    ]
    targets = sorted({target for target in targets if target[1] in dense.column_of})

    voting = NeighborVoting(
        TrainingSet(create_df(spark, rows)).vectors, create_df(spark, targets)
    )
    actual = voting.requests.join(
        voting.deviations_of_all(METRICS, hot_items), ["user_id", "item_id"], "left"
    ).fillna(0.0)
    deviations = [
        dense.voted_deviations(dense.similarity(metric)) for metric in METRICS
    ]
    assert_rows(
        actual,
        [
            (
                u,
                i,
                *(matrix[dense.row_of[u], dense.column_of[i]] for matrix in deviations),
            )
            for u, i in targets
        ],
    )


def test_pairs_sharing_less_popular_hot_item_are_not_shuffled(spark, configure):
    configure({"spark.kindred.tile_values": 50_000, "spark.kindred.block_ratings": 100})
    rows = generate_hot_item_ratings(12, n_users=1500)
    # Two users have more ratings than fit in a block, and each lacks hot items that the other has rated.
    rows += [
        (-user, item, 1.0 + item % 5)
        for user in (1, 2)
        for item in [*range(user - 1, 12, 2), *range(1000, 1200)]
    ]
    training = TrainingSet(create_df(spark, rows))
    dense = DenseRatings(rows)
    hot_items = [
        dense.items[column]
        for column in np.argsort(-dense.rated.sum(axis=0), kind="stable")[:3]
    ]
    targets = sorted(
        {(user, item) for user in dense.users for item in hot_items}
        - {row[:2] for row in rows}
    )
    cosine_rows, jaccard_rows = (
        dense.predictions(targets, None, metric=metric) for metric in METRICS
    )
    expected = [
        (*cosine, jaccard[2]) for cosine, jaccard in zip(cosine_rows, jaccard_rows)
    ]
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: assert_rows(predict_hot_items(training, 3), expected, tolerance=1e-8),
    )
    assert 0 < shuffle_bytes < 500 * len(rows)
