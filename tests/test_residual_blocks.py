"""Tests for factor model training: parity with reference alternating least squares (ALS) and per-step shuffles."""

from itertools import takewhile

import numpy as np
import pytest

from kindred.operators.learning.factors import FactorModel, FactorSettings
from kindred.operators.learning.packed_residuals import PackedResiduals
from kindred.operators.learning.residual_blocks import ResidualBlocks
from kindred.operators.ratings import deduplicate_by_max_rating
from kindred.session import clone_session
from tests.plan_metrics import find_scan_paths, measure_shuffle_bytes
from tests.sample_data import create_df, generate_skewed_ratings

N_RATINGS, N_ITEMS, N_BLOCKS = 60_000, 100, 20


def ridge_step(
    residuals: dict, fixed_vectors: dict, side: int, regularization: float
) -> dict:
    solutions = {}
    for entity_id in {pair[side] for pair in residuals}:
        pairs = [pair for pair in residuals if pair[side] == entity_id]
        design = np.array([fixed_vectors[pair[1 - side]] for pair in pairs])
        gram = design.T @ design + regularization * len(pairs) * np.eye(design.shape[1])
        solutions[entity_id] = np.linalg.solve(
            gram, design.T @ [residuals[pair] for pair in pairs]
        )
    return solutions


def test_fit_matches_reference_als(spark):
    ratings_df = deduplicate_by_max_rating(
        create_df(spark, generate_skewed_ratings(seed=33))
    )
    settings = FactorSettings(
        rank=3, iterations=3, block_ratings=ratings_df.count() // 10
    )
    model = FactorModel.fit(ratings_df, settings)
    init_sql = ", ".join(
        f"xxhash64(0, {axis}, item_id) / pow(2, 63)" for axis in range(3)
    )
    users = {row.user_id: row for row in model.users.collect()}
    items = {
        row.item_id: row
        for row in model.items.selectExpr("*", f"array({init_sql}) AS start").collect()
    }
    residuals = {
        (row.user_id, row.item_id): row.rating
        - users[row.user_id].user_base
        - items[row.item_id].item_bias
        for row in ratings_df.collect()
    }

    item_vectors = {item: row.start for item, row in items.items()}
    user_vectors = ridge_step(residuals, item_vectors, 0, settings.regularization)
    for _ in range(settings.iterations):
        item_vectors = ridge_step(residuals, user_vectors, 1, settings.regularization)
        user_vectors = ridge_step(residuals, item_vectors, 0, settings.regularization)
    assert all(
        row.user_vector == pytest.approx(user_vectors[user], abs=1e-9)
        for user, row in users.items()
    )
    assert all(
        row.item_vector == pytest.approx(item_vectors[item], abs=1e-9)
        for item, row in items.items()
    )


def test_empty_input_returns_empty_model_in_caller_session(spark):
    model = FactorModel.fit(create_df(spark, []), FactorSettings(rank=1, iterations=1))
    assert (
        model.users.isEmpty()
        and model.items.isEmpty()
        and model.users.sparkSession is spark
    )
    assert spark.getActiveSession().conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.fixture(scope="module")
def blocks(spark):
    """Build residual blocks where each user has three ratings, including one for a shared hot item."""
    residuals_df = spark.range(N_RATINGS).selectExpr(
        "id DIV 3 AS user_id",
        f"if(id % 3 = 0, 0, 1 + id % {N_ITEMS - 3}) AS item_id",
        "sin(id) AS residual",
        "3 AS user_id_ratings",
        f"if(id % 3 = 0, {N_RATINGS // 3}, 412) AS item_id_ratings",
    )
    return ResidualBlocks.store(residuals_df, N_RATINGS, N_RATINGS // N_BLOCKS)


@pytest.mark.parametrize("key", ["user_id", "item_id"])
def test_blocks_are_balanced_despite_hot_item(blocks, key):
    file_counts_df = (
        blocks.residuals[key]
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    sizes = [size for _, size in file_counts_df.collect()]
    assert (
        sum(sizes) == N_RATINGS
        and len(sizes) >= N_BLOCKS
        and max(sizes) < 2 * N_RATINGS / N_BLOCKS
    )


def test_als_step_avoids_shuffling_stored_rows_and_sends_each_vector_once_per_block(
    blocks,
):
    items_df = blocks.spark.range(N_ITEMS).selectExpr(
        "id AS item_id", "array(1D, cos(id)) AS vector"
    )
    scan_paths = [
        [node.nodeName() for node in path]
        for path in find_scan_paths(blocks.best_vectors("user_id", items_df, 2, 0.1))
    ]
    pre_join_nodes = [
        node
        for path in scan_paths
        for node in takewhile(lambda name: "Join" not in name, path)
    ]
    assert len(scan_paths) == 2 and not any(
        "Exchange" in node for node in pre_join_nodes
    )
    routes_df = blocks.routes["item_id"]
    assert routes_df.count() <= N_ITEMS * routes_df.select("block").distinct().count()


def test_cloned_session_inherits_config_and_isolates_overrides(spark, configure):
    configure({"spark.kindred.hit_raters": 7})
    cloned_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert cloned_session.conf.get("spark.kindred.hit_raters") == "7"
    assert [
        session.conf.get("spark.sql.adaptive.enabled")
        for session in (spark, cloned_session)
    ] == ["true", "false"]


@pytest.mark.parametrize("strip_blocks", [2, 32])
def test_fit_with_packed_residuals_produces_same_model(spark, configure, strip_blocks):
    ratings_df = deduplicate_by_max_rating(
        create_df(spark, generate_skewed_ratings(seed=33))
    )
    settings = FactorSettings(
        rank=2, iterations=1, block_ratings=ratings_df.count() // 8
    )

    def fit_and_flatten() -> list[float]:
        model = FactorModel.fit(ratings_df, settings)
        assert model.users.sparkSession is spark
        rows = sorted(model.users.collect()) + sorted(model.items.collect())
        return [value for row in rows for value in (*row[:-1], *row[-1])]

    expected = fit_and_flatten()
    configure(
        {
            "spark.kindred.broadcast_ratings": 0,
            "spark.kindred.strip_blocks": strip_blocks,
        }
    )
    assert fit_and_flatten() == pytest.approx(expected, abs=1e-9)


def test_als_step_with_packed_residuals_shuffles_one_vector_per_id(spark):
    residuals_df = spark.range(N_RATINGS).selectExpr(
        "id DIV 60 AS user_id", "id % 997 AS item_id", "sin(id) AS residual"
    )
    packed = PackedResiduals.store(residuals_df, N_RATINGS, N_RATINGS // N_BLOCKS)
    items_df = packed.spark.range(997).selectExpr(
        "id AS item_id", "array(sin(id), cos(id)) AS vector"
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: packed.best_vectors("user_id", items_df, 2, 0.1).collect()
    )
    assert 0 < shuffle_bytes < 60 * residuals_df.select("user_id").distinct().count()
