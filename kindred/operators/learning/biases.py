"""User and item biases, fitted jointly by ridge regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.learning.pair_tiles import PairTiles
from kindred.operators.ratings import PAIR_KEYS
from kindred.plans.scratch import iterate, materialize, materialize_with_cleanup

# L2 penalty: a bias is shrunk as if its user or item had this many more ratings at the global mean.
BIAS_PENALTY = 10.0

MAX_STEPS = 200


def fit_rating_biases(
    ratings: DataFrame, penalty: float = BIAS_PENALTY, tolerance: float = 1e-3
) -> DataFrame:
    """Return `n_ratings` and `adjusted_avg` (global mean plus fitted bias) by `level` ('user' or 'item') and `id`.

    The biases minimise the squared error of mean + user bias + item bias with an L2 `penalty`, and are
    accurate to within `tolerance` stars. Item biases are solved by preconditioned conjugate gradients, and
    user biases follow from them in closed form. Alternating least squares would need many more passes,
    because shifting a constant between user and item biases barely changes the loss. No pass shuffles the
    ratings; see `PairTiles`.
    """
    n_ids_expr = (
        "greatest(approx_count_distinct(user_id), approx_count_distinct(item_id))"
    )
    global_mean, *sizes = ratings.selectExpr(
        "nvl(avg(rating), 0D)", "count(*)", n_ids_expr
    ).first()
    pairs = ratings.groupBy(PAIR_KEYS).agg(
        F.expr("count(*) AS n"), F.expr(f"sum(rating - {global_mean}D) AS excess")
    )
    return materialize_with_cleanup(
        ratings.sparkSession,
        lambda: _fit(PairTiles.store(pairs, *sizes), global_mean, penalty, tolerance),
    )


def _fit(
    tiles: PairTiles, global_mean: float, penalty: float, tolerance: float
) -> DataFrame:
    def solve_user_biases(df: DataFrame, residual_expr: str) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.expr("sum(n) AS n_ratings"),
            F.expr(f"sum({residual_expr}) / (sum(n) + {penalty}D) AS bias"),
        )

    items = (
        tiles.beside(solve_user_biases(tiles.pairs, "excess"), "user_id")
        .groupBy("item_id")
        .agg(
            F.expr("sum(n) AS n_item_ratings"),
            F.expr(
                f"{penalty}D + sum(n * (1 - n / (n_ratings + {penalty}D))) AS diagonal"
            ),
            F.expr("sum(excess - n * bias) AS residual"),
        )
    )
    remaining_steps = iter(range(MAX_STEPS, -1, -1))

    def apply_system_matrix(items: DataFrame) -> DataFrame:
        """Add `response`: the system matrix, with user biases eliminated, times the search `direction`."""
        pairs_with_direction = tiles.beside(
            items.select("item_id", "direction"), "item_id"
        )
        pairs_with_bias = tiles.beside(
            solve_user_biases(pairs_with_direction, "n * direction"), "user_id"
        )
        user_bias_sums = pairs_with_bias.groupBy("item_id").agg(
            F.expr("sum(n * bias) AS absorbed")
        )
        response_expr = (
            f"(n_item_ratings + {penalty}D) * direction - absorbed AS response"
        )
        return items.join(user_bias_sums, "item_id").selectExpr(
            *items.columns, response_expr
        )

    def run_conjugate_gradient_step(items: DataFrame) -> DataFrame | None:
        max_residual, residual_norm_sq, curvature, cross_term, response_norm_sq = (
            items.selectExpr(
                "nvl(max(abs(residual)), 0D)",
                "sum(residual * residual / diagonal)",
                "sum(direction * response)",
                "sum(residual * response / diagonal)",
                "sum(response * response / diagonal)",
            ).first()
        )
        # The system is diagonally dominant by a margin of `penalty`, so this ratio bounds the error of every bias.
        if max_residual / penalty <= tolerance:
            return None
        if not next(remaining_steps):
            raise RuntimeError(f"The biases did not settle in {MAX_STEPS} steps")
        step_size = residual_norm_sq / curvature
        beta = (
            residual_norm_sq
            - 2 * step_size * cross_term
            + step_size**2 * response_norm_sq
        ) / residual_norm_sq
        next_state = items.selectExpr(
            "item_id",
            "n_item_ratings",
            "diagonal",
            f"residual - {step_size}D * response AS residual",
            f"item_bias + {step_size}D * direction AS item_bias",
            f"(residual - {step_size}D * response) / diagonal + {beta}D * direction AS direction",
        )
        return apply_system_matrix(next_state)

    initial_state = materialize(items).selectExpr(
        "*", "0D AS item_bias", "residual / diagonal AS direction"
    )
    items = iterate(apply_system_matrix(initial_state), run_conjugate_gradient_step)
    users = solve_user_biases(
        tiles.beside(items.select("item_id", "item_bias"), "item_id"),
        "excess - n * item_bias",
    )
    return users.selectExpr(
        "'user' AS level",
        "user_id AS id",
        "n_ratings",
        f"{global_mean}D + bias AS adjusted_avg",
    ).union(
        items.selectExpr(
            "'item'", "item_id", "n_item_ratings", f"{global_mean}D + item_bias"
        )
    )
