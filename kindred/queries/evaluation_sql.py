"""DuckDB SQL reference implementations of the exact queries in `kindred.queries.evaluation`."""

from kindred.queries import sql_parts as sql
from kindred.queries.sql_parts import LOG, TEST, TRAIN

_SIMPLE_PREDICTIONS = sql.simple_predictions(TRAIN, TEST)
_MAE_AGGREGATES = "avg(abs(rating - baseline_prediction)) AS baseline_mae, avg(abs(rating - knn_prediction)) AS knn_mae"


def _with_knn(targets: str) -> str:
    knn_query = f"(SELECT *, prediction AS knn_prediction FROM {sql.knn_predictions(TRAIN, targets, [200])})"
    return sql.simple_predictions(TRAIN, knn_query)


def _unpivot_by_model(table: str, *models: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}' AS model, user_id, item_id, rating, round({model}_prediction, 9) AS p FROM {table}"
        for model in models
    )


MEAN_ABSOLUTE_ERROR = (
    f"SELECT {sql.error_metrics('baseline_prediction')} FROM {_SIMPLE_PREDICTIONS}"
)

MODEL_LEADERBOARD = f"""
    SELECT model, mae, n_scored, n_targets, row_number() OVER (ORDER BY round(mae, 9) NULLS LAST, model) AS rank
    FROM (SELECT * FROM {sql.errors_by_model(_SIMPLE_PREDICTIONS, "model", [*sql.SIMPLE_MODELS, "popularity"])}
          UNION ALL BY NAME SELECT 'cosine' AS model, * FROM {sql.errors_by_k(TRAIN, TEST, sql.UNBOUNDED_K)}
          UNION ALL BY NAME SELECT 'knn' AS model, * FROM {sql.errors_by_k(TRAIN, TEST, [200])}
          UNION ALL BY NAME
              SELECT 'jaccard' AS model, * FROM {sql.errors_by_k(TRAIN, TEST, sql.UNBOUNDED_K, metric="jaccard")}
          UNION ALL BY NAME
              SELECT 'knn_with_self' AS model, * FROM {sql.errors_by_k(TRAIN, TEST, [30], with_self=True)})"""

KNN_MAE_BY_K = (
    f"SELECT * FROM {sql.errors_by_k(TRAIN, TEST, sql.K_VALUES, with_self=True)}"
)

KNN_GRID_SEARCH = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, k, mae, n_covered, n_scored
        FROM {sql.errors_by_k(TRAIN, TEST, sql.K_VALUES, metric=metric)}"""
    for metric in ("cosine", "jaccard")
)

POPULARITY_THRESHOLD_SWEEP = f"""
    SELECT threshold, avg(abs(rating - {sql.damp_by_popularity("baseline_prediction", "n_item", "threshold")})) AS mae,
        count(baseline_prediction) AS n_scored,
        (SELECT count(*) FROM (SELECT count(*) AS n FROM {TRAIN} GROUP BY item_id) WHERE n >= threshold)
            AS n_popular_items
    FROM (SELECT unnest([0, 5, 10, 25, 50, 100, 200, 400])::BIGINT AS threshold) LEFT JOIN {_SIMPLE_PREDICTIONS} ON true
    GROUP BY threshold"""

ERROR_BY_SEGMENT = f"""
    SELECT dimension, list_max([floor FOR floor IN [0, 1, 5, 20, 100, 400] IF floor <= n])::BIGINT AS min_ratings,
        count(*) AS n_targets, count(*) FILTER (n_user > 0) AS n_scored, {_MAE_AGGREGATES}
    FROM (SELECT *, unnest(['user', 'item']) AS dimension, unnest([n_user, n_item]) AS n FROM {_with_knn(TEST)})
    GROUP BY dimension, min_ratings"""

KNN_GAIN_OVER_BASELINE = f"""
    SELECT user_id, count(*) AS n_targets, {_MAE_AGGREGATES},
        CASE WHEN abs(baseline_mae - knn_mae) <= 0.000001 THEN 'tie'
             WHEN baseline_mae < knn_mae THEN 'baseline' ELSE 'knn' END AS winner
    FROM {_with_knn(TEST)} WHERE n_user > 0 GROUP BY user_id"""

PREDICTION_CALIBRATION = f"""
    WITH scored AS {_with_knn(TEST)}
    SELECT model, floor(2 * p)::BIGINT AS half_stars, count(*) AS n_scored, avg(p) AS avg_prediction,
        avg(rating) AS avg_rating, avg(abs(rating - p)) AS mae
    FROM ({_unpivot_by_model("scored", "baseline", "knn")}) WHERE p IS NOT NULL GROUP BY ALL"""

RANKING_QUALITY = f"""
    WITH kept AS (SELECT user_id, item_id, max(rating) AS rating FROM {TEST} GROUP BY ALL),
    scored AS (SELECT * FROM {_with_knn("kept")} WHERE n_user > 0 QUALIFY count(*) OVER (PARTITION BY user_id) > 5),
    placed AS (SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY p DESC, item_id) AS place,
                   row_number() OVER (PARTITION BY model, user_id ORDER BY rating DESC) AS best_place
               FROM ({_unpivot_by_model("scored", "item", "baseline", "popularity", "knn")})),
    by_user AS (SELECT model, user_id, count(*) FILTER (place <= 5 AND rating >= 4) / 5 AS share_liked,
                    sum(rating / log2(place + 1)) FILTER (place <= 5)
                        / sum(rating / log2(best_place + 1)) FILTER (best_place <= 5) AS gain
                FROM placed GROUP BY ALL)
    SELECT model, count(user_id) AS n_users, avg(share_liked) AS precision_at_5, avg(gain) AS ndcg_at_5
    FROM (SELECT unnest(['item', 'baseline', 'popularity', 'knn']) AS model) LEFT JOIN by_user USING (model)
    GROUP BY model"""


def _fold_errors(fold: int) -> str:
    train, test = (
        f"(SELECT * FROM {LOG} WHERE ((user_id::HUGEINT + item_id) % 5 + 5) % 5 {op} {fold})"
        for op in ("!=", "=")
    )
    errors = sql.errors_by_model(
        sql.simple_predictions(train, test), "method", sql.SIMPLE_MODELS
    )
    return f"SELECT {fold}::BIGINT AS fold, * FROM {errors}"


CROSS_VALIDATE_SIMPLE_MODELS = " UNION ALL ".join(map(_fold_errors, range(5)))

BACKTEST_BASELINE = f"""
    WITH dated AS (SELECT *, date_trunc('quarter', {sql.RATED_ON})::DATE AS quarter_start
                   FROM {LOG} WHERE rated_at IS NOT NULL),
    past AS (SELECT {{'id': user_id, 'q': cut}} AS user_id, {{'id': item_id, 'q': cut}} AS item_id, rating
             FROM dated JOIN (SELECT DISTINCT quarter_start AS cut FROM dated) ON quarter_start < cut),
    present AS (SELECT {{'id': user_id, 'q': quarter_start}} AS user_id,
                    {{'id': item_id, 'q': quarter_start}} AS item_id, rating, quarter_start FROM dated)
    SELECT quarter_start, {sql.error_metrics("baseline_prediction")}
    FROM {sql.simple_predictions("past", "present")} GROUP BY quarter_start"""
