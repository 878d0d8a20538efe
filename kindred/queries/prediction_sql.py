"""DuckDB reference SQL for the exact results of `kindred.queries.prediction`."""

from kindred.queries import sql_parts as sql
from kindred.queries.sql_parts import (
    RATING_UPDATES,
    LOG,
    PREDICTION_REQUESTS,
    TEST,
    TRAIN,
)

_SIMPLE_PREDICTIONS = sql.simple_predictions(TRAIN, TEST)
_SELECT_TEST_COLUMNS = "SELECT user_id, item_id, rating"

PREDICT_MEANS = f"{_SELECT_TEST_COLUMNS}, global_prediction, user_prediction, item_prediction FROM {_SIMPLE_PREDICTIONS}"

PREDICT_BASELINE = f"{_SELECT_TEST_COLUMNS}, baseline_prediction AS prediction FROM {_SIMPLE_PREDICTIONS}"

PREDICT_POPULARITY = f"{_SELECT_TEST_COLUMNS}, popularity_prediction AS prediction FROM {_SIMPLE_PREDICTIONS}"

PREDICT_COSINE = f"{_SELECT_TEST_COLUMNS}, prediction FROM {sql.knn_predictions(TRAIN, TEST, sql.UNBOUNDED_K)}"

PREDICT_JACCARD = f"{_SELECT_TEST_COLUMNS}, prediction FROM {sql.knn_predictions(TRAIN, TEST, sql.UNBOUNDED_K, metric='jaccard')}"

_UNRATED_HOT_ITEMS = f"""(
    SELECT user_id, item_id FROM (SELECT DISTINCT user_id FROM {LOG})
    CROSS JOIN (SELECT item_id FROM {LOG} GROUP BY item_id ORDER BY count(DISTINCT user_id) DESC, item_id LIMIT 3)
    ANTI JOIN {LOG} USING (user_id, item_id))"""

PREDICT_HITS = f"""
    SELECT user_id, item_id, c.prediction AS cosine_prediction, j.prediction AS jaccard_prediction
    FROM {sql.knn_predictions(LOG, _UNRATED_HOT_ITEMS, sql.UNBOUNDED_K)} c
    JOIN {sql.knn_predictions(LOG, _UNRATED_HOT_ITEMS, sql.UNBOUNDED_K, metric="jaccard")} j USING (user_id, item_id)"""

PREDICT_KNN_WITH_SELF = f"{_SELECT_TEST_COLUMNS}, prediction FROM {sql.knn_predictions(TRAIN, TEST, [30], with_self=True)}"

PREDICT_KNN = (
    f"{_SELECT_TEST_COLUMNS}, prediction FROM {sql.knn_predictions(TRAIN, TEST, [200])}"
)

NEIGHBOR_DEVIATIONS = f"""
    SELECT DISTINCT user_id, item_id, n_neighbors, total_weight, round(deviation, 9) AS deviation
    FROM {sql.knn_predictions(TRAIN, TEST, [100])}"""

EXPLAIN_KNN_PREDICTIONS = f"""
    SELECT user_id, item_id,
        row_number() OVER (PARTITION BY user_id, item_id ORDER BY abs(similarity) DESC, neighbor_id) AS rank,
        neighbor_id, similarity, neighbor_rating,
        abs(similarity) / sum(abs(similarity)) OVER (PARTITION BY user_id, item_id) AS weight_share
    FROM (SELECT * EXCLUDE (rank) FROM {sql.votes(TRAIN, TEST)} WHERE rank <= 200) QUALIFY rank <= 3"""

SCORE_FROM_STORED_MODEL = f"""
    SELECT user_id, item_id, baseline_prediction, prediction AS knn_prediction
    FROM {sql.simple_predictions(TRAIN, sql.knn_predictions(TRAIN, PREDICTION_REQUESTS, [100]))}"""

REFRESH_BASELINE_MODEL = f"""
    SELECT item_id, n_ratings, old_deviation, new_deviation
    FROM (SELECT item_id, count(*) AS n_ratings, round(avg(deviation), 9) AS new_deviation
          FROM {sql.deviations(sql.union(LOG, RATING_UPDATES))} GROUP BY item_id)
    LEFT JOIN (SELECT item_id, round(avg(deviation), 9) AS old_deviation
               FROM {sql.deviations(LOG)} GROUP BY item_id) USING (item_id)"""
