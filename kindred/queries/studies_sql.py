"""DuckDB reference SQL for `kindred.queries.studies`."""

from kindred.queries import sql_parts as sql
from kindred.queries.sql_parts import FILE_RATINGS, IN_BOUNDS_RATINGS, SHEET_ROWS

_TRAIN = sql.filter_by_file_kind("loaded", "train")
_TEST = sql.filter_by_file_kind("loaded", "test")
_SIMPLE_ERRORS = sql.errors_by_model(
    sql.simple_predictions(_TRAIN, _TEST), "method", sql.SIMPLE_MODELS
)
_BASELINE_MAE = f"(SELECT mae FROM {_SIMPLE_ERRORS} WHERE method = 'baseline')"
_N_USERS = f"(SELECT count(DISTINCT user_id) FROM {_TRAIN})"
_DECLARED_USERS = (
    "(SELECT unnest(range(1, max(max_user_id) + 1)) AS neighbor_id FROM rating_files)"
)

_WITH_SHEETS = f"""
    WITH sheets AS {SHEET_ROWS},
    known AS {sql.union(FILE_RATINGS, sql.valid_ratings("sheets"))},
    candidates AS (SELECT user_id, item_id, min(title) AS title FROM sheets ANTI JOIN known USING (user_id, item_id)
                   WHERE rating IS NULL AND title IS NOT NULL GROUP BY ALL)"""

RATING_PROFILE = f"SELECT * FROM {sql.rating_profile(FILE_RATINGS)}"

COMPARE_SIMPLE_MODELS = f"WITH loaded AS {FILE_RATINGS} SELECT * FROM {_SIMPLE_ERRORS}"

COMPARE_SIMILARITY_MODELS = f"""
    WITH loaded AS {FILE_RATINGS},
    maes AS (SELECT {_BASELINE_MAE} AS by_baseline,
                (SELECT mae FROM {sql.errors_by_k(_TRAIN, _TEST, sql.UNBOUNDED_K)}) AS by_cosine,
                (SELECT mae FROM {sql.errors_by_k(_TRAIN, _TEST, sql.UNBOUNDED_K, metric="jaccard")}) AS by_jaccard)
    SELECT round(by_baseline, 4) AS baseline_mae, round(by_cosine, 4) AS cosine_mae,
        round(by_jaccard, 4) AS jaccard_mae, round(by_cosine - by_baseline, 4) AS cosine_minus_baseline,
        round(by_jaccard - by_cosine, 4) AS jaccard_minus_cosine, pairs.*
    FROM maes, (
        SELECT count(*) AS all_pairs, {_N_USERS} * (SELECT count(DISTINCT user_id) FROM {_TEST}) AS target_pairs,
            min(overlap) AS overlap_min, max(overlap) AS overlap_max, round(avg(overlap), 4) AS overlap_avg,
            round(stddev_pop(overlap), 4) AS overlap_stddev, 8 * count(*) FILTER (overlap > 0) AS storage_bytes
        FROM {sql.all_pairs(_TRAIN, _TRAIN)}) pairs"""

SELECT_K = f"""
    WITH loaded AS {FILE_RATINGS},
    rounded AS (SELECT k, round(mae, 4) AS mae, round({_BASELINE_MAE}, 4) AS baseline_mae
                FROM {sql.errors_by_k(_TRAIN, _TEST, sql.K_VALUES, with_self=True)}),
    margins AS (SELECT *, round(mae - baseline_mae, 4) AS margin FROM rounded)
    SELECT *, k IN (SELECT k FROM margins WHERE margin < 0 ORDER BY k LIMIT 1) AS is_lowest_k,
        k IN (SELECT k FROM margins WHERE margin < 0 ORDER BY margin DESC, k LIMIT 1) AS is_closest_k,
        8 * {_N_USERS} * least(k, {_N_USERS}) AS storage_bytes
    FROM margins"""

COMPARE_TO_REFERENCE_MAE = f"""
    WITH loaded AS {FILE_RATINGS},
    errors AS (
        SELECT *, avg(error) OVER (PARTITION BY model) AS mean FROM (
            SELECT 'baseline' AS model, user_id, abs(rating - baseline_prediction) AS error
            FROM {sql.simple_predictions(_TRAIN, _TEST)}
            UNION ALL SELECT 'cosine', user_id, abs(rating - prediction)
            FROM {sql.knn_predictions(_TRAIN, _TEST, sql.UNBOUNDED_K)}
            UNION ALL SELECT 'knn_' || k, user_id, abs(rating - prediction)
            FROM {sql.knn_predictions(_TRAIN, _TEST, sql.K_VALUES, with_self=True)})),
    users AS (SELECT model, user_id, mean, count(*) AS targets, count(error) AS scored, sum(error - mean) AS excess
              FROM errors GROUP BY ALL),
    models AS (SELECT model, mean, sum(targets)::BIGINT AS targets, sum(scored)::BIGINT AS scored,
                      sqrt(sum(excess * excess)) / sum(scored) AS spread FROM users GROUP BY ALL)
    SELECT model, coalesce(targets, 0) AS n_targets, coalesce(scored, 0) AS n_scored, round(mean, 4) AS mae,
        round(mean * scored / targets, 4) AS mae_all_targets, round(mean - 0.7669, 4) AS margin,
        round(spread, 4) AS std_error,
        CASE WHEN mean - 0.7669 < -1.96 * spread THEN 'better' WHEN mean - 0.7669 > 1.96 * spread THEN 'worse'
             WHEN mean IS NOT NULL THEN 'unclear' END AS verdict
    FROM (SELECT unnest({["baseline", "cosine", *(f"knn_{k}" for k in sql.K_VALUES)]}) AS model)
    LEFT JOIN models USING (model)"""

EVALUATE_KNN = f"""
    WITH loaded AS {IN_BOUNDS_RATINGS}
    SELECT k, round(mae, 4) AS mae, n_scored, n_targets
    FROM {sql.errors_by_k(_TRAIN, _TEST, [100, 200], everyone=_DECLARED_USERS)}"""

RECOMMEND_BASELINE_POPULAR = f"""
    {_WITH_SHEETS}, scored AS {sql.simple_predictions("known", "candidates")},
    stacked AS (SELECT *, 'baseline' AS model, baseline_prediction AS score FROM scored
                UNION ALL SELECT *, 'popular', popularity_prediction FROM scored)
    SELECT * FROM {sql.top_five("stacked", "score", "user_id, model")}"""

RECOMMEND_KNN = f"""
    {_WITH_SHEETS}, scored AS {sql.knn_predictions("known", "candidates", [30, 300], with_self=True)}
    SELECT * FROM {sql.top_five("scored", keys="user_id, k")}"""

RECOMMEND_FROM_INDEX = RECOMMEND_KNN

RECOMMENDATION_AGREEMENT = f"""
    WITH lists AS ({RECOMMEND_KNN})
    SELECT user_id, count(DISTINCT few.item_id) AS n_items,
        count(*) FILTER (few.item_id = many.item_id) AS n_common,
        count(*) FILTER (few.item_id = many.item_id AND few.rank = many.rank) AS n_same_rank,
        avg(few.prediction) AS avg_prediction_30, avg(many.prediction) AS avg_prediction_300
    FROM lists few JOIN lists many USING (user_id) WHERE few.k = 30 AND many.k = 300 GROUP BY user_id"""
