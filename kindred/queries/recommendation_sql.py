"""DuckDB reference SQL for the exact results of `kindred.queries.recommendation`."""

from kindred.queries import sql_parts as sql
from kindred.queries.sql_parts import LOG, PREDICTION_REQUESTS, TRAIN

_TITLED_REQUESTS = f"(SELECT * FROM {PREDICTION_REQUESTS} JOIN movies USING (item_id) WHERE title IS NOT NULL)"
_CATALOGUE_PREDICTIONS = sql.simple_predictions(LOG, sql.unrated_titles(LOG))

TOP_N_ITEMS = f"SELECT * FROM {sql.top_five(sql.simple_predictions(TRAIN, _TITLED_REQUESTS), 'baseline_prediction')}"

RECOMMEND_ALL_BASELINE = (
    f"SELECT * FROM {sql.top_five(_CATALOGUE_PREDICTIONS, 'baseline_prediction')}"
)

RECOMMEND_ALL_POPULAR = (
    f"SELECT * FROM {sql.top_five(_CATALOGUE_PREDICTIONS, 'popularity_prediction')}"
)

RECOMMEND_ALL_KNN = f"""
    SELECT * FROM {sql.top_five(sql.knn_predictions(TRAIN, sql.unrated_titles(TRAIN), [30], with_self=True))}"""

RECOMMENDATION_EXPOSURE = f"""
    SELECT model, item_id, n_lists, n_first, coalesce(n, 0) AS n_ratings,
        sum(n_lists) OVER (PARTITION BY model ORDER BY n_lists DESC, item_id)
            / sum(n_lists) OVER (PARTITION BY model) AS cumulative_share
    FROM (SELECT model, item_id, count(*) AS n_lists, count(*) FILTER (rank = 1) AS n_first
          FROM (SELECT 'baseline' AS model, * FROM ({RECOMMEND_ALL_BASELINE})
                UNION ALL SELECT 'popular', * FROM ({RECOMMEND_ALL_POPULAR}))
          GROUP BY ALL)
    LEFT JOIN (SELECT item_id, count(*) AS n FROM {LOG} GROUP BY ALL) USING (item_id)"""

SIMILAR_ITEMS = f"""
    WITH entries AS (SELECT user_id, item_id, deviation,
                            sqrt(sum(deviation * deviation) OVER (PARTITION BY item_id)) AS norm
                     FROM {sql.vectors(LOG)}),
    pairs AS (SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS overlap,
                     round(sum(a.deviation * b.deviation / a.norm / b.norm), 9) AS similarity
              FROM entries a JOIN entries b USING (user_id)
              WHERE a.item_id != b.item_id AND a.norm > 0 AND b.norm > 0 GROUP BY ALL)
    SELECT p.item_id, row_number() OVER (PARTITION BY p.item_id ORDER BY similarity DESC, similar_item_id) AS rank,
        similar_item_id, title, similarity, overlap
    FROM pairs p JOIN movies m ON m.item_id = similar_item_id
    WHERE similarity > 0 AND overlap >= 2 AND title IS NOT NULL QUALIFY rank <= 5"""
