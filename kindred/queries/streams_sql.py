"""DuckDB reference SQL for the final results of `kindred.queries.streams`, treating the stream as one batch."""

from kindred.queries import sql_parts as sql
from kindred.queries.sql_parts import RATING_UPDATES, LOG, RATING_LINES, TRAIN

_DATED_UPDATES = f"(SELECT *, {sql.RATED_ON} AS rated_on FROM {RATING_UPDATES} WHERE rated_at IS NOT NULL)"
_SCORING_REQUESTS = """(
    SELECT DISTINCT update_id, user_id, item_id FROM rating_updates
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""

FILE_PROGRESS = f"""
    SELECT file_id, n_lines, coalesce(n, 0) AS n_good, avg_rating,
        coalesce(n_lines = expected_lines, false) AS is_complete
    FROM (SELECT DISTINCT file_id, n_lines, expected_lines FROM {RATING_LINES})
    LEFT JOIN (SELECT file_id, count(*) AS n, avg(rating) AS avg_rating FROM {sql.valid_ratings(RATING_LINES)} GROUP BY ALL)
        USING (file_id)"""

LATEST_RATINGS = f"""
    SELECT user_id, item_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, item_id) AS n_updates FROM {RATING_UPDATES}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

RUNNING_AVERAGES = f"""
    SELECT level, id, count(rating) AS n_ratings, count(update_id) AS n_new, avg(rating) AS avg_rating
    FROM (SELECT *, unnest(['global', 'user', 'item']) AS level, unnest([0, user_id, item_id]) AS id
          FROM (SELECT * FROM {LOG} UNION ALL BY NAME SELECT * FROM {RATING_UPDATES})
          UNION ALL BY NAME SELECT 'global' AS level, 0 AS id)
    GROUP BY ALL"""

TRENDING_ITEMS = f"""
    SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, item_id) AS rank,
        item_id, n_ratings, avg_rating
    FROM (SELECT rated_on - age::INT AS window_start, item_id, count(*) AS n_ratings, avg(rating) AS avg_rating
          FROM {_DATED_UPDATES}, range(7) ages(age) GROUP BY ALL)
    QUALIFY rank <= 5"""

READY_USERS = f"""
    SELECT user_id, min(first_at) AS first_rated_at, list_sort(list(first_at))[20] AS ready_at, count(*) AS n_items
    FROM (SELECT user_id, item_id, min(rated_at) AS first_at FROM {_DATED_UPDATES} GROUP BY ALL)
    GROUP BY user_id HAVING count(*) >= 20"""

DAILY_BASELINE_ERROR = f"""
    SELECT rated_on, count(*) AS n_targets, count(*) FILTER (n_user = 0) AS n_new_user_rows,
        count(*) FILTER (n_item = 0) AS n_new_item_rows, avg(abs(rating - baseline_prediction)) AS mae
    FROM {sql.simple_predictions(LOG, _DATED_UPDATES)} GROUP BY rated_on"""

KNN_SCORES = f"SELECT update_id, user_id, item_id, prediction FROM {sql.knn_predictions(TRAIN, _SCORING_REQUESTS, [200])}"

CURRENT_RECOMMENDATIONS = f"""
    WITH everything AS {sql.union(LOG, RATING_UPDATES)},
    scored AS (SELECT *, {sql.apply_deviation("m", "coalesce(d, 0)")} AS prediction
               FROM {sql.unrated_titles("everything", RATING_UPDATES)}
               JOIN (SELECT user_id, avg(rating) AS m FROM everything GROUP BY ALL) USING (user_id)
               LEFT JOIN (SELECT item_id, avg(deviation) AS d FROM {sql.deviations(LOG)} GROUP BY ALL) USING (item_id))
    SELECT * FROM {sql.top_five("scored")}"""
