"""DuckDB reference SQL for `kindred.queries.statistics`."""

from kindred.queries import sql_parts as sql
from kindred.queries.sql_parts import LOG

_AVERAGE_STATS = f"""
    count(*) AS n_ratings, avg(rating) AS avg_rating,
    round(abs(avg(rating) - any_value(overall)), 9) AS distance, distance <= 0.5 AS is_close
    FROM (SELECT *, avg(rating) OVER () AS overall FROM {LOG})"""

GLOBAL_AVERAGE = f"SELECT count(*) AS n_ratings, avg(rating) AS avg_rating FROM {LOG}"

SUMMARY_STATS = f"""
    SELECT measure, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value, avg(x) AS avg_value,
        stddev_pop(x) AS stddev_value
    FROM (SELECT unnest(['rating', 'ratings_per_user', 'ratings_per_item', 'user_avg', 'item_avg']) AS measure)
    LEFT JOIN (
        SELECT 'rating' AS measure, rating AS x FROM {LOG}
        UNION ALL SELECT 'ratings_per_user', count(*) FROM {LOG} GROUP BY user_id
        UNION ALL SELECT 'ratings_per_item', count(*) FROM {LOG} GROUP BY item_id
        UNION ALL SELECT 'user_avg', avg(rating) FROM {LOG} GROUP BY user_id
        UNION ALL SELECT 'item_avg', avg(rating) FROM {LOG} GROUP BY item_id) USING (measure)
    GROUP BY measure"""

AVERAGE_SUMMARY = f"SELECT * FROM {sql.rating_profile(LOG)}"

USER_AVERAGES = f"SELECT user_id, {_AVERAGE_STATS} GROUP BY user_id"

ITEM_AVERAGES = f"SELECT item_id, title, {_AVERAGE_STATS} LEFT JOIN movies USING (item_id) GROUP BY item_id, title"

ITEM_POPULARITY = f"""
    SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, 1 / (1 + exp(400 - n_ratings)) AS weight
    FROM {LOG} GROUP BY item_id"""

NORMALIZED_DEVIATIONS = f"""
    SELECT user_id, item_id, rating, user_avg, round(deviation, 9) AS deviation FROM {sql.deviations(LOG)}"""

ITEM_DEVIATIONS = f"""
    SELECT item_id, count(*) AS n_ratings, round(avg(deviation), 9) AS avg_deviation
    FROM {sql.deviations(LOG)} GROUP BY item_id"""

USER_NORMS = f"""
    SELECT DISTINCT user_id, n_user_ratings AS n_items, user_avg, round(user_norm, 9) AS user_norm
    FROM {sql.vectors(LOG)}"""

UNIT_DEVIATIONS = f"""
    SELECT user_id, item_id, round(deviation, 9) AS deviation, round(user_norm, 9) AS user_norm,
        round(weight, 9) AS weight
    FROM {sql.vectors(LOG)}"""

ITEMS_PER_USER = f"""
    SELECT user_id, list_sort(list(DISTINCT item_id)) AS item_ids, count(DISTINCT item_id) AS n_items
    FROM {LOG} GROUP BY user_id"""

USERS_PER_ITEM = f"""
    SELECT item_id, list_sort(list(DISTINCT user_id)) AS user_ids, count(DISTINCT user_id) AS n_users
    FROM {LOG} GROUP BY item_id"""

ITEMS_PER_USER_PAGES = f"""
    SELECT user_id, item_id >> 8 AS page, list_sort(list(DISTINCT item_id)) AS item_ids, len(item_ids) AS n_items
    FROM {LOG} GROUP BY user_id, page"""

USERS_PER_ITEM_PAGES = f"""
    SELECT item_id, user_id >> 8 AS page, list_sort(list(DISTINCT user_id)) AS user_ids, len(user_ids) AS n_users
    FROM {LOG} GROUP BY item_id, page"""

TRAIN_TEST_AUDIT = " UNION ALL ".join(f"""(
    WITH mine AS {sql.valid_ratings(f"{split}_ratings")}, theirs AS {sql.valid_ratings(f"{other_split}_ratings")}
    SELECT '{split}' AS dataset, (SELECT count(*) FROM {split}_ratings) AS n_rows,
        (SELECT count(*) FROM {split}_ratings) - count(*) AS n_invalid,
        count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
        count(DISTINCT (user_id, item_id)) AS n_pairs,
        (SELECT count(*) FROM (SELECT 1 FROM mine GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1))
            AS n_conflicting_pairs,
        (SELECT count(*) FROM (SELECT user_id FROM mine EXCEPT SELECT user_id FROM theirs)) AS n_only_users,
        (SELECT count(*) FROM (SELECT item_id FROM mine EXCEPT SELECT item_id FROM theirs)) AS n_only_items,
        (SELECT count(*) FROM (SELECT user_id, item_id FROM mine INTERSECT SELECT user_id, item_id FROM theirs))
            AS n_shared_pairs
    FROM mine)""" for split, other_split in (("train", "test"), ("test", "train")))
