"""DuckDB SQL reference implementations of `kindred.queries.curation`."""

from kindred.queries.sql_parts import LOG

_LATEST_FIRST = "ORDER BY rated_at DESC NULLS LAST, rating DESC"

EXPORT_RATING_FILES = f"""
    SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) AS user_no,
        dense_rank() OVER (ORDER BY item_id) AS item_no, rating,
        if(row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id DESC)
           <= count(*) OVER (PARTITION BY user_id) // 5, 'test', 'train') AS file_kind
    FROM (SELECT * FROM {LOG} QUALIFY row_number() OVER (PARTITION BY user_id, item_id {_LATEST_FIRST}) = 1)"""

# DuckDB lowercases character by character, so the dotted capital I and the final sigma are replaced explicitly first.
MERGE_DUPLICATE_MOVIES = rf"""
    WITH spaced AS (
        SELECT item_id, nullif(trim(regexp_replace(title, '[\x00-\x20]+', ' ', 'g'), ' '), '') AS name
        FROM movies FULL JOIN (SELECT DISTINCT item_id FROM {LOG}) USING (item_id)),
    ids AS (
        SELECT item_id, min(item_id) OVER same AS merged_id, count(*) OVER same AS n_ids FROM spaced
        WINDOW same AS (PARTITION BY if(name IS NULL, item_id, NULL),
            lower(regexp_replace(replace(name, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')))),
    kept AS (
        SELECT merged_id, first(rating {_LATEST_FIRST}) AS rating FROM {LOG} JOIN ids USING (item_id)
        GROUP BY merged_id, user_id)
    SELECT ids.*, title, count(rating) AS n_ratings, avg(rating) AS avg_rating
    FROM ids LEFT JOIN kept USING (merged_id) LEFT JOIN movies ON movies.item_id = merged_id GROUP BY ALL"""

DENSE_RATING_CORE = f"""
    WITH RECURSIVE steps(step, user_id, item_id, stays, is_last) AS (
        SELECT DISTINCT 0, user_id, item_id, true, false FROM {LOG}
        UNION ALL
        SELECT step + 1, user_id, item_id, is_dense, bool_and(is_dense) OVER ()
        FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id),
                              count(*) OVER (PARTITION BY item_id)) >= 20 AS is_dense
              FROM steps WHERE stays AND NOT is_last))
    SELECT user_id, item_id, rating, rated_at
    FROM {LOG} SEMI JOIN (FROM steps WHERE is_last) USING (user_id, item_id)"""

BUILD_STARTER_SHEET = rf"""
    WITH RECURSIVE candidates AS MATERIALIZED (
        SELECT item_id, title, list(DISTINCT user_id) AS raters FROM {LOG} JOIN movies USING (item_id)
        WHERE regexp_matches(title, '[^\x00-\x20]') GROUP BY ALL),
    picks(rank, picked, reached, n_new_users) AS (
        SELECT 0::BIGINT, []::BIGINT[], []::BIGINT[], 0::BIGINT
        UNION ALL
        SELECT rank + 1, list_append(picked, item_id), list_distinct(reached || raters) AS wider,
            len(wider) - len(reached)
        FROM picks, candidates WHERE rank < 20 AND NOT list_contains(picked, item_id)
        QUALIFY row_number() OVER (ORDER BY len(wider) DESC, len(raters) DESC, item_id) = 1)
    SELECT rank, item_id, title, len(raters) AS n_raters, n_new_users,
        len(reached) / (SELECT count(DISTINCT user_id) FROM {LOG}) AS reached_share
    FROM picks JOIN candidates ON item_id = picked[-1]"""

_PRECEDING_WINDOW = (
    "ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_MEANS = f"""
    SELECT user_id, item_id, rating, rated_at, count(*) OVER past AS n_before, avg(rating) OVER past AS global_avg,
        count(*) OVER of_user AS n_user_before, avg(rating) OVER of_user AS user_avg,
        count(*) OVER of_item AS n_item_before, avg(rating) OVER of_item AS item_avg
    FROM {LOG} WHERE rated_at IS NOT NULL
    WINDOW past AS ({_PRECEDING_WINDOW}), of_user AS (PARTITION BY user_id {_PRECEDING_WINDOW}),
        of_item AS (PARTITION BY item_id {_PRECEDING_WINDOW})"""
