"""DuckDB reference SQL for `kindred.queries.ingest`."""

from kindred.queries import sql_parts as sql
from kindred.queries.sql_parts import (
    RATING_UPDATES,
    FILE_RATINGS,
    LOG,
    RATING_LINES,
    IN_BOUNDS_RATINGS,
    SHEET_ROWS,
    TRAIN,
    valid_ratings,
)

READ_RATINGS = (
    f"SELECT file_id, file_kind, user_id, item_id, rating FROM {FILE_RATINGS}"
)

_TABBED_FILES = "(SELECT DISTINCT file_id, chr(9) AS sep FROM rating_lines)"
_TABBED_LINES = r"""(
    SELECT file_id, line_no, regexp_replace(line_text, '[\t ,;:]+', chr(9), 'g') AS line_text FROM rating_lines)"""

LOAD_RATINGS_STRICT = f"""
    WITH parsed AS (SELECT *, CASE {sql.REJECTION_CASES} END AS reason
                    FROM {sql.split_lines(_TABBED_FILES, _TABBED_LINES, "file_id")}),
    arrived AS (SELECT file_id, count(*) AS n, count(reason) AS n_bad, avg(numbers[3]) AS mean,
                       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, arg_min(reason, line_no) AS fault
                FROM parsed GROUP BY file_id)
    SELECT file_id,
        CASE WHEN sep IS NULL THEN 'unknown_file' WHEN fault IS NOT NULL THEN fault
             WHEN coalesce(n, 0) != expected_lines THEN 'line_count' ELSE 'loaded' END AS status,
        coalesce(n_bad, 0) AS n_bad, first_bad_line, if(status = 'loaded', coalesce(n, 0), 0) AS n_loaded,
        if(status = 'loaded', mean, NULL) AS avg_rating
    FROM rating_files FULL JOIN arrived USING (file_id)"""

REJECTED_RATING_LINES = (
    f"SELECT file_id, line_text, reason FROM {RATING_LINES} WHERE reason IS NOT NULL"
)

CHECK_ROW_COUNT = """
    WITH declared AS (SELECT 'ratings' AS source, file_id, expected_lines FROM rating_files
                      UNION ALL SELECT 'sheet', sheet_id, expected_lines FROM sheet_files),
    arrived AS (SELECT 'ratings' AS source, file_id, count(*) AS n FROM rating_lines GROUP BY ALL
                UNION ALL SELECT 'sheet', sheet_id, count(*) FROM sheet_lines GROUP BY ALL)
    SELECT source, file_id, expected_lines, coalesce(n, 0) AS n_lines,
        CASE WHEN expected_lines IS NULL THEN 'unlisted' WHEN n_lines = expected_lines THEN 'ok'
             WHEN n_lines = 0 THEN 'missing' WHEN n_lines < expected_lines THEN 'short' ELSE 'long' END AS status
    FROM declared FULL JOIN arrived USING (source, file_id)"""

READ_PERSONAL_RATINGS = f"SELECT * FROM {SHEET_ROWS}"

READ_ITEM_TITLES = f"""
    SELECT item_id, first(title ORDER BY n DESC, title) AS title, count(*) AS n_spellings, sum(n)::BIGINT AS n_lines
    FROM (SELECT item_id, title, count(*) AS n FROM {SHEET_ROWS} WHERE title IS NOT NULL GROUP BY ALL)
    GROUP BY item_id"""

RATING_MATRIX = f"""
    SELECT file_kind, user_id - 1 AS row_index, item_id - 1 AS col_index,
        sum(rating) AS cell_value, count(*) AS n_ratings
    FROM {IN_BOUNDS_RATINGS} GROUP BY ALL"""

SPLIT_RATED_UNRATED = """
    SELECT user_id, count(DISTINCT item_id) FILTER (kind = 'rated') AS n_rated,
        count(DISTINCT item_id) FILTER (kind != 'bad') - n_rated AS n_candidates,
        count(*) FILTER (kind = 'bad') AS n_bad, avg(rating) FILTER (kind = 'rated') AS avg_rating,
        n_rated >= 20 AS is_ready
    FROM (SELECT *, CASE WHEN rating BETWEEN 1 AND 5 THEN 'rated'
                         WHEN rating IS NULL OR rating = -1 THEN 'unrated' ELSE 'bad' END AS kind
          FROM personal_sheets)
    GROUP BY user_id"""

APPEND_RATINGS = f"""
    SELECT user_id, item_id, rating, 'train' AS source FROM {TRAIN}
    UNION ALL SELECT user_id, item_id, rating, 'personal' FROM {valid_ratings("personal_sheets")}"""

UPSERT_RATINGS = f"""
    SELECT user_id, item_id, rating, rated_at,
        CASE WHEN is_logged THEN 'unchanged'
             WHEN bool_or(is_logged) OVER (PARTITION BY user_id, item_id) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (SELECT user_id, item_id, rating, rated_at, true AS is_logged FROM {LOG}
          UNION ALL SELECT user_id, item_id, rating, rated_at, false FROM {RATING_UPDATES})
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC, is_logged DESC) = 1"""

_REMAINING_RATINGS = (
    f"(SELECT * FROM {TRAIN} ANTI JOIN personal_sheets USING (user_id))"
)

ERASE_USERS = f"""
    SELECT 'neighbor' AS part, user_id AS id, rank, neighbor_id, similarity AS value
    FROM {sql.rank_neighbors(_REMAINING_RATINGS)} WHERE rank <= 100
    UNION ALL SELECT 'user', user_id, 0, NULL, round(avg(rating), 9) FROM {_REMAINING_RATINGS} GROUP BY user_id
    UNION ALL SELECT 'item', item_id, 0, NULL, round(avg(deviation), 9)
    FROM {sql.deviations(_REMAINING_RATINGS)} GROUP BY item_id"""
