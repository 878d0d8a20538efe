"""DuckDB reference SQL for the exact results of `kindred.queries.similarity`."""

from kindred.queries import sql_parts as sql
from kindred.queries.sql_parts import LOG, TEST, TRAIN

_PAIRS = sql.all_pairs(TRAIN, TRAIN)
_OVERLAPPING_PAIRS = f"{_PAIRS} WHERE overlap > 0 AND user_id < neighbor_id"
_SHEETS = sql.valid_ratings("personal_sheets")

CO_RATING_COUNTS = f"SELECT user_id, neighbor_id, overlap FROM {_OVERLAPPING_PAIRS}"

COSINE_SIMILARITY = f"SELECT user_id, neighbor_id, cosine AS similarity, overlap FROM {_OVERLAPPING_PAIRS}"

JACCARD_SIMILARITY = f"SELECT user_id, neighbor_id, jaccard AS similarity, overlap, union_size FROM {_OVERLAPPING_PAIRS}"

OVERLAP_HISTOGRAM = f"""
    SELECT overlap, count(*) AS n_pairs, count(*) FILTER (user_id = neighbor_id) AS n_self_pairs
    FROM {_PAIRS} GROUP BY overlap"""

OVERLAP_STATS = f"""
    SELECT min(overlap) AS overlap_min, max(overlap) AS overlap_max, avg(overlap) AS overlap_avg,
        stddev_pop(overlap) AS overlap_stddev
    FROM {_PAIRS}"""

SIMILARITY_STORAGE = f"""
    SELECT count(*) AS overlapping_pairs, 8 * count(*) AS storage_bytes FROM {_PAIRS} WHERE overlap > 0"""

LOG_OVERLAP_STATS = f"""
    SELECT min(overlap) AS overlap_min, max(overlap) AS overlap_max, avg(overlap) AS overlap_avg,
        stddev_pop(overlap) AS overlap_stddev, 8 * count(*) FILTER (overlap > 0) AS storage_bytes
    FROM {sql.all_pairs(LOG, LOG)}"""

SIMILARITY_PAIR_COUNTS = f"""
    SELECT n * n AS all_pairs, n * (SELECT count(DISTINCT user_id) FROM {TEST}) AS target_pairs
    FROM (SELECT count(DISTINCT user_id) AS n FROM {TRAIN})"""

KNN_STORAGE_BY_K = f"""
    SELECT k, 8 * n * least(k, n) AS storage_bytes
    FROM (SELECT unnest({list(sql.K_VALUES)})::BIGINT AS k), (SELECT count(DISTINCT user_id) AS n FROM {TRAIN})"""

NEAREST_NEIGHBORS = f"SELECT * FROM {sql.rank_neighbors(TRAIN)} WHERE rank <= 200"

NEAREST_NEIGHBORS_WITH_SELF = (
    f"SELECT * FROM {sql.rank_neighbors(TRAIN, with_self=True)} WHERE rank <= 943"
)

LOG_NEIGHBORS = (
    f"SELECT * FROM {sql.rank_neighbors(LOG)} WHERE rank <= 30 AND similarity > 0"
)

JACCARD_NEIGHBORS = (
    f"SELECT * FROM {sql.rank_neighbors(TRAIN, 'jaccard')} WHERE rank <= 30"
)

NEW_USER_NEIGHBORS = f"""
    SELECT user_id, neighbor_id, cosine AS similarity, overlap,
        row_number() OVER (PARTITION BY user_id ORDER BY cosine DESC, neighbor_id) AS rank
    FROM {sql.all_pairs(_SHEETS, TRAIN)} WHERE cosine > 0 AND user_id != neighbor_id QUALIFY rank <= 30"""

REFRESH_NEIGHBORS = f"""
    SELECT user_id, neighbor_id, new.similarity, new.rank, if(old.rank <= 30, old.rank, NULL) AS previous_rank
    FROM {sql.rank_neighbors(sql.union(TRAIN, _SHEETS))} new LEFT JOIN {sql.rank_neighbors(TRAIN)} old USING (user_id, neighbor_id)
    WHERE new.rank <= 30"""

SIMILAR_ITEM_SETS = f"""
    SELECT user_id, neighbor_id, overlap, jaccard AS similarity
    FROM {sql.all_pairs(LOG, LOG)} WHERE user_id < neighbor_id AND 2 * overlap >= union_size"""

USER_CLUSTERS = f"""
    WITH RECURSIVE closest AS (SELECT user_id, neighbor_id FROM {sql.rank_neighbors(TRAIN)} WHERE rank <= 3 AND similarity > 0),
    links AS (SELECT * FROM (SELECT * FROM closest INTERSECT SELECT neighbor_id, user_id FROM closest)),
    reached(user_id, member) AS (
        SELECT user_id, user_id FROM {TRAIN}
        UNION SELECT reached.user_id, neighbor_id FROM reached JOIN links ON links.user_id = member)
    SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id"""
