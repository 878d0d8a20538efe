"""Building blocks of the DuckDB statements that the tests hold the queries against.

They spell out the definitions by brute force, with every user against every user and every item, so
they share none of the shortcuts that they check. Each returns a parenthesised subquery or an expression.
"""

from collections.abc import Sequence


def valid_ratings(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5)"


LOG = valid_ratings("ratings")
TRAIN = valid_ratings("train_ratings")
TEST = valid_ratings("test_ratings")
RATING_UPDATES = valid_ratings("(SELECT DISTINCT * FROM rating_updates)")
PREDICTION_REQUESTS = "(SELECT DISTINCT user_id, item_id FROM test_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"
RATED_ON = "make_timestamp(epoch_us(rated_at))::DATE"

SIMPLE_MODELS = ("global", "user", "item", "baseline")
K_VALUES = (10, 30, 50, 100, 200, 300, 400, 800, 943)
UNBOUNDED_K = (2**62,)


def union(*tables: str) -> str:
    return f"({' UNION ALL '.join(f'SELECT user_id, item_id, rating FROM {table}' for table in tables)})"


def split_lines(files: str, lines: str, key: str) -> str:
    """Each line with its file, its trimmed `fields`, their integer and decimal readings, and `n_lines`."""
    return rf"""(
        SELECT *, count(*) OVER (PARTITION BY {key}) AS n_lines,
            [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR f IN string_split(line_text, sep)] AS fields,
            [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS integers,
            [if(regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(f AS DOUBLE), NULL) FOR f IN fields] AS numbers
        FROM {lines} LEFT JOIN {files} USING ({key}))"""


REJECTION_CASES = """
    WHEN len(fields) < 3 THEN 'too_few_fields'
    WHEN integers[1] IS NULL OR integers[2] IS NULL THEN 'bad_id'
    WHEN numbers[3] IS NULL THEN 'bad_rating'
    WHEN numbers[3] NOT BETWEEN 1 AND 5 THEN 'out_of_range'"""

RATING_LINES = f"""(
    SELECT *, integers[1] AS user_id, integers[2] AS item_id, numbers[3] AS rating,
        CASE WHEN sep IS NULL THEN 'unknown_file'
             WHEN n_lines != expected_lines THEN 'line_count'
             {REJECTION_CASES} END AS reason
    FROM {split_lines("rating_files", "rating_lines", "file_id")})"""

FILE_RATINGS = f"(SELECT * FROM {RATING_LINES} WHERE reason IS NULL)"
IN_BOUNDS_RATINGS = f"""(
    SELECT * FROM {FILE_RATINGS} WHERE user_id BETWEEN 1 AND max_user_id AND item_id BETWEEN 1 AND max_item_id)"""

SHEET_ROWS = f"""(
    SELECT sheet_id, user_id, integers[1] AS item_id, nullif(fields[2], '') AS title, nullif(numbers[3], -1) AS rating
    FROM {split_lines("sheet_files", "sheet_lines", "sheet_id")}
    WHERE n_lines = expected_lines AND len(fields) >= 2 AND integers[1] IS NOT NULL
        AND (coalesce(fields[3], '') = '' OR numbers[3] = -1 OR numbers[3] BETWEEN 1 AND 5))"""


def filter_by_file_kind(ratings: str, kind: str) -> str:
    return (
        f"(SELECT user_id, item_id, rating FROM {ratings} WHERE file_kind = '{kind}')"
    )


def rating_profile(ratings: str) -> str:
    return f"""(
        SELECT level, count(*) AS n_ids, overall AS global_avg, min(mean) AS min_avg, max(mean) AS max_avg,
            avg(mean) AS avg_of_avgs, avg(is_close::INT) AS ratio_close, bool_and(is_close) AS all_close
        FROM (SELECT level, overall, avg(rating) AS mean, round(abs(mean - overall), 9) <= 0.5 AS is_close
              FROM (SELECT unnest(['user', 'item']) AS level, unnest([user_id, item_id]) AS id, rating, overall
                    FROM (SELECT *, avg(rating) OVER () AS overall FROM {ratings}))
              GROUP BY level, id, overall)
        GROUP BY level, overall)"""


def apply_deviation(mean: str, deviation: str) -> str:
    return f"({mean} + {deviation} * if({deviation} > 0, 5 - {mean}, {mean} - 1))"


def damp_by_popularity(prediction: str, n_ratings: str, threshold: str = "400") -> str:
    return f"(1 + ({prediction} - 1) / (1 + exp({threshold} - {n_ratings})))"


def deviations(ratings: str) -> str:
    return f"""(
        SELECT *, CASE WHEN rating > user_avg THEN (rating - user_avg) / (5 - user_avg)
                       WHEN rating < user_avg THEN (rating - user_avg) / (user_avg - 1) ELSE 0 END AS deviation
        FROM (SELECT user_id, item_id, rating, count(*) OVER mine AS n_user_ratings,
                     if(min(rating) OVER mine = max(rating) OVER mine, rating, avg(rating) OVER mine) AS user_avg
              FROM {ratings} WINDOW mine AS (PARTITION BY user_id)))"""


def simple_predictions(train: str, targets: str) -> str:
    """The targets with their training counts and the predictions of the five simple models."""
    return f"""(
        WITH fitted AS {deviations(train)},
        by_user AS (SELECT DISTINCT user_id, user_avg, n_user_ratings FROM fitted),
        by_item AS (SELECT item_id, count(*) AS n, avg(rating) AS mean, avg(deviation) AS d FROM fitted GROUP BY ALL)
        SELECT t.*, coalesce(n_user_ratings, 0) AS n_user, coalesce(n, 0) AS n_item,
            overall AS global_prediction, user_avg AS user_prediction, coalesce(mean, overall) AS item_prediction,
            {apply_deviation("user_avg", "coalesce(d, 0)")} AS baseline_prediction,
            {damp_by_popularity("baseline_prediction", "n_item")} AS popularity_prediction
        FROM {targets} t LEFT JOIN by_user USING (user_id) LEFT JOIN by_item USING (item_id),
            (SELECT avg(rating) AS overall FROM fitted))"""


def vectors(ratings: str) -> str:
    kept = (
        f"(SELECT user_id, item_id, max(rating) AS rating FROM {ratings} GROUP BY ALL)"
    )
    return f"""(
        SELECT *, sqrt(sum(deviation * deviation) OVER (PARTITION BY user_id)) AS user_norm,
            if(user_norm > 0, deviation / user_norm, 0) AS weight
        FROM {deviations(kept)})"""


def all_pairs(left: str, right: str) -> str:
    """Every left user with every right user: `overlap`, `union_size`, `cosine` and `jaccard`."""
    return f"""(
        WITH l AS {vectors(left)}, r AS {vectors(right)},
        shared AS (SELECT l.user_id, r.user_id AS neighbor_id, count(*) AS n, sum(l.weight * r.weight) AS dot
                   FROM l JOIN r USING (item_id) GROUP BY ALL)
        SELECT user_id, neighbor_id, coalesce(n, 0) AS overlap, mine + theirs - overlap AS union_size,
            round(coalesce(dot, 0), 9) + 0 AS cosine, overlap / union_size AS jaccard
        FROM (SELECT DISTINCT user_id, n_user_ratings AS mine FROM l)
        CROSS JOIN (SELECT DISTINCT user_id AS neighbor_id, n_user_ratings AS theirs FROM r)
        LEFT JOIN shared USING (user_id, neighbor_id))"""


def rank_neighbors(
    train: str,
    metric: str = "cosine",
    with_self: bool = False,
    everyone: str | None = None,
) -> str:
    """Every user's `rank` of all users, or of all `neighbor_id`s in `everyone`; zero scores are then left out."""
    pairs = all_pairs(train, train)
    if everyone:
        pairs = f"""(SELECT * FROM (SELECT DISTINCT user_id FROM {train}) CROSS JOIN {everyone}
                     LEFT JOIN {pairs} USING (user_id, neighbor_id))"""
    similarity = (
        f"if(user_id = neighbor_id AND NOT {with_self}, 0, coalesce({metric}, 0))"
    )
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY {with_self} AND user_id = neighbor_id DESC, similarity DESC, neighbor_id
        ) AS rank
        FROM (SELECT user_id, neighbor_id, {similarity} AS similarity, overlap FROM {pairs})
        QUALIFY similarity != 0 OR ({with_self} AND user_id = neighbor_id))"""


def votes(train: str, targets: str, **ranking) -> str:
    """The training ratings of each distinct target's item by others with a similarity to its user."""
    return f"""(
        SELECT t.user_id, t.item_id, neighbor_id, rank, similarity, v.rating AS neighbor_rating, deviation
        FROM (SELECT DISTINCT user_id, item_id FROM {targets}) t
        JOIN {vectors(train)} v ON v.item_id = t.item_id AND v.user_id != t.user_id
        JOIN {rank_neighbors(train, **ranking)} p ON p.user_id = t.user_id AND p.neighbor_id = v.user_id)"""


def knn_predictions(train: str, targets: str, ks: Sequence[int], **ranking) -> str:
    """The targets once per `k`, with `n_neighbors`, `total_weight`, `deviation` and `prediction`."""
    return f"""(
        WITH sizes AS (SELECT unnest({list(ks)})::BIGINT AS k),
        tallies AS (
            SELECT user_id, item_id, k, count(*) AS n, sum(abs(similarity)) AS w, sum(similarity * deviation) AS total
            FROM {votes(train, targets, **ranking)} JOIN sizes ON rank <= k GROUP BY ALL)
        SELECT t.*, k, coalesce(n, 0) AS n_neighbors, coalesce(w, 0) AS total_weight,
            coalesce(total / w, 0) AS deviation, {apply_deviation("user_avg", "deviation")} AS prediction
        FROM {targets} t CROSS JOIN sizes LEFT JOIN tallies USING (user_id, item_id, k)
        LEFT JOIN (SELECT DISTINCT user_id, user_avg FROM {vectors(train)}) USING (user_id))"""


def error_metrics(prediction: str = "prediction") -> str:
    return f"avg(abs(rating - {prediction})) AS mae, count({prediction}) AS n_scored, count(rating) AS n_targets"


def errors_by_model(predicted: str, label: str, models: Sequence[str]) -> str:
    rows = (
        f"SELECT '{model}' AS {label}, {error_metrics(f'{model}_prediction')} FROM predicted"
        for model in models
    )
    return f"(WITH predicted AS {predicted} {' UNION ALL '.join(rows)})"


def errors_by_k(train: str, test: str, ks: Sequence[int], **ranking) -> str:
    return f"""(
        SELECT k, {error_metrics()}, count(*) FILTER (n_neighbors > 0) AS n_covered
        FROM (SELECT unnest({list(ks)})::BIGINT AS k) LEFT JOIN {knn_predictions(train, test, ks, **ranking)} USING (k)
        GROUP BY k)"""


def unrated_titles(ratings: str, users: str | None = None) -> str:
    """Every user with every titled movie that they have not rated."""
    return f"""(
        SELECT user_id, item_id, title FROM (SELECT DISTINCT user_id FROM {users or ratings}) CROSS JOIN movies
        ANTI JOIN {ratings} USING (user_id, item_id) WHERE title IS NOT NULL)"""


def top_five(
    predicted: str, prediction: str = "prediction", keys: str = "user_id"
) -> str:
    return f"""(
        SELECT {keys}, row_number() OVER (PARTITION BY {keys} ORDER BY round({prediction}, 9) DESC, item_id) AS rank,
            item_id, title, round({prediction}, 9) AS prediction
        FROM {predicted} WHERE {prediction} IS NOT NULL QUALIFY rank <= 5)"""
