"""Filter, reshape and merge rating rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.plans.joins import lookup_join

PAIR_KEYS = ["user_id", "item_id"]
PAIR_KEYS_NOT_NULL = "user_id IS NOT NULL AND item_id IS NOT NULL"


def filter_valid_ratings(df: DataFrame, scale: Scale = FIVE_STARS) -> DataFrame:
    """Return rows with non-null ids and a rating within `scale`. Other operators expect only valid rows."""
    return df.filter(F.expr(PAIR_KEYS_NOT_NULL) & scale.contains(F.col("rating")))


def filter_invalid_ratings(df: DataFrame, scale: Scale = FIVE_STARS) -> DataFrame:
    """Return the rows rejected by `filter_valid_ratings`, with a `reason` column."""
    reason = (
        F.when(~F.expr(PAIR_KEYS_NOT_NULL), "missing_id")
        .when(F.expr("rating IS NULL"), "missing_rating")
        .when(~scale.contains(F.col("rating")), "out_of_range")
    )
    return df.withColumn("reason", reason).filter("reason IS NOT NULL")


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct combinations of `keys` without nulls, such as a table's users or the pairs to score."""
    return (
        df.select(keys)
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        .distinct()
    )


def deduplicate_by_max_rating(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and item, keeping the highest rating."""
    return ratings.groupBy(PAIR_KEYS).agg(F.expr("max(rating) AS rating"))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user and item, with the pair's input row count in `n_updates`.

    Rows are ordered by `rated_at`, with null treated as the oldest. Ties are broken by the highest rating.
    """
    latest = ratings.groupBy(PAIR_KEYS).agg(
        F.expr("max(struct(rated_at, rating)) AS latest"),
        F.expr("count(*) AS n_updates"),
    )
    return latest.select(*PAIR_KEYS, "latest.rating", "latest.rated_at", "n_updates")


def get_rating_upserts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows of `updates` to upsert into `current`. `outcome` is 'inserted' or 'updated'.

    A pair inserted by an earlier merge stays 'inserted', so that the outcome does not depend
    on how the updates were batched.
    """
    stored = current.selectExpr(
        *PAIR_KEYS, "struct(rated_at, rating) AS stored", "outcome"
    )
    return (
        lookup_join(get_latest_ratings(updates), stored, PAIR_KEYS)
        .filter("stored IS NULL OR struct(rated_at, rating) > stored")
        .selectExpr(
            *PAIR_KEYS,
            "rating",
            "rated_at",
            "if(outcome != 'inserted', 'updated', 'inserted') AS outcome",
        )
    )


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return a sparse, zero-indexed user-item matrix for each `file_kind`. Duplicate ratings are summed."""
    cells = ratings.selectExpr(
        "file_kind", "user_id - 1 AS row_index", "item_id - 1 AS col_index", "rating"
    )
    return cells.groupBy("file_kind", "row_index", "col_index").agg(
        F.sum("rating").alias("cell_value"), F.count("*").alias("n_ratings")
    )


def items_per_user(ratings: DataFrame, page_span: int | None = None) -> DataFrame:
    """Collect the sorted, distinct `item_ids` of each user. See `users_per_item` for `page_span`."""
    return _collect_id_sets(ratings, "user", "item", page_span)


def users_per_item(ratings: DataFrame, page_span: int | None = None) -> DataFrame:
    """Collect the sorted, distinct `user_ids` of each item.

    Each set must fit in a single row. For larger sets, pass `page_span` to get one row per `page`, a
    range of that many ids. Page 0 starts at id 0, and negative ids have negative pages.
    """
    return _collect_id_sets(ratings, "item", "user", page_span)


def _collect_id_sets(
    ratings: DataFrame, group: str, member: str, page_span: int | None
) -> DataFrame:
    floor_div_sql = (
        f"{member}_id DIV {page_span} - if({member}_id % {page_span} < 0, 1, 0)"
    )
    page_cols = [F.expr(f"{floor_div_sql} AS page")] if page_span else []
    # Deduplicate first, partitioned by pair, so that a group's task receives no more data than it outputs.
    id_sets = (
        ratings.select(PAIR_KEYS)
        .distinct()
        .groupBy(f"{group}_id", *page_cols)
        .agg(F.sort_array(F.collect_list(f"{member}_id")).alias(f"{member}_ids"))
    )
    return id_sets.withColumn(f"n_{member}s", F.size(f"{member}_ids").cast("long"))
