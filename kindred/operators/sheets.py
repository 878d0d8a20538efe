"""Extract ratings, candidate movies and titles from personal rating sheets."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.operators.ratings import PAIR_KEYS
from kindred.plans.joins import union_all
from kindred.sources.sheets import UNRATED

# Number of distinct movies a user is asked to rate before getting recommendations.
REQUIRED_RATINGS = 20


class SheetSplit(NamedTuple):
    """Rated sheet rows, distinct user-item pairs that only appear unrated, and rows with an invalid rating."""

    rated: DataFrame
    candidates: DataFrame
    bad: DataFrame


def split_rated_unrated(sheets: DataFrame, scale: Scale = FIVE_STARS) -> SheetSplit:
    """Split sheet rows into rated, unrated and invalid. A pair listed as both rated and unrated counts as rated."""
    rating = F.coalesce("rating", F.lit(UNRATED))
    is_rated = scale.contains(rating)
    is_unrated = rating == UNRATED
    valid_pairs = (
        sheets.filter(is_rated | is_unrated)
        .groupBy(PAIR_KEYS)
        .agg(F.bool_or(is_rated).alias("is_rated"))
    )
    return SheetSplit(
        rated=sheets.filter(is_rated),
        candidates=valid_pairs.filter("NOT is_rated").select(PAIR_KEYS),
        bad=sheets.filter(~is_rated & ~is_unrated),
    )


def sheet_readiness(
    split: SheetSplit, min_ratings: int = REQUIRED_RATINGS
) -> DataFrame:
    """Summarize each user's sheets and flag whether they rated at least `min_ratings` distinct movies."""
    rated = split.rated.groupBy(PAIR_KEYS).agg(
        F.sum("rating").alias("total"), F.count("*").alias("n_rows")
    )
    combined = union_all(
        [
            rated,
            split.candidates.selectExpr("user_id", "1 AS candidate"),
            split.bad.selectExpr("user_id", "1 AS bad"),
        ]
    )
    return combined.groupBy("user_id").agg(
        F.expr("count(n_rows) AS n_rated"),
        F.expr("count(candidate) AS n_candidates"),
        F.expr("count(bad) AS n_bad"),
        F.expr("sum(total) / sum(n_rows) AS avg_rating"),
        F.expr(f"count(n_rows) >= {min_ratings:d} AS is_ready"),
    )


def titled_candidates(sheets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the titled movies that users left unrated on their sheets and have not rated in `ratings`."""
    unrated = (
        sheets.filter("rating IS NULL AND title IS NOT NULL")
        .groupBy(PAIR_KEYS)
        .agg(F.min("title").alias("title"))
    )
    return unrated.join(ratings.select(PAIR_KEYS).distinct(), PAIR_KEYS, "left_anti")


def item_titles(sheets: DataFrame) -> DataFrame:
    """Return the most frequent spelling of each item's title, breaking ties lexicographically."""
    spellings = (
        sheets.filter("title IS NOT NULL")
        .groupBy("item_id", "title")
        .agg(F.count("*").alias("n_lines"))
    )
    return spellings.groupBy("item_id").agg(
        F.expr("min_by(title, struct(-n_lines, title)) AS title"),
        F.expr("count(*) AS n_spellings"),
        F.expr("sum(n_lines) AS n_lines"),
    )
