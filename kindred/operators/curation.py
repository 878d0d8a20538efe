"""Build evaluation datasets from the rating log. All `ratings` inputs are assumed to be valid."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.text import trim_field
from kindred.operators.ratings import PAIR_KEYS, get_latest_ratings
from kindred.plans.joins import filter_by_keys, skew_join, union_all
from kindred.plans.ranking import number_rows, running_sums, running_totals
from kindred.plans.scratch import iterate, materialize, measured

LOG_COLUMNS = [*PAIR_KEYS, "rating", "rated_at"]

# One in this many of a user's ratings is held out.
TEST_EVERY = 5

# Minimum ratings per user or item in the dense core, and the default number of starter items.
CORE_MINIMUM, SHEET_LENGTH = 20, 20

PICK_SCHEMA = pa.schema(
    dict.fromkeys(
        ["rank", "item_id", "n_raters", "n_new_users", "n_reached"], pa.int64()
    )
)


def split_by_time(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per pair, with `file_kind` 'test' for each user's most recent fifth, else 'train'."""
    latest = get_latest_ratings(ratings).withColumn("one", F.lit(1))
    split_expr = f"if(group_total - running_total < group_total DIV {TEST_EVERY}, 'test', 'train') AS file_kind"
    return running_totals(
        latest, ["user_id"], ["rated_at", "item_id"], "one"
    ).selectExpr(*PAIR_KEYS, "rating", split_expr)


def assign_sequential_ids(ratings: DataFrame, entity: str) -> DataFrame:
    """Map the ids of `entity`, in ascending order, to a consecutive `user_no` or `item_no` starting at 1."""
    numbered, _ = number_rows(
        ratings.select(f"{entity}_id").distinct().orderBy(f"{entity}_id")
    )
    return numbered.selectExpr(f"{entity}_id", f"position + 1 AS {entity}_no")


@dataclass(frozen=True)
class MergedMovies:
    """Deduplicated movies. `ids` maps each `item_id` to the canonical `merged_id` used by `catalogue` and `ratings`."""

    ids: DataFrame
    catalogue: DataFrame
    ratings: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, titles: DataFrame) -> "MergedMovies":
        """Merge items whose titles differ only in case and whitespace, keeping each user's latest rating per group."""
        keyed = titles.select("item_id", "title", _title_key().alias("key"))
        canonical_ids = keyed.groupBy("key").agg(F.expr("min(item_id) AS first_id"))
        id_mapping = skew_join(keyed, canonical_ids, "key", "left")
        id_mapping = materialize(
            id_mapping.selectExpr(
                "item_id", "nvl(first_id, item_id) AS merged_id", "title"
            )
        )
        unmatched = (
            ratings.select("item_id")
            .distinct()
            .join(id_mapping, "item_id", "left_anti")
        )
        remapped = skew_join(
            ratings, id_mapping.filter("item_id != merged_id"), "item_id", "left"
        )
        return cls(
            id_mapping.drop("title").union(unmatched.select("item_id", "item_id")),
            id_mapping.filter("item_id = merged_id").select("item_id", "title"),
            get_latest_ratings(
                remapped.withColumn("item_id", F.expr("nvl(merged_id, item_id)"))
            ).select(LOG_COLUMNS),
        )

    def summary(self) -> DataFrame:
        """Return each item with its merged group's `n_ids`, `title`, rating count and mean rating."""
        parts = [
            self.ids.selectExpr("merged_id AS item_id", "1 AS is_id"),
            self.ratings,
        ]
        agg_exprs = (
            "count(is_id) AS n_ids",
            "count(rating) AS n_ratings",
            "avg(rating) AS avg_rating",
        )
        groups = (
            union_all(parts)
            .groupBy("item_id")
            .agg(*map(F.expr, agg_exprs))
            .join(self.catalogue, "item_id", "left")
        )
        return skew_join(
            self.ids, groups.withColumnRenamed("item_id", "merged_id"), "merged_id"
        ).select("item_id", "merged_id", "n_ids", "title", "n_ratings", "avg_rating")


def find_dense_core(
    ratings: DataFrame, min_items: int = CORE_MINIMUM, min_raters: int = CORE_MINIMUM
) -> DataFrame:
    """Filter ratings to the k-core, where each user has at least `min_items` items and each item `min_raters` raters.

    A node's `slack` is its degree minus the required minimum. Nodes with negative slack are removed, lowering
    their neighbours' slack, until convergence. The user-item pairs are materialized once, and each iteration
    looks up only the pairs of the nodes it removes.
    """
    pairs = materialize(ratings.select(PAIR_KEYS).distinct())
    endpoints = pairs.selectExpr(
        "stack(2, true, user_id, false, item_id) AS (is_user, id)"
    )
    slack = F.expr(f"count(*) - if(is_user, {min_items:d}, {min_raters:d}) AS slack")

    def select_ids(nodes: DataFrame, entity: str) -> DataFrame:
        return nodes.filter(f"is_user = {entity == 'user'}").selectExpr(
            f"id AS {entity}_id"
        )

    def prune_nodes(nodes: DataFrame) -> DataFrame | None:
        removed = nodes.filter("slack < 0")
        if removed.isEmpty():
            return None
        items = filter_by_keys(
            pairs, select_ids(removed, "user"), "user_id"
        ).selectExpr("false AS is_user", "item_id AS id")
        users = filter_by_keys(
            pairs, select_ids(removed, "item"), "item_id"
        ).selectExpr("true", "user_id")
        decrements = items.union(users).groupBy(items.columns).count()
        remaining = nodes.filter("slack >= 0").join(decrements, items.columns, "left")
        return remaining.selectExpr(*items.columns, "slack - nvl(count, 0) AS slack")

    core = iterate(endpoints.groupBy("is_user", "id").agg(slack), prune_nodes)
    core_user_ratings = skew_join(
        ratings, select_ids(core, "user"), "user_id", "left_semi"
    )
    return skew_join(
        core_user_ratings, select_ids(core, "item"), "item_id", "left_semi"
    ).select(ratings.columns)


def select_starter_items(
    ratings: DataFrame, titles: DataFrame, max_items: int = SHEET_LENGTH
) -> DataFrame:
    """Select titled items by greedy maximum coverage: each `rank` goes to the item with the most uncovered raters.

    Ties go to the item with more raters, then to the smaller id. Each selection removes its raters from the
    materialized pairs, so little remains to aggregate after the most popular items.
    """
    titled = titles.filter(trim_field(F.col("title")) != "").select("item_id", "title")
    pairs = materialize(
        skew_join(
            ratings.select(PAIR_KEYS).distinct(),
            titled.select("item_id"),
            "item_id",
            "left_semi",
        )
    )
    candidates, stats = measured(
        pairs.groupBy("item_id").agg(F.expr("count(*) AS n_raters")), "count(*) AS n"
    )
    selected: list[dict] = []

    def select_next(uncovered_pairs: DataFrame) -> DataFrame | None:
        n_needed = min(max_items, stats["n"]) - len(selected)
        if n_needed <= 0:
            return None
        gains = uncovered_pairs.groupBy("item_id").agg(
            F.expr("count(*) AS n_new_users")
        )
        remaining = candidates.filter(
            ~F.col("item_id").isin([row["item_id"] for row in selected])
        )
        order = F.desc("n_new_users"), F.desc("n_raters"), "item_id"
        top_items = (
            remaining.join(gains, "item_id", "left")
            .fillna(0)
            .orderBy(*order)
            .take(n_needed)
        )
        # Once all raters are covered, the ranking cannot change, so select the rest in one step.
        for row in top_items[:1] if top_items[0].n_new_users else top_items:
            n_covered = row.n_new_users + (selected[-1]["n_reached"] if selected else 0)
            selected.append(
                row.asDict() | {"rank": len(selected) + 1, "n_reached": n_covered}
            )
        covered_users = uncovered_pairs.filter(
            F.col("item_id") == top_items[0].item_id
        ).select("user_id")
        return skew_join(uncovered_pairs, covered_users, "user_id", "left_anti")

    iterate(pairs, select_next)
    n_users = ratings.select("user_id").distinct().count()
    starter_items = ratings.sparkSession.createDataFrame(
        pa.Table.from_pylist(selected, PICK_SCHEMA)
    )
    return titled.join(F.broadcast(starter_items), "item_id").selectExpr(
        "rank",
        "item_id",
        "title",
        "n_raters",
        "n_new_users",
        f"n_reached / {max(n_users, 1)} AS reached_share",
    )


def point_in_time_means(ratings: DataFrame) -> DataFrame:
    """Return each timestamped rating with the global, user and item count and mean of strictly earlier ratings."""
    timestamped = ratings.filter("rated_at IS NOT NULL").select(LOG_COLUMNS)
    stacked = timestamped.selectExpr(
        "stack(3, 0, 0L, 1, user_id, 2, item_id) AS (level, id)", "rated_at", "rating"
    )
    totals = stacked.groupBy("level", "id", "rated_at").agg(
        F.expr("count(*) AS n"), F.expr("sum(rating) AS stars")
    )
    cumulative = running_sums(
        materialize(totals), ["level", "id"], ["rated_at"], ["n", "stars"]
    )
    prior_stats = (
        "n_so_far - n AS n",
        "try_divide(stars_so_far - stars, n_so_far - n) AS mean",
    )
    prior_stats = materialize(
        cumulative.selectExpr("level", "id", "rated_at", *prior_stats)
    )

    enriched = timestamped.withColumn("global_id", F.lit(0).cast("long"))
    for level, (scope, count_prefix) in enumerate(
        {"global": "n", "user": "n_user", "item": "n_item"}.items()
    ):
        join_keys = [f"{scope}_id", "rated_at"]
        stat_cols = [f"{count_prefix}_before", f"{scope}_avg"]
        level_stats = (
            prior_stats.filter(f"level = {level}")
            .drop("level")
            .toDF(*join_keys, *stat_cols)
        )
        enriched = skew_join(enriched, level_stats, join_keys).select(
            *enriched.columns, *stat_cols
        )
    return enriched.drop("global_id")


def _title_key() -> Column:
    """Return the normalized title key, or null for a blank title. The collation makes lowercasing locale-independent."""
    normalized = F.regexp_replace(trim_field(F.col("title")), r"[\x00-\x20]+", " ")
    return F.lower(F.collate(F.nullif(normalized, F.lit("")), "UNICODE")).cast("binary")
