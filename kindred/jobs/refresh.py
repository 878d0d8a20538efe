"""Persisted models that are refreshed incrementally, with the same result as a full refit."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.rounding import round_score
from kindred.functions.scale import FIVE_STARS, Scale, normalize_rating
from kindred.jobs.provenance import claim_folder
from kindred.operators.baseline import item_deviations, user_means
from kindred.operators.ratings import (
    PAIR_KEYS,
    distinct_keys,
    deduplicate_by_max_rating,
    filter_valid_ratings,
)
from kindred.operators.similarity.neighbors import (
    NEIGHBOR_COLUMNS,
    nearest_neighbors,
    update_neighbors,
)
from kindred.operators.similarity.vectors import UserVectors, unit_deviations
from kindred.plans.joins import skew_join, union_all
from kindred.plans.scratch import materialize
from kindred.sources.tables import Table

FIRST_FIT = "fit"


class StoredBaseline:
    """Baseline model persisted under `folder`, with a ledger of the ratings applied to it.

    A refresh commits to the ledger, items and users tables, in that order and under one label. If the users
    table lacks the ledger's latest label, a refresh was interrupted, and the next one completes it first.
    """

    def __init__(self, spark: SparkSession, folder: str, scale: Scale = FIVE_STARS):
        self.folder, self.scale = folder, scale
        self.ledger = Table(spark, f"{folder}/ledger")
        self.users = Table(spark, f"{folder}/user_means", key=["user_id"])
        self.items = Table(spark, f"{folder}/item_deviations", key=["item_id"])

    def fit(self, rating_log: DataFrame) -> None:
        """Fit on a rating log. A rerun reuses existing tables and rejects a different log."""
        ledger_rows = filter_valid_ratings(rating_log, self.scale).selectExpr(
            *PAIR_KEYS, "rating", "CAST(NULL AS BIGINT) AS update_id"
        )
        claim_folder(self.folder, ledger_rows, self.scale)
        ratings = self.ledger.create(lambda: ledger_rows, FIRST_FIT)
        users = self.users.create(lambda: user_means(ratings), FIRST_FIT)
        self.items.create(
            lambda: item_deviations(ratings, self.scale, users).drop("item_avg"),
            FIRST_FIT,
        )

    def refresh(self, updates: DataFrame) -> None:
        """Apply the valid updates whose `update_id` is not in the ledger yet."""
        self._apply(self.ledger.last_label())
        ledger = self.ledger.read()
        new_updates = (
            filter_valid_ratings(updates, self.scale)
            .select(ledger.columns)
            .distinct()
            .join(ledger.filter("update_id IS NOT NULL"), "update_id", "left_anti")
        )
        label = f"updates-{uuid.uuid4().hex}"
        self.ledger.append(new_updates.select(ledger.columns), label)
        self._apply(label)

    def drift(self) -> DataFrame:
        """Return each item's initial and current deviation. The initial one is null for items added after the fit."""
        initial_deviations = self.items.read_label(FIRST_FIT).select(
            "item_id", round_score(F.col("item_deviation")).alias("old_deviation")
        )
        return (
            self.items.read()
            .join(initial_deviations, "item_id", "left")
            .withColumn("new_deviation", round_score(F.col("item_deviation")))
            .selectExpr(
                "item_id",
                "n_item_ratings AS n_ratings",
                "old_deviation",
                "new_deviation",
            )
        )

    def _apply(self, label: str) -> None:
        """Apply the ledger commit `label` to the items and users tables.

        A new user mean changes all of that user's deviations, so their earlier ratings are retracted and reapplied.
        """
        if self.users.has_label(label):
            return
        new_ratings = self.ledger.read_label(label)
        history = materialize(
            skew_join(
                self.ledger.read(),
                distinct_keys(new_ratings, ["user_id"]),
                "user_id",
                "left_semi",
            )
        )
        new_means = materialize(user_means(history))
        means = new_means.join(
            self.users.read().selectExpr("user_id", "user_avg AS old_avg"),
            "user_id",
            "left",
        )

        new_dev, old_dev = (
            normalize_rating(F.col("rating"), F.col(mean_col), self.scale)
            for mean_col in ("user_avg", "old_avg")
        )
        old_dev = F.coalesce(old_dev, F.lit(0.0))
        # Every history row contributes new_dev - old_dev to its item. New ratings have no old deviation to
        # retract, so they are included a second time to add it back and to increment the rating count.
        contributions = union_all(
            [history.selectExpr("*", "0 AS n"), new_ratings.selectExpr("*", "1 AS n")]
        )
        item_deltas = (
            skew_join(contributions, means, "user_id")
            .groupBy("item_id")
            .agg(
                F.sum("n").alias("n"),
                F.sum(
                    F.when(F.col("n") == 0, new_dev - old_dev).otherwise(old_dev)
                ).alias("shift"),
            )
        )
        updated_items = (
            item_deltas.join(self.items.read(), "item_id", "left")
            .fillna(0, ["n_item_ratings", "item_deviation"])
            .selectExpr(
                "item_id",
                "n_item_ratings + n AS n_item_ratings",
                "(item_deviation * n_item_ratings + shift) / (n_item_ratings + n) AS item_deviation",
            )
        )
        self.items.upsert(updated_items, label)
        self.users.upsert(new_means, label)


class StoredNeighbors:
    """Each user's `k` nearest neighbours by cosine similarity, persisted under `folder` with the user vectors.

    A refresh commits the changed users' vectors and then the changed neighbour rows, under one label.
    A refresh interrupted between the two commits is completed first. Each row records the refresh that
    wrote it and its previous rank.
    """

    def __init__(
        self, spark: SparkSession, folder: str, k: int, scale: Scale = FIVE_STARS
    ):
        self.folder = f"{folder}/k{k}"
        self.k = k
        self.scale = scale
        self.vectors = Table(spark, f"{self.folder}/vectors", key=PAIR_KEYS)
        self.neighbors = Table(
            spark, f"{self.folder}/neighbors", key=["user_id", "neighbor_id"]
        )

    def fit(self, ratings: DataFrame) -> None:
        """Fit on a rating table. A rerun reuses existing tables and rejects different ratings."""
        ratings = filter_valid_ratings(ratings, self.scale)
        claim_folder(self.folder, ratings, self.scale)
        vectors = UserVectors(
            self.vectors.create(
                lambda: unit_deviations(ratings, self.scale), FIRST_FIT
            ),
            self.scale,
        )
        audit_columns = "rank AS previous_rank", f"'{FIRST_FIT}' AS written_by"
        self.neighbors.create(
            lambda: nearest_neighbors(vectors, self.k).selectExpr("*", *audit_columns),
            FIRST_FIT,
        )

    def refresh(self, new_ratings: DataFrame) -> None:
        """Upsert ratings. Each user-item pair keeps its highest rating, so replaying the same ratings is a no-op."""
        self._apply(self.vectors.last_label())
        new_ratings = deduplicate_by_max_rating(
            filter_valid_ratings(new_ratings, self.scale)
        )
        existing = skew_join(
            self.vectors.read().select(new_ratings.columns),
            new_ratings.select("user_id"),
            "user_id",
            "left_semi",
        )
        joined = new_ratings.join(
            existing.withColumnRenamed("rating", "stored"), PAIR_KEYS, "left"
        )
        changed_ratings = materialize(
            joined.filter("stored IS NULL OR rating > stored").drop("stored")
        )
        if changed_ratings.isEmpty():
            return
        changed_user_history = skew_join(
            existing, changed_ratings.select("user_id"), "user_id", "left_semi"
        )
        label = f"ratings-{uuid.uuid4().hex}"
        self.vectors.upsert(
            unit_deviations(
                changed_user_history.unionByName(changed_ratings), self.scale
            ),
            label,
        )
        self._apply(label)

    def current(self) -> DataFrame:
        """Return the `nearest_neighbors` result for all ratings applied so far."""
        return self.neighbors.read().select(NEIGHBOR_COLUMNS)

    def movements(self) -> DataFrame:
        """Return the neighbour table with each row's `previous_rank` before the last refresh (null for new rows)."""
        previous_rank_expr = f"if(written_by = '{self.neighbors.last_label()}', previous_rank, rank) AS previous_rank"
        return self.neighbors.read().selectExpr(
            "user_id", "neighbor_id", "similarity", "rank", previous_rank_expr
        )

    def _apply(self, label: str) -> None:
        if self.neighbors.has_label(label):
            return
        changed_users = UserVectors(self.vectors.read_label(label)).users.select(
            "user_id"
        )
        vectors = UserVectors(materialize(self.vectors.read()), self.scale)
        stored = self.current()
        key_columns = list(self.neighbors.key)
        updated = update_neighbors(stored, vectors, changed_users, self.k)
        value_columns = stored.drop(*key_columns).columns
        previous = stored.withColumnsRenamed(
            {name: f"previous_{name}" for name in value_columns}
        )
        change_condition = " OR ".join(
            f"{name} IS DISTINCT FROM previous_{name}" for name in value_columns
        )
        changes = updated.join(previous, key_columns, "full").filter(change_condition)
        changes = materialize(changes.select(*NEIGHBOR_COLUMNS, "previous_rank"))
        upserts = changes.filter("rank IS NOT NULL")
        deletes = changes.filter("rank IS NULL")
        self.neighbors.upsert(
            upserts.withColumn("written_by", F.lit(label)), label, deleted_keys=deletes
        )
