"""Index existing ratings once, then serve recommendations for personal rating sheets from a subset of the index.

The results match a full refit on all ratings plus the sheets. Only the sheet owners' vectors depend on
the sheets, so those are recomputed and their stored versions are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.jobs.provenance import claim_folder
from kindred.jobs.stored_model import UnfinishedModelError
from kindred.operators.predictors import TrainingSet, apply_deviations
from kindred.operators.ratings import PAIR_KEYS, filter_valid_ratings
from kindred.operators.recommend import DEFAULT_TOP_N, SHEET_KS, top_n_items
from kindred.operators.sheets import titled_candidates
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.neighbors import (
    top_k_matches,
    top_k_matches_by_join,
    pruned_neighbors,
)
from kindred.operators.similarity.norm_index import POSTING_LIST_KEYS, NormIndex
from kindred.operators.similarity.norm_search import NormSearch
from kindred.operators.similarity.tiles import SearchSpec, Tiles
from kindred.operators.similarity.vectors import UserVectors
from kindred.operators.similarity.votes import neighbor_deviations, neighbor_votes
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import broadcast_if_small, filter_by_keys, skew_join, union_all
from kindred.plans.scratch import materialize, measured, scratch_scope
from kindred.sources.tables import Table

# The index tables, each sorted by its lookup key. All posting list heads sort first.
INDEX_TABLES = {
    "entries": ["user_id", "item_id"],
    "audiences": ["item_id"],
    "postings": ["cell", *POSTING_LIST_KEYS],
    "cells": POSTING_LIST_KEYS,
}


def index_ratings(
    ratings: DataFrame, folder: str, k: int = max(SHEET_KS), scale: Scale = FIVE_STARS
) -> None:
    """Write the index to `folder`. A rerun resumes from the completed tables and rejects different ratings."""
    spark = ratings.sparkSession
    ratings = filter_valid_ratings(ratings, scale)
    claim_folder(folder, ratings, scale, k=k)
    tables = {
        name: Table(spark, f"{folder}/{name}", sorted_by=sort_keys)
        for name, sort_keys in INDEX_TABLES.items()
    }
    population = Table(spark, f"{folder}/population")
    if population.exists():
        return
    with scratch_scope(spark):
        vectors = UserVectors.fit(ratings, scale)
        index_dfs = vars(NormIndex.build(vectors.entries, k))
        run_concurrently(
            spark,
            *(
                lambda name=name: tables[name].create(lambda: index_dfs[name])
                for name in tables
            ),
        )
        population.create(
            lambda: spark.range(1, numPartitions=1).selectExpr(
                f"{vectors.n_users}L AS n_users"
            )
        )


@dataclass(frozen=True)
class SheetIndex:
    """The persisted index written by `index_ratings`."""

    index: NormIndex
    n_users: int
    scale: Scale

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SheetIndex":
        def read_table(name: str) -> DataFrame:
            return Table(spark, f"{folder}/{name}").read()

        if not Table(spark, f"{folder}/population").exists():
            raise UnfinishedModelError(
                f"The index in {folder} is not finished; run the indexing again"
            )
        parameters = read_table("parameters").first()
        index = NormIndex(**{name: read_table(name) for name in INDEX_TABLES})
        return cls(
            index,
            read_table("population").first().n_users,
            Scale(parameters.low, parameters.high),
        )

    def recommend(
        self, sheets: DataFrame, ks: Sequence[int] = SHEET_KS, n: int = DEFAULT_TOP_N
    ) -> DataFrame:
        """Return each owner's top `n` unrated titles from the persisted, typed `sheets`, per neighbourhood size `k`."""
        if min(ks) < 1:
            raise ValueError("A neighbourhood has at least one place")
        owner_entries = filter_by_keys(self.index.entries, sheets, "user_id")
        owner_entries, metrics = measured(
            owner_entries, "count_if(item_id = first_item_id) AS n_owners"
        )
        training = TrainingSet(
            union_all(
                df.select(*PAIR_KEYS, "rating") for df in (owner_entries, sheets)
            ),
            self.scale,
        )
        owners = training.vectors
        candidates = materialize(titled_candidates(sheets, training.ratings))
        n_other_users = self.n_users - metrics["n_owners"] + owners.n_users - 1
        neighbors = materialize(self._neighbors(owners, max(ks) - 1, n_other_users))

        neighbor_entries = filter_by_keys(
            self.index.entries,
            neighbors.selectExpr("neighbor_id AS user_id"),
            "user_id",
        )
        entries = materialize(
            _replace_owner_entries(
                neighbor_entries.select(*PAIR_KEYS, "deviation"), owners
            )
        )
        votes = materialize(
            neighbor_votes(entries, neighbors, candidates.select(PAIR_KEYS), max(ks))
        )
        deviations_by_k = {
            k: neighbor_deviations(votes.filter(f"rank < {k}")) for k in ks
        }
        predictions = union_all(
            apply_deviations(
                owners.users, candidates, deviations, self.scale
            ).selectExpr("*", f"{k}L AS k")
            for k, deviations in deviations_by_k.items()
        )
        return top_n_items(predictions, n, ["user_id", "k"])

    def _neighbors(self, owners: UserVectors, k: int, n_other_users: int) -> DataFrame:
        """Return each owner's top `k` neighbours among all other users, including other owners."""
        search_spec = SearchSpec("cosine", k)
        owner_weights = owners.weights
        positive_neighbors = self._positive_neighbors(owners, search_spec)

        # A negative similarity only reaches the top k if the owner has fewer than k positive neighbours
        # and shares items with nearly every user.
        rater_counts = skew_join(
            owner_weights,
            filter_by_keys(self.index.audiences, owner_weights, "item_id"),
            "item_id",
            "left",
        )
        overlap_bounds = rater_counts.groupBy("user_id").agg(
            F.expr(f"nvl(sum(n_raters), 0) + {owners.n_users} AS n_reached")
        )
        complete_owners = positive_neighbors.filter(f"rank = {k}")
        incomplete_owners = overlap_bounds.filter(
            f"n_reached > {n_other_users - k}"
        ).join(complete_owners, "user_id", "left_anti")
        if incomplete_owners.isEmpty():
            return positive_neighbors
        all_entries = _replace_owner_entries(self.index.entries, owners)
        signed_neighbors = top_k_matches_by_join(
            skew_join(owner_weights, incomplete_owners, "user_id", "left_semi"),
            all_entries,
            search_spec,
            n_other_users,
        )
        return positive_neighbors.unionByName(signed_neighbors.filter("similarity < 0"))

    def _positive_neighbors(
        self, owners: UserVectors, search_spec: SearchSpec
    ) -> DataFrame:
        """Return each owner's nearest neighbours with positive similarity.

        Join-based scoring replicates the owners' ratings `k` times, so it only suits a small number of sheets.
        For larger inputs, the full posting lists of the owners' items are read, then pruned and scored in blocks.
        """
        owner_weights, k = owners.weights, search_spec.k
        if k * owners.n_entries > Limits.of(owner_weights.sparkSession).copied_ratings:
            postings = filter_by_keys(
                self.index.postings.filter("item_id = second_id").select(
                    owner_weights.columns
                ),
                owner_weights,
                "item_id",
            )
            return pruned_neighbors(
                owner_weights, materialize(_replace_owner_entries(postings, owners)), k
            )
        neighbor_dfs = run_concurrently(
            owner_weights.sparkSession,
            lambda: NormSearch(
                self.index, owner_weights, k, without=owners.users, are_few=True
            ).neighbors(),
            lambda: top_k_matches(Tiles(owner_weights, owner_weights), k),
        )
        return materialize(search_spec.ranked(union_all(neighbor_dfs)))


def _replace_owner_entries(stored_entries: DataFrame, owners: UserVectors) -> DataFrame:
    """Replace the owners' rows in `stored_entries` with their recomputed entries."""
    non_owner_entries = skew_join(
        stored_entries,
        broadcast_if_small(owners.users.select("user_id")),
        "user_id",
        "left_anti",
    )
    return non_owner_entries.unionByName(owners.entries.select(stored_entries.columns))
