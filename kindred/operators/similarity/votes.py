"""Collect and aggregate neighbors' ratings of target items.

A vote is one neighbor's rating of a target item: `user_id`, `item_id`, `neighbor_id`, the neighbor's
`rank` and `similarity`, and the `deviation` of their rating. Neighbors are selected once per user,
independently of the item.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.operators.ratings import PAIR_KEYS, distinct_keys
from kindred.operators.similarity import grid_kernels, kernels
from kindred.operators.similarity.hit_votes import HotItemVotes, totals_schema
from kindred.operators.similarity.hits import Hits
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.neighbors import (
    top_k_matches,
    top_k_matches_by_join,
    can_rank_in_tile,
)
from kindred.operators.similarity.tiles import (
    SearchSpec,
    Tiles,
    all_pairs_by_join,
    metric_name,
    pair_similarity,
)
from kindred.operators.similarity.vectors import UserVectors
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join, materialize_join_side, union_all
from kindred.plans.scratch import materialize, measured

VOTE_AS_TOTALS = [
    "1L AS n_votes",
    "abs(similarity) AS weight",
    "similarity * deviation AS weighted_deviation",
]

# Smaller weights are floating-point residue from sums that cancel; no nonzero rounded similarity is this small.
MIN_WEIGHT = 5e-10

# If query users account for at least this fraction of all ratings, filtering to them costs more than it saves.
NEARLY_ALL_FRACTION = 0.9

QUERY_USER_SIZE_SQL = "greatest(n_items, n_targets)"


class NeighborVoting:
    """Compute neighbor votes for a set of target user-item pairs. Reusable across metrics and values of `k`."""

    def __init__(self, vectors: UserVectors, targets: DataFrame):
        self.vectors = vectors
        self.requests = distinct_keys(targets, PAIR_KEYS)

    def votes(
        self,
        k: int,
        metric: str = "cosine",
        include_self: bool = False,
        population: int | None = None,
    ) -> DataFrame:
        """Return the votes of each user's top `k` neighbors in `population` (default: all users with ratings).

        With `include_self`, each user occupies rank 1 of their own neighborhood but does not vote.
        """
        metric = metric_name(metric)
        rank_offset = int(include_self)
        n_others = (population or self.vectors.n_users) - rank_offset
        votes = self._votes_of_others(self._tiles, k - rank_offset, metric, n_others)
        return votes.withColumn("rank", F.expr(f"rank + {rank_offset}"))

    def deviations_by_k(
        self,
        k_values: Sequence[int],
        metric: str = "cosine",
        include_self: bool = False,
        population: int | None = None,
    ) -> DataFrame:
        """Compute `neighbor_deviations` for several values of `k` in one search, suffixing columns with `_<k>`."""
        if min(k_values) < 1:
            raise ValueError("A neighbourhood has at least one place")
        votes = self.votes(max(k_values), metric, include_self, population)
        aggregates = [
            column
            for k in k_values
            for column in _vote_aggregates(f"rank <= {k}", f"_{k}")
        ]
        return (
            votes.selectExpr(*PAIR_KEYS, "rank", *VOTE_AS_TOTALS)
            .groupBy(PAIR_KEYS)
            .agg(*aggregates)
        )

    def deviations_of_all(
        self, metrics: Sequence[str] = ("cosine",), hot_items: Hits | None = None
    ) -> DataFrame:
        """Compute each target's `deviation_<metric>` in one pass, using all other raters of the item as neighbors.

        No user pairs are generated for `hot_items`. By default, these are the items for which that is cheaper.
        """
        metrics, tiles = [metric_name(metric) for metric in metrics], self._tiles
        if hot_items is None and tiles.is_ruled_by_hits:
            hot_items = Hits.find(tiles.left, tiles.right)
        if hot_items and hot_items.items:
            totals = self._totals_around(hot_items, metrics)
        else:
            tiles = tiles.with_wide_users
            totals = tiles.partial_sums(
                kernels.vote_totals, totals_schema(metrics), PAIR_KEYS, metrics=metrics
            )
        if tiles.has_wide_users:
            pairs = all_pairs_by_join(tiles.wide.filter("NOT is_target"), tiles.right)
            raters = tiles.right.selectExpr(
                "user_id AS neighbor_id", "item_id", "deviation"
            )
            votes = skew_join(
                skew_join(self._wide_requests(), raters, "item_id"),
                pairs,
                ["user_id", "neighbor_id"],
            )
            scores = map(pair_similarity, metrics)
            terms = [
                term
                for score in scores
                for term in (F.abs(score), score * F.col("deviation"))
            ]
            totals = totals.union(votes.select(*PAIR_KEYS, *terms))
        mean_template = f"if(sum(weight_{{0}}) > {MIN_WEIGHT}, sum(total_{{0}}) / sum(weight_{{0}}), 0D) AS deviation_{{0}}"
        return totals.groupBy(PAIR_KEYS).agg(
            *(F.expr(mean_template.format(metric)) for metric in metrics)
        )

    def _totals_around(self, hot_items: Hits, metrics: Sequence[str]) -> DataFrame:
        left = self._tiles.left
        hot_raters = hot_items.fans(self.vectors.weights)

        def compute_tail_totals() -> DataFrame:
            tail_entries = left.filter(~hot_items.is_hit)
            tail_entries = skew_join(
                tail_entries,
                tail_entries.filter("is_target").select("user_id").distinct(),
                "user_id",
                "left_semi",
            )
            sides = (
                hot_items.carried(side, hot_raters)
                for side in (tail_entries, self._tiles.right.filter(~hot_items.is_hit))
            )
            tiles = Tiles(*sides, size="1", n_hits=len(hot_items.items))
            return tiles.partial_sums(
                kernels.vote_totals, totals_schema(metrics), PAIR_KEYS, metrics=metrics
            )

        def compute_hot_totals() -> DataFrame:
            requests = left.filter(F.col("is_target") & hot_items.is_hit)
            return HotItemVotes(
                hot_items, hot_raters, self.vectors.entries, requests
            ).totals(metrics)

        return union_all(
            run_concurrently(left.sparkSession, compute_tail_totals, compute_hot_totals)
        )

    def _votes_of_others(
        self, tiles: Tiles, k: int, metric: str, population: int
    ) -> DataFrame:
        # Handling hot items separately materializes a row per neighbor, which a grid avoids.
        use_grid = (
            tiles.grid_shape
            and tiles.products <= tiles.limits.pruning_products * tiles.n_left
        )
        if not use_grid and not can_rank_in_tile(tiles, SearchSpec(metric, k)):
            query_weights = self._entries.filter("NOT is_target").select(
                self.vectors.weights.columns
            )
            neighbors = top_k_matches(
                Tiles(query_weights, self.vectors.weights), k, metric, population
            )
            return neighbor_votes(
                self.vectors.entries, materialize(neighbors), self.requests, k
            )

        # The tile that ranks a user's neighbors also contains the raters of their target items.
        tiles = tiles.with_wide_users
        if tiles.grid_shape:
            candidate_kernel = partial(grid_kernels.vote_contenders, metric=metric)
            votes = tiles.grid.ranked(
                candidate_kernel, kernels.VOTE_SCHEMA, k, population, tiles.products
            )
        else:
            votes = tiles.run(
                kernels.votes,
                kernels.VOTE_SCHEMA,
                metric=metric,
                k=k,
                population=population,
            )
        if not tiles.has_wide_users:
            return votes
        neighbors = top_k_matches_by_join(
            tiles.wide.filter("NOT is_target"),
            tiles.right,
            SearchSpec(metric, k),
            population,
        )
        return votes.unionByName(
            neighbor_votes(
                self.vectors.entries, materialize(neighbors), self._wide_requests(), k
            )
        )

    def _wide_requests(self) -> DataFrame:
        return skew_join(
            self.requests,
            distinct_keys(self._tiles.wide, ["user_id"]),
            "user_id",
            "left_semi",
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """The target and rating rows of known query users. May also include other users' ratings."""
        target_counts = self.requests.groupBy("user_id").agg(
            F.expr("count(*) AS n_targets"), F.expr("min(item_id) AS first")
        )
        query_users = target_counts.join(
            self.vectors.users.select("user_id", "n_items"), "user_id"
        )
        known_requests, stats = measured(
            skew_join(self.requests, query_users, "user_id"),
            "count_if(item_id = first) AS n_askers",
            "nvl(sum(if(item_id = first, n_items, 0)), 0) AS n_ratings",
            "nvl(max(n_targets), 0) AS most_targets",
        )
        ratings = self._ratings_of(
            known_requests.filter("item_id = first").select("user_id", "n_targets"),
            **stats,
        )
        targets = known_requests.selectExpr(
            *PAIR_KEYS, "0D", "true", "n_items", "n_targets"
        )
        return ratings.selectExpr(
            *PAIR_KEYS, "weight", "false AS is_target", "n_items", "n_targets"
        ).union(targets)

    def _ratings_of(
        self, query_users: DataFrame, n_askers: int, n_ratings: int, most_targets: int
    ) -> DataFrame:
        """Return the query users' weights, with `n_targets` populated at least for users that exceed the block size.

        When nearly all users are queried, as in an evaluation, the stored vectors are read in place. This avoids a
        shuffle and a copy of all ratings, at the cost of computing neighbors for the few users without targets.
        """
        weights = self.vectors.weights
        limits = Limits.of(query_users.sparkSession)
        if n_ratings < NEARLY_ALL_FRACTION * self.vectors.n_entries:
            if n_askers <= limits.broadcast_ratings:
                return weights.join(F.broadcast(query_users), "user_id")
            return materialize(skew_join(weights, query_users, "user_id"))
        if max(most_targets, self.vectors.most_items) <= limits.block_ratings:
            return weights.selectExpr("*", "0L AS n_targets")
        wide_users = query_users.join(self.vectors.users, "user_id").filter(
            f"{QUERY_USER_SIZE_SQL} > {limits.block_ratings}"
        )
        with_target_counts = skew_join(
            weights,
            materialize_join_side(wide_users.select(query_users.columns)),
            "user_id",
            "left",
        )
        return with_target_counts.filter(
            f"n_items <= {limits.block_ratings} OR n_targets IS NOT NULL"
        ).fillna(0, "n_targets")

    @cached_property
    def _tiles(self) -> Tiles:
        raters = self.vectors.entries.select(*self.vectors.weights.columns, "deviation")
        return Tiles(self._entries, raters, size=QUERY_USER_SIZE_SQL)


def neighbor_votes(
    entries: DataFrame, neighbors: DataFrame, requests: DataFrame, k: int
) -> DataFrame:
    """Return the votes for distinct requested pairs, given vector `entries` and materialized top-`k` neighbors.

    Each request is joined through the shorter of two lists, the user's neighbors or the item's raters, so
    neither a hot item nor a large neighborhood causes excessive join fan-out.
    """
    neighbors = neighbors.select("user_id", "neighbor_id", "rank", "similarity")
    ratings = entries.selectExpr("user_id AS neighbor_id", "item_id", "deviation")
    join_strategies = ratings.groupBy("item_id").agg(
        F.expr(f"count(*) > {k} AS by_neighbors")
    )
    routed = materialize(skew_join(requests, join_strategies, "item_id"))

    via_neighbors = skew_join(routed.filter("by_neighbors"), neighbors, "user_id")
    via_raters = skew_join(routed.filter("NOT by_neighbors"), ratings, "item_id")
    return (
        skew_join(via_neighbors, ratings, ["neighbor_id", "item_id"])
        .unionByName(skew_join(via_raters, neighbors, ["user_id", "neighbor_id"]))
        .drop("by_neighbors")
    )


def neighbor_deviations(votes: DataFrame) -> DataFrame:
    """Compute `n_neighbors`, `total_weight` and the weighted mean `deviation` for each target with votes.

    Votes are weighted by absolute similarity; a negative similarity flips the sign of the deviation.
    """
    return (
        votes.selectExpr(*PAIR_KEYS, *VOTE_AS_TOTALS)
        .groupBy(PAIR_KEYS)
        .agg(*_vote_aggregates())
    )


def _vote_aggregates(condition: str = "true", suffix: str = "") -> list[Column]:
    n_votes, total_weight, weighted_sum = (
        f"sum(if({condition}, {column}, 0))"
        for column in ("n_votes", "weight", "weighted_deviation")
    )
    return [
        F.expr(f"{n_votes} AS n_neighbors{suffix}"),
        F.expr(f"{total_weight} AS total_weight{suffix}"),
        F.expr(
            f"if({total_weight} > 0, {weighted_sum} / {total_weight}, 0D) AS deviation{suffix}"
        ),
    ]
