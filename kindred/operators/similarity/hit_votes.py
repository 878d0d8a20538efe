"""Aggregate the votes of all raters of a hot item for each request, without pairing requesters with raters.

Nearly all such pairs share only hot items. Every vote is therefore first computed under that assumption, from
aggregates over the raters. Pairs that also share a non-hot item are then found through that item and corrected. Their
number is still quadratic in its rater count, so they are aggregated inside tiles and never materialized as rows.

- Jaccard: hot-item-only similarity depends on both users' hot-item sets and item counts. Users with the
  same set and count form an equivalence class, and votes are computed between classes.
- Cosine: the weighted deviations are linear in the weights, so each hot item needs one sum. The absolute
  similarities are linear too, unless two shared hot items contribute terms of opposite sign. The cancelled
  amount is a running total over the raters, ordered by the ratio of their two weights. Sharing three hot items
  requires two heavy raters (users with three or more hot items). Only those are paired explicitly, in tiles.

Aggregates cannot round each cosine to nine decimals, so a vote's weight may be off by half a unit in the ninth decimal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.functions.rounding import round_score
from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.similarity import kernels
from kindred.operators.similarity.grid import Grid, choose_block_count
from kindred.operators.similarity.hit_kernel import (
    HEAVY_RATER_HOT_ITEMS,
    VALUES_PER_HOT_ITEM,
    vote_corrections,
)
from kindred.operators.similarity.hits import Hits
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.tiles import Tiles, all_pairs_by_join
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join, spread_join, materialize_join_side, union_all
from kindred.plans.ranking import running_totals
from kindred.plans.scratch import materialize, measured

CLASS_KEYS = ["item_id", "rated", "n_items"]


class HotItemVotes:
    """Vote totals for known users' distinct hot-item `requests`, over all raters in the vector `entries`.

    `hot_raters` is the result of `Hits.fans` for those entries. The `hit` column is an index into `Hits.items`.
    """

    def __init__(
        self, hits: Hits, hot_raters: DataFrame, entries: DataFrame, requests: DataFrame
    ):
        self.hits = hits
        self.entries = entries
        self.spark = entries.sparkSession
        limits = Limits.of(self.spark)
        self.part_rows = limits.part_raters
        self.is_wide = F.col("n_items") > limits.block_ratings

        def add_hot_item_columns(df: DataFrame) -> DataFrame:
            rated_expr = "array_compact(transform(hits, (weight, hit) -> if(weight IS NULL, NULL, hit))) AS rated"
            enriched = hits.carried(df, hot_raters).selectExpr("*", rated_expr)
            return enriched.selectExpr(
                "*", f"size(rated) >= {HEAVY_RATER_HOT_ITEMS} AS is_devotee"
            )

        (self.askers, stats), self.voters = run_concurrently(
            self.spark,
            lambda: measured(
                add_hot_item_columns(requests.select(*PAIR_KEYS, "n_items")),
                "count_if(is_devotee) AS n_devotees",
            ),
            lambda: materialize(
                add_hot_item_columns(
                    entries.filter(hits.is_hit).select(
                        *PAIR_KEYS, "n_items", "deviation"
                    )
                )
            ),
        )
        self.devotees_ask = stats["n_devotees"] > 0

    def totals(self, metrics: Sequence[str]) -> DataFrame:
        """Return partial sums of each request's absolute `weight_<metric>` and weighted deviations `total_<metric>`."""
        if unknown := set(metrics) - {"cosine", "jaccard"}:
            raise ValueError(
                f"Votes are weighted by cosine or Jaccard, not by {unknown.pop()}"
            )
        jobs = [
            lambda: self._corrections(metrics),
            lambda: self._joined_corrections(metrics),
        ]
        jobs += [self._by_class] * ("jaccard" in metrics)
        jobs += [
            self._by_hit,
            self._cancelled,
            *[self._among_devotees] * self.devotees_ask,
        ] * ("cosine" in metrics)
        return union_all(run_concurrently(self.spark, *jobs))

    def _by_class(self) -> DataFrame:
        """Aggregate Jaccard votes by class. Two classes join once per shared hot item, adding 1 / union size each time."""
        word_indices = range(-(-len(self.hits.items) // 64))

        def explode_with_bitmask(classes: DataFrame, prefix: str) -> DataFrame:
            mask_template = "aggregate(rated, 0L, (bits, hit) -> bits | if(hit DIV 64 = {}, shiftleft(1L, hit % 64), 0L))"
            mask_exprs = (
                f"{mask_template.format(word)} AS {prefix}_{word}"
                for word in word_indices
            )
            return classes.selectExpr("*", *mask_exprs).selectExpr(
                "*", "explode(rated) AS hit"
            )

        voter_classes = self.voters.groupBy(CLASS_KEYS).agg(
            F.expr("count(*) AS n_voters"), F.expr("sum(deviation) AS deviation")
        )
        voter_classes = (
            explode_with_bitmask(voter_classes, "theirs")
            .withColumnRenamed("n_items", "their_n_items")
            .drop("rated")
        )
        request_classes = explode_with_bitmask(
            self.askers.select(CLASS_KEYS).distinct(), "own"
        )
        union_size = " - ".join(
            [
                "n_items + their_n_items",
                *(f"bit_count(own_{word} & theirs_{word})" for word in word_indices),
            ]
        )
        agg_exprs = (
            f"sum(n_voters / ({union_size})) AS weight_jaccard",
            f"sum(deviation / ({union_size})) AS total_jaccard",
        )
        class_totals = (
            spread_join(
                request_classes, voter_classes, ["item_id", "hit"], self.part_rows
            )
            .groupBy(CLASS_KEYS)
            .agg(*map(F.expr, agg_exprs))
        )
        return skew_join(self.askers, class_totals, CLASS_KEYS).select(
            *PAIR_KEYS, "weight_jaccard", "total_jaccard"
        )

    def _by_hit(self) -> DataFrame:
        voter_sums = (
            _explode_hot_item_weights(self.voters)
            .groupBy("item_id", "hit", F.col("is_devotee").alias("of_devotees"))
            .agg(
                F.expr("sum(abs(weight)) AS heft"),
                F.expr("sum(weight * deviation) AS lean"),
            )
        )
        return (
            skew_join(
                _explode_hot_item_weights(self.askers), voter_sums, ["item_id", "hit"]
            )
            .filter("NOT (is_devotee AND of_devotees)")
            .selectExpr(
                *PAIR_KEYS,
                "abs(weight) * heft AS weight_cosine",
                "weight * lean AS total_cosine",
            )
        )

    def _cancelled(self) -> DataFrame:
        """Correct for opposite-sign terms, where `_by_hit` adds the smaller magnitude instead of subtracting it.

        The term for `hit` is the smaller one for exactly those voters whose `tilt` (log weight ratio) is below the requester's.
        """
        group_keys = ["item_id", "hit", "other", "devotee_asks"]
        # A voter who is not a heavy rater has at most one hot item besides the target.
        is_target = [
            F.get(F.lit(self.hits.items), F.col(name)) == F.col("item_id")
            for name in ("hit", "other")
        ]
        request_terms = (
            _explode_hot_item_weights(
                self.askers.withColumnRenamed("is_devotee", "devotee_asks")
            )
            .selectExpr("*", "explode(rated) AS other")
            .filter(
                F.expr("other != hit AND hits[other] != 0")
                & (~F.col("devotee_asks") | is_target[0] | is_target[1])
            )
        )
        voter_terms = skew_join(
            _explode_hot_item_weights(self.voters),
            request_terms.select(group_keys).distinct(),
            ["item_id", "hit"],
        )
        voter_terms = voter_terms.filter(
            "hits[other] != 0 AND NOT (is_devotee AND devotee_asks)"
        )

        log_ratio = "ln(abs(weight)) - ln(abs(hits[other]))"
        terms = request_terms.selectExpr(
            *group_keys,
            "user_id",
            "weight",
            "weight * hits[other] > 0 AS side",
            f"-({log_ratio}) AS tilt",
            "true AS asks",
        ).union(
            voter_terms.selectExpr(
                *group_keys,
                "user_id",
                "weight",
                "weight * hits[other] < 0",
                log_ratio,
                "false",
            )
        )
        # Break ties by treating the term with the lower hot-item index as the smaller one.
        terms = terms.selectExpr(
            "*", "asks = (hit < other) AS turn", "if(asks, 0D, abs(weight)) AS heft"
        )
        cumulative = running_totals(
            terms, [*group_keys, "side"], ["tilt", "turn", "user_id"], "heft"
        )
        return cumulative.filter("asks").selectExpr(
            *PAIR_KEYS, "-2 * abs(weight) * running_total AS weight_cosine"
        )

    def _among_devotees(self) -> DataFrame:
        requests = self.askers.filter("is_devotee").selectExpr(
            *PAIR_KEYS, "0D AS weight", "hits", "true AS is_target"
        )
        voters = self.voters.filter("is_devotee").selectExpr(
            *PAIR_KEYS, "0D AS weight", "hits", "deviation"
        )
        tiles = Tiles(requests, voters, size="1", n_hits=len(self.hits.items))
        return tiles.run(
            kernels.vote_totals, totals_schema(["cosine"]), metrics=["cosine"]
        )

    def _corrections(self, metrics: Sequence[str]) -> DataFrame:
        """Return deltas that replace hot-item-only similarity with full similarity for pairs sharing a non-hot item."""

        def prepare_grid_side(df: DataFrame) -> tuple[DataFrame, int]:
            users = materialize_join_side(
                df.filter(~self.is_wide).groupBy("user_id", "n_items").count()
            )
            n_users, n_entries = users.selectExpr(
                "count(*)", "nvl(sum(n_items + count), 0)"
            ).first()
            ratings = self.entries.select(*PAIR_KEYS, "weight", "n_items", "deviation")
            n_blocks = choose_block_count(
                ratings, n_entries, n_users * VALUES_PER_HOT_ITEM * len(self.hits.items)
            )
            return (
                skew_join(ratings, users.select("user_id"), "user_id", "left_semi"),
                n_blocks,
            )

        (requester_ratings, voter_ratings), shape = zip(
            prepare_grid_side(self.askers), prepare_grid_side(self.voters)
        )
        targets = self.askers.filter(~self.is_wide).selectExpr(
            *PAIR_KEYS, "0D", "n_items", "true"
        )
        requester_ratings = requester_ratings.selectExpr(
            *PAIR_KEYS, "weight", "n_items", "false AS is_target"
        ).union(targets)
        grid = Grid.store(requester_ratings, voter_ratings, shape)
        return grid.run(
            vote_corrections,
            totals_schema(metrics),
            hits=self.hits.items,
            metrics=metrics,
        )

    def _joined_corrections(self, metrics: Sequence[str]) -> DataFrame:
        """Compute corrections by join for pairs with a user too large for one block, and subtract self-votes."""
        voters = self.voters.toDF(
            *(
                name if name == "item_id" else f"their_{name}"
                for name in self.voters.columns
            )
        )
        candidate_pairs = self.askers.selectExpr(
            "*", "user_id AS their_user_id", "0D AS dot", "0L AS overlap"
        )
        non_hot_entries = self.entries.filter(~self.hits.is_hit)
        if not non_hot_entries.filter(self.is_wide).isEmpty():
            wide_pairs = all_pairs_by_join(
                non_hot_entries, non_hot_entries.filter(self.is_wide)
            )
            wide_voter_pairs = wide_pairs.selectExpr(
                "user_id", "neighbor_id AS their_user_id", "dot", "overlap", "n_items"
            )
            wide_voter_pairs = materialize(wide_voter_pairs)
            wide_requester_pairs = wide_voter_pairs.filter(~self.is_wide).select(
                "their_user_id", "user_id", "dot", "overlap"
            )
            candidate_pairs = candidate_pairs.unionByName(
                skew_join(
                    self.askers,
                    wide_voter_pairs.drop("n_items").union(wide_requester_pairs),
                    "user_id",
                )
            )

        terms = [
            f"hits[{index}] * their_hits[{index}]"
            for index in range(len(self.hits.items))
        ]
        pairs = skew_join(
            candidate_pairs, voters, ["item_id", "their_user_id"]
        ).selectExpr(
            *PAIR_KEYS,
            "their_user_id",
            "dot",
            "overlap",
            "is_devotee AND their_is_devotee AS met_in_tile",
            f"{' + '.join(f'nvl({term}, 0D)' for term in terms)} AS hit_dot",
            f"{' + '.join(f'int({term} IS NOT NULL)' for term in terms)} AS n_hits",
            "n_items + their_n_items AS n_both",
            "their_deviation AS deviation",
        )
        is_other_user = F.expr("int(user_id != their_user_id)")
        hot_dot = F.col("hit_dot")
        similarities = {
            "jaccard": [
                F.expr(f"({overlap}) / (n_both - ({overlap}))")
                for overlap in ("n_hits + overlap", "n_hits")
            ],
            "cosine": (
                round_score(hot_dot + F.col("dot")),
                F.when(
                    F.col("met_in_tile"), is_other_user * round_score(hot_dot)
                ).otherwise(hot_dot),
            ),
        }
        deltas = {}
        for metric in metrics:
            full_similarity, hot_similarity = similarities[metric]
            deltas[f"weight_{metric}"] = is_other_user * F.abs(full_similarity) - F.abs(
                hot_similarity
            )
            deltas[f"total_{metric}"] = (
                is_other_user * full_similarity - hot_similarity
            ) * F.col("deviation")
        return pairs.withColumns(deltas).select(*PAIR_KEYS, *deltas)


def totals_schema(metrics: Sequence[str]) -> str:
    """Return the output schema of `kernels.vote_totals` for the given metrics."""
    return "user_id long, item_id long" + "".join(
        f", weight_{name} double, total_{name} double" for name in metrics
    )


def _explode_hot_item_weights(users: DataFrame) -> DataFrame:
    """Explode each row into one row per hot item (`hit`) for which the user has a non-zero `weight`."""
    return users.selectExpr("*", "posexplode(hits) AS (hit, weight)").filter(
        "weight != 0"
    )
