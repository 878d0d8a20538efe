"""Exact neighbour search for skewed data, where hot items (`hits`) dominate the cost.

Pairing a hot item's raters is quadratic, and two users who share many hot items would be paired once per
item. Hot items are therefore removed from the posting lists, and every entry carries its user's hot-item
weights instead. Any generated pair then has its full similarity, so the remaining problem is candidate
generation:

1. Pair each hot-item rater with a few seeds, the top-weighted raters of their hot items, to get a score threshold.
2. Pair users who share a non-hot item through its posting list, as usual.
3. Pair users through hot items only where an upper bound shows that those alone could reach the threshold.
   If users typically share several hot items, pair them once through a single list.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.tiles import SearchSpec, Tiles, pair_similarity
from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join
from kindred.plans.ranking import CAN_ENTER_TOP_N, top_n
from kindred.plans.scratch import materialize, measured

# Costs are measured in posting-list products. A candidate pair costs one extra unit per `CARRIED_HITS` hot items
# attached to its entries, or per `MATRIX_HITS` when all hot-item raters are scored by matrix multiplication.
CARRIED_HITS, MATRIX_HITS = 8, 200

# Estimated fraction of a hot item's products that remains after pruning by sign and score threshold.
SURVIVING_FRACTION = 0.25

# Quantiles for banding right-side raters by hot-item norm. Each band is a third the size of the one below.
BAND_QUANTILES = [*(1 - 3.0**-step for step in range(1, 16)), 1.0]


@dataclass(frozen=True)
class Hits:
    """The hot `items` to handle separately. `are_dense` means it is cheapest to pair all their raters in one list."""

    items: list[int]
    are_dense: bool

    @classmethod
    def find(cls, left: DataFrame, right: DataFrame) -> "Hits":
        """Select the most popular items, choosing the count (possibly zero) that minimizes the estimated cost.

        If the left side has targets, hot-item targets are computed from aggregates, so their raters need no pairing.
        """
        has_targets = "is_target" in left.columns
        sides = left.selectExpr(*PAIR_KEYS, "'left' AS side").union(
            right.selectExpr(*PAIR_KEYS, "'right'")
        )
        products_expr = "double(count_if(side = 'left')) * count_if(side = 'right')"
        item_costs = sides.groupBy("item_id").agg(
            F.expr(f"{products_expr} AS products")
        )
        item_costs, stats = measured(item_costs, "nvl(sum(products), 0D) AS total")
        total = stats["total"]
        n_pairs = (
            inf
            if has_targets
            else sides.select("user_id", "side")
            .distinct()
            .selectExpr(products_expr)
            .first()[0]
        )
        # Few items can exceed this threshold: `MATRIX_HITS`, or its square root times the average items per user.
        min_products = max(
            min(n_pairs, total) / MATRIX_HITS,
            (Limits.of(left.sparkSession).hit_raters / 4) ** 2,
        )
        top_items = (
            item_costs.filter(F.col("products") > min_products)
            .orderBy(F.desc("products"), "item_id")
            .collect()
        )

        plans = [(total, 0, False)]
        surviving_fraction = 0 if has_targets else SURVIVING_FRACTION
        for n, hot_products in enumerate(
            accumulate(row.products for row in top_items), 1
        ):
            overhead = 1 + n / CARRIED_HITS
            plans.append(
                (
                    (total - hot_products + surviving_fraction * hot_products)
                    * overhead,
                    n,
                    False,
                )
            )
            plans.append(
                (
                    (total - hot_products) * overhead + n_pairs * (1 + n / MATRIX_HITS),
                    n,
                    True,
                )
            )
        _, n, are_dense = min(plans)
        return cls([row.item_id for row in top_items[:n]], are_dense)

    @property
    def is_hit(self) -> Column:
        return F.col("item_id").isin(self.items)

    def fans(self, entries: DataFrame) -> DataFrame:
        """Materialize the users who rated a hot item, with their weights in the `hits` array (null where unrated)."""
        weight_map = F.expr(
            "map_from_entries(collect_list(struct(item_id, weight))) AS rated"
        )
        weights_expr = f"transform(array({', '.join(f'{item}L' for item in self.items)}), hit -> rated[hit]) AS hits"
        user_fields = entries.drop("item_id", "weight", "is_deferred").columns
        return materialize(
            entries.filter(self.is_hit)
            .groupBy(user_fields)
            .agg(weight_map)
            .selectExpr(*user_fields, weights_expr)
        )

    def carried(self, entries: DataFrame, hot_raters: DataFrame) -> DataFrame:
        """Attach each user's hot-item weights (`hits`) to their entries."""
        joined = skew_join(
            entries, hot_raters.select("user_id", "hits"), "user_id", "left"
        )
        return joined.withColumn(
            "hits", F.expr(f"nvl(hits, array_repeat(double(NULL), {len(self.items)}))")
        )

    def by_hit(self, hot_raters: DataFrame, only_heaviest: bool = False) -> DataFrame:
        """Explode each rater into one row per rated hot item, or only the one with the largest absolute weight."""
        weight_structs = "transform(hits, (weight, place) -> struct(abs(weight) AS heft, place AS place, weight AS weight))"
        selected = (
            f"array(array_max({weight_structs}))" if only_heaviest else weight_structs
        )
        exploded = (
            hot_raters.selectExpr("*", f"inline({selected})")
            .filter("weight IS NOT NULL")
            .drop("heft")
        )
        return exploded.withColumn(
            "item_id", F.get(F.lit(self.items), F.col("place")).cast("long")
        ).drop("place")

    def listed(self, hot_raters: DataFrame) -> DataFrame:
        """Assign raters to the posting lists of their hot items, or to a single list if hot items are dense."""
        if not self.are_dense:
            return self.by_hit(hot_raters)
        return hot_raters.withColumns(
            {"item_id": F.lit(self.items[0]).cast("long"), "weight": F.lit(0.0)}
        )

    def tiles(
        self,
        left: DataFrame,
        right: DataFrame,
        probes: DataFrame,
        candidates: DataFrame,
    ) -> Tiles:
        """Build tiles that pair users on non-hot items, and probes with candidates in the same list and `venue`."""

        def build_side(entries: DataFrame, join_entries: DataFrame) -> DataFrame:
            ratings = entries.selectExpr("*", "0 AS venue", "false AS is_target")
            targets = join_entries.withColumns(
                {
                    "weight": F.lit(0.0),
                    "is_target": F.lit(True),
                    "is_deferred": F.lit(False),
                }
            )
            return ratings.union(targets.select(ratings.columns))

        left, right = build_side(left, probes), build_side(right, candidates).drop(
            "is_target"
        )
        sides = run_concurrently(
            left.sparkSession, lambda: materialize(left), lambda: materialize(right)
        )
        return Tiles(*sides, within=["venue"], n_hits=len(self.items))


def search_with_hot_items(
    left: DataFrame, right: DataFrame, search: SearchSpec
) -> DataFrame:
    """Return each left user's top-k neighbours with positive similarity."""
    right = drop_excess_duplicate_vectors(right, search.k)
    hot_items = Hits.find(left, right)
    if not hot_items.items:
        return search.ranked(search.in_tiles(Tiles(left, right)))

    left_raters, right_raters = run_concurrently(
        left.sparkSession, lambda: hot_items.fans(left), lambda: hot_items.fans(right)
    )
    left_non_hot = hot_items.carried(left.filter(~hot_items.is_hit), left_raters)
    right_non_hot = hot_items.carried(right.filter(~hot_items.is_hit), right_raters)
    # Users with fewer than `min_overlap` hot items can only be neighbours through a non-hot item.
    if len(hot_items.items) < search.min_overlap:
        sides = run_concurrently(
            left.sparkSession,
            lambda: materialize(left_non_hot),
            lambda: materialize(right_non_hot),
        )
        return search.ranked(
            search.in_tiles(Tiles(*sides, n_hits=len(hot_items.items)))
        )
    left_raters, right_raters = (
        side.filter(f"size(array_compact(hits)) >= {search.min_overlap}")
        for side in (left_raters, right_raters)
    )
    if search.metric == "jaccard":
        # Among users with the same hot items, only those with the fewest items can reach the top k on hot items alone.
        hot_item_mask = F.expr("transform(hits, weight -> weight IS NULL)")
        candidates = top_n(
            right_raters, [hot_item_mask], ["n_items", "user_id"], search.k + 1
        )
        join_sides = (
            hot_items.listed(side).withColumn("venue", F.lit(1))
            for side in (left_raters, candidates)
        )
        return search.ranked(
            search.in_tiles(hot_items.tiles(left_non_hot, right_non_hot, *join_sides))
        )

    weight_order = [F.abs("weight").desc(), "user_id"]
    seeds = top_n(
        _split_by_sign(right.filter(hot_items.is_hit)),
        ["item_id", "venue"],
        weight_order,
        2 * search.k + 1,
    )
    seeds = materialize(hot_items.carried(seeds, right_raters))
    probes = _split_by_sign(
        hot_items.by_hit(left_raters, only_heaviest=hot_items.are_dense)
    )
    seed_pairs = materialize(
        search.in_tiles(
            hot_items.tiles(
                left_non_hot, _filter_by_users(right_non_hot, seeds), probes, seeds
            )
        )
    )
    thresholds = (
        seed_pairs.filter(f"rank = {search.k}")
        .groupBy("user_id")
        .agg(
            F.expr("max(similarity) AS floor"),
            F.expr("max_by(neighbor_id, similarity) AS last_id"),
        )
    )
    left_non_hot, left_raters = (
        skew_join(df, thresholds, "user_id", "left")
        for df in (left_non_hot, left_raters)
    )
    join_sides = _build_candidate_join_sides(
        hot_items, left_raters, right_raters, seeds, search.metric
    )
    candidate_pairs = search.in_tiles(
        hot_items.tiles(left_non_hot.drop("last_id"), right_non_hot, *join_sides)
    )
    return search.ranked(
        candidate_pairs.union(seed_pairs).dropDuplicates(["user_id", "neighbor_id"])
    )


def drop_excess_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Materialize the entries of the first `k + 1` users per distinct vector, enough for the top `k` plus a self-match."""
    entries = entries.select("user_id", "item_id", "weight", "n_items")
    return materialize(
        _filter_by_users(
            entries,
            top_n(fingerprint_vectors(entries), ["fingerprint"], ["user_id"], k + 1),
        )
    )


def fingerprint_vectors(entries: DataFrame, *user_fields: str) -> DataFrame:
    """Compute a `fingerprint` per user from a 128-bit hash and `n_items`. Equal vectors have equal fingerprints."""
    return entries.groupBy("user_id", *user_fields).agg(
        F.expr(
            """struct(bit_xor(xxhash64(1, item_id, weight)) AS high, bit_xor(xxhash64(2, item_id, weight)) AS low,
                      count(*) AS n_items) AS fingerprint"""
        )
    )


def _split_by_sign(entries: DataFrame) -> DataFrame:
    """Bucket non-zero weights by sign. A positive score needs a positive term, so only equal signs need pairing."""
    return entries.filter("weight != 0").withColumn(
        "venue", F.expr("CAST(signum(weight) AS INT)")
    )


def _build_candidate_join_sides(
    hot_items: Hits,
    left_raters: DataFrame,
    right_raters: DataFrame,
    seeds: DataFrame,
    metric: str,
) -> tuple[DataFrame, DataFrame]:
    """Build probes and candidates covering every pair whose hot items alone could reach the probe's threshold.

    Order the probe's hot items by descending absolute weight. If a pair first agrees in sign on a given item, its
    score is at most the norm of the probe's weights from that item on times the candidate's hot-item norm (`strength`).
    Candidates are banded by norm. Each boundary value gets its own band, and seeds are banded separately, because
    a large group with equal norms can only be pruned by the user id tie-break.
    """

    def l2_norm(weights: str) -> Column:
        return F.expr(
            f"sqrt(aggregate({weights}, 0D, (total, one) -> total + one * one))"
        )

    hot_norm = l2_norm("array_compact(hits)")
    seed_flags = seeds.selectExpr("user_id", "1 AS leads").distinct()
    right_raters = skew_join(
        right_raters.withColumn("strength", hot_norm), seed_flags, "user_id", "left"
    )
    probes = hot_items.listed(left_raters)
    candidates = hot_items.listed(right_raters)
    if hot_items.are_dense:
        probes = probes.withColumn("venue", F.lit(1))
        candidates = candidates.withColumn("venue", F.lit(1))
        suffix_norm = hot_norm
    else:
        probes = _split_by_sign(probes)
        candidates = _split_by_sign(candidates).join(seeds, PAIR_KEYS, "left_anti")
        suffix_norm = l2_norm("filter(hits, one -> abs(one) <= abs(weight))")

    boundaries = set(right_raters.approxQuantile("strength", BAND_QUANTILES, 1e-6))
    band_expr = " + ".join(
        [
            "0",
            *(
                f"CAST(signum(strength - {boundary!r}D) + 1 AS INT)"
                for boundary in boundaries
            ),
        ]
    )
    candidates = materialize(
        candidates.selectExpr("*", f"1 + nvl(leads, 0) + 2 * ({band_expr}) AS band")
    )

    # Small enough to broadcast: there are only a few dozen bands per hot item.
    bands = candidates.groupBy("item_id", "venue", "band").agg(
        F.expr("max(strength) AS strongest"), F.expr("min(user_id) AS first_id")
    )
    probes = (
        probes.withColumns({"remainder": suffix_norm, "last_score": F.col("floor")})
        .join(F.broadcast(bands), ["item_id", "venue"])
        .withColumn("dot", F.expr("remainder * strongest"))
        .withColumn("ceiling", pair_similarity(metric))
        .filter(CAN_ENTER_TOP_N)
    )
    return probes.withColumn("venue", F.expr("venue * band")), candidates.withColumn(
        "venue", F.expr("venue * band")
    )


def _filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return skew_join(df, users.select("user_id"), "user_id", "left_semi")
