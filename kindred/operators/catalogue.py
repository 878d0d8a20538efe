"""Exact top-N unseen items per user over the whole catalogue, without scoring the user-item cross join.

The catalogue is sorted by score upper bound, and only a short prefix is scored for each user. The rest
is summarized in pages that double in size, each with an upper bound on its items' scores. A user's
top-N is final once no unscanned page could beat its last entry, including on tie-breaks. Only the
remaining users continue to the next pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.rounding import round_score
from kindred.operators.ratings import PAIR_KEYS
from kindred.plans.joins import skew_join, union_all
from kindred.plans.ranking import CAN_ENTER_TOP_N, Order, number_rows, top_n
from kindred.plans.scratch import materialize

# Positions per chunk. Joining by chunk takes one lookup per chunk instead of one per item.
CHUNK_SIZE = 32

# All users scan the leading chunks, so broadcast this many per sort order. Later chunks use a shuffle join.
BROADCAST_CHUNKS = 2_048

# A user's scan is split across multiple tasks if it covers more chunks than this.
CHUNKS_PER_ROW = 128

# Maximum growth of a user's scan depth per pass. An improved cutoff often makes a deeper scan unnecessary.
DEPTH_GROWTH_FACTOR = 16

# Allows for floating-point error when interpolating an upper bound.
UPPER_BOUND_TOLERANCE = 1e-14


@dataclass(frozen=True)
class RankedCatalogue:
    """Items in three sort orders, identified by `lane`, with per-page score upper bounds for each.

    The upper bound depends on a single user feature, `trait`. The sort orders correspond to its minimum,
    a typical value and its maximum. Users at either extreme need a dedicated sort order because whole
    ranges of items tie for them and are then ordered by id.
    """

    chunks: DataFrame
    pages: DataFrame
    traits: tuple[float, float, float]
    size: int

    @classmethod
    def build(
        cls,
        items: DataFrame,
        upper_bound: Callable[[Column], Column],
        traits: tuple[float, float, float],
    ) -> "RankedCatalogue":
        """Rank `items`. `upper_bound(trait)` must bound an item's score from above and be linear in `trait`."""
        with_bounds = items.withColumns(
            {
                f"top_{lane}": upper_bound(F.lit(trait))
                for lane, trait in enumerate(traits)
            }
        )
        # The middle sort order covers a range of `trait` values, so rounding may only remove floating-point noise.
        sort_keys = F.array(
            round_score(F.col("top_0")),
            round_score(F.col("top_1"), 12),
            round_score(F.col("top_2")),
        )
        exploded = with_bounds.select(
            "*", F.posexplode(sort_keys).alias("lane", "merit")
        )
        numbered, n_rows = number_rows(
            exploded.orderBy("lane", F.desc("merit"), "item_id")
        )
        size = n_rows // len(traits)
        ranked_items = numbered.withColumn(
            "position", F.expr(f"position - lane * {size}L")
        )
        chunks = _collect_chunks(ranked_items, items.columns, ["lane"])
        return cls(chunks, _compute_page_bounds(ranked_items), traits, size)

    def best_unseen(
        self, users: DataFrame, seen: DataFrame, score: Column, n: int
    ) -> DataFrame:
        """Return `user_id`, `item_id`, rounded `score` and `rank` for each user's top `n` items not in `seen`.

        `users` needs `user_id`, `trait`, an approximate count `n_seen`, and any non-item columns used by
        `score`. Ties go to the smaller item id. Items scanned in an earlier pass are not scored again.
        """
        low, _, high = self.traits
        pending = users.selectExpr(
            "*",
            f"CASE WHEN trait <= {low}D THEN 0 WHEN trait < {high}D THEN 1 ELSE 2 END AS lane",
            f"{_page_end(f'{2 * n} + n_seen DIV 4')} AS depth",
            "0L AS n_read",
            "CAST(NULL AS DOUBLE) AS last_score",
        )
        final_results = []
        partial_results = []
        catalogue = self
        seen = seen.select(PAIR_KEYS).distinct()
        while True:
            scored = (
                _read_positions(pending, catalogue.chunks, self.size)
                .withColumn("score", round_score(score))
                .filter("last_score IS NULL OR score >= last_score")
            )
            unseen = exclude_seen(scored.select(*PAIR_KEYS, "score"), seen)
            top_items = materialize(
                top_n_by_score(union_all([unseen, *partial_results]), n)
            )
            pending = materialize(catalogue._unsettled(pending, top_items, n))
            if pending.isEmpty():
                return union_all([*final_results, top_items])
            if not final_results:
                catalogue = replace(
                    self, chunks=materialize(self.chunks), pages=materialize(self.pages)
                )
            final_results.append(top_items.join(pending, "user_id", "left_anti"))
            partial_results = [
                top_items.join(pending, "user_id", "left_semi").drop("rank")
            ]
            seen = materialize(
                skew_join(seen, pending.select("user_id"), "user_id", "left_semi")
            )

    def _unsettled(self, users: DataFrame, top_items: DataFrame, n: int) -> DataFrame:
        """Return the users whose top `n` could be changed by an unscanned page, with their next scan `depth`."""
        low, middle, high = self.traits
        # The maximum of linear functions is convex, so linear interpolation gives an upper bound.
        upper_bound = f"""top_1 + if(trait < {middle}D, (top_0 - top_1) * ({middle}D - trait) / {middle - low}D,
                                                    (top_2 - top_1) * (trait - {middle}D) / {high - middle}D)"""
        candidate_pages = (
            users.select("user_id", "trait", "lane", "depth")
            .join(get_top_n_cutoffs(top_items, n), "user_id", "left")
            .join(F.broadcast(self.pages), "lane")
            .filter("page_end > depth")
            .withColumn(
                "ceiling",
                round_score(F.expr(f"{upper_bound} + {UPPER_BOUND_TOLERANCE}")),
            )
            .filter(CAN_ENTER_TOP_N)
        )
        next_depths = candidate_pages.groupBy("user_id", "last_score").agg(
            F.expr(f"max(least(page_end, depth * {DEPTH_GROWTH_FACTOR})) AS depth")
        )
        return (
            users.withColumn("n_read", F.col("depth"))
            .drop("depth", "last_score")
            .join(next_depths, "user_id")
        )


def top_n_unseen(
    users: DataFrame, items: DataFrame, order: Order, seen: DataFrame, n: int
) -> DataFrame:
    """Return each user's first `n` items not in `seen`, with their `rank` in an `order` shared by all users.

    `users` needs `user_id` and `n_seen`, an upper bound on the user's number of seen items.
    """
    numbered, size = number_rows(items.orderBy(*order))
    scan_ranges = users.selectExpr("*", "0L AS n_read", f"n_seen + {n} AS depth")
    candidates = _read_positions(
        scan_ranges, _collect_chunks(numbered, items.columns), size
    )
    top_items = top_n(
        exclude_seen(candidates, seen.select(PAIR_KEYS).distinct()),
        ["user_id"],
        ["position"],
        n,
    )
    return top_items.select(*users.columns, *items.columns, "rank")


def top_n_by_score(scored: DataFrame, n: int) -> DataFrame:
    """Return each user's top `n` items by `score`, with their `rank`. Ties go to the smaller item id."""
    return top_n(scored, ["user_id"], [F.desc("score"), "item_id"], n)


def get_top_n_cutoffs(top_items: DataFrame, n: int) -> DataFrame:
    """Return the `last_score` and `last_id` at rank `n`, omitting users with fewer than `n` items."""
    return top_items.filter(f"rank = {n}").selectExpr(
        "user_id", "score AS last_score", "item_id AS last_id"
    )


def _page_end(position: str) -> str:
    """Return a SQL expression for the smallest power of two greater than `position`."""
    return f"shiftleft(1L, length(bin({position})))"


def _compute_page_bounds(ranked_items: DataFrame) -> DataFrame:
    """Compute each page's score upper bounds and minimum item id: at most 2 x 64 rows per sort order.

    Items tied with a page's first item are aggregated separately. When a top-N cutoff falls within a long
    tie, the tie-break then uses their ids rather than the smaller id of a lower-scoring item.
    """
    paged = ranked_items.withColumn("page_end", F.expr(_page_end("position")))
    page_starts = paged.filter("position * 2 = page_end").selectExpr(
        "lane", "page_end", "merit AS lead_merit"
    )
    return (
        paged.join(F.broadcast(page_starts), ["lane", "page_end"])
        .groupBy("lane", "page_end", F.expr("merit = lead_merit AS ties_with_lead"))
        .agg(
            F.expr("min(item_id) AS first_id"),
            *(F.expr(f"max(top_{lane}) AS top_{lane}") for lane in range(3)),
        )
    )


def _collect_chunks(
    numbered: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    chunks = numbered.groupBy(*keys, F.expr(f"position DIV {CHUNK_SIZE} AS chunk"))
    return chunks.agg(F.collect_list(F.struct("position", *columns)).alias("items"))


def _read_positions(users: DataFrame, chunks: DataFrame, size: int) -> DataFrame:
    """Join each user to the items at positions from `n_read` (inclusive) to `depth` (exclusive)."""
    last_chunk = f"(least(depth, {max(size, 1)}L) - 1) DIV {CHUNK_SIZE}"
    lookups = (
        users.selectExpr(
            "*",
            f"explode(sequence(n_read DIV {CHUNK_SIZE}, {last_chunk}, {CHUNKS_PER_ROW}L)) AS start",
        )
        .repartition(
            int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "user_id",
            "start",
        )
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {CHUNKS_PER_ROW - 1}, {last_chunk}))) AS chunk",
        )
    )
    join_keys = chunks.drop("items").columns
    is_broadcast = f"chunk < {BROADCAST_CHUNKS}"
    joined = lookups.join(F.broadcast(chunks.filter(is_broadcast)), join_keys)
    if size > BROADCAST_CHUNKS * CHUNK_SIZE:
        shuffle_lookups = lookups.filter(
            f"depth > {BROADCAST_CHUNKS * CHUNK_SIZE} AND NOT {is_broadcast}"
        )
        joined = joined.unionByName(
            skew_join(shuffle_lookups, chunks.hint("merge"), join_keys)
        )
    return joined.select(*users.columns, F.inline("items")).filter(
        "position >= n_read AND position < depth"
    )


def exclude_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop candidates that appear in `seen`, which holds distinct user-item pairs."""
    # An anti join would be pushed into both branches of a union, and sort `seen` twice.
    flagged = candidates.join(
        seen.selectExpr("*", "true AS is_seen"), PAIR_KEYS, "left"
    )
    return flagged.filter("is_seen IS NULL").drop("is_seen")
