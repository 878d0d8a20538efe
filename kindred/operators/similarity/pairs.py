"""Pairwise similarity and overlap for all users with at least one item in common."""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.operators.similarity import kernels
from kindred.operators.similarity.grid import Grid, choose_block_count
from kindred.operators.similarity.hits import Hits, fingerprint_vectors
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.overlaps import overlap_moments, overlapping_pairs
from kindred.operators.similarity.tiles import (
    READS_PER_COPY,
    Tiles,
    all_pairs_by_join,
    pair_similarity,
)
from kindred.operators.similarity.vectors import ItemSets, UserVectors
from kindred.plans.concurrency import compute_heavy_partition_count
from kindred.plans.joins import cross_join_summaries, skew_join, union_all
from kindred.plans.scratch import materialize, measured

# Each similarity is stored as a double.
BYTES_PER_SIMILARITY = 8

# Above this many tiles, a task processes multiple tiles.
MAX_TASKS = 1 << 20


def co_rating_counts(item_sets: ItemSets) -> DataFrame:
    """Count the common items of each unordered user pair that has at least one.

    As with the other pairwise tables, the output is quadratic in the rater count of the most popular item.
    The operators in `neighbors` and `votes` never build this table.
    """
    return _all_pairs(item_sets).select("user_id", "neighbor_id", "overlap")


def cosine_similarity(vectors: UserVectors) -> DataFrame:
    """Compute the adjusted cosine similarity of each unordered user pair that shares an item."""
    similarity = pair_similarity("cosine").alias("similarity")
    return _all_pairs(vectors).select("user_id", "neighbor_id", similarity, "overlap")


def jaccard_similarity(item_sets: ItemSets) -> DataFrame:
    """Compute the Jaccard index (intersection over union) of each unordered user pair that shares an item."""
    pairs = _all_pairs(item_sets).selectExpr("*", "n_both - overlap AS union_size")
    return pairs.selectExpr(
        "user_id",
        "neighbor_id",
        "overlap / union_size AS similarity",
        "overlap",
        "union_size",
    )


def score_user_pairs(weights: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `dot` and `overlap` to the given (`user_id`, `neighbor_id`) pairs, whose rows must be distinct.

    Both are 0 for pairs with no common items. The cost per pair is proportional to the item count of
    `user_id`, so put the user with fewer items in that column.
    """
    neighbor_weights = weights.selectExpr(
        "user_id AS neighbor_id", "item_id", "weight AS neighbor_weight"
    )
    user_items = skew_join(
        pairs, weights.select("user_id", "item_id", "weight"), "user_id"
    )
    shared_items = skew_join(user_items, neighbor_weights, ["neighbor_id", "item_id"])
    return (
        union_all([pairs, shared_items])
        .groupBy(pairs.columns)
        .agg(
            F.expr("nvl(sum(weight * neighbor_weight), 0D) AS dot"),
            F.expr("count(item_id) AS overlap"),
        )
    )


def overlap_histogram(item_sets: ItemSets) -> DataFrame:
    """Count ordered user pairs by number of common items, including zero-overlap pairs and self-pairs."""
    entries = item_sets.weights.selectExpr(
        "user_id", "item_id", "1D AS weight", "n_items", "1L AS copies"
    )
    self_pairs = item_sets.users.selectExpr("n_items AS overlap", "1L AS n_self_pairs")
    tiles = Tiles(entries, entries)
    if tiles.is_ruled_by_hits:
        counts = [*_count_overlaps_with_hot_items(entries), self_pairs]
    else:
        counts = [
            _count_user_overlaps(tiles),
            self_pairs.withColumn("n_pairs", F.col("n_self_pairs")),
        ]

    # Start with all pairs in the zero-overlap bucket, then subtract those that overlap.
    total_pairs = item_sets.users.selectExpr(
        "0L AS overlap", "count(*) * count(*) AS n_pairs"
    )
    deltas = union_all(counts).selectExpr(
        "stack(2, overlap, n_pairs, n_self_pairs, 0L, -n_pairs, 0L) AS (overlap, n_pairs, n_self_pairs)"
    )
    return (
        union_all([deltas, total_pairs])
        .groupBy("overlap")
        .agg(
            F.expr("sum(n_pairs) AS n_pairs"),
            F.expr("nvl(sum(n_self_pairs), 0) AS n_self_pairs"),
        )
        .filter("n_pairs > 0")
    )


def overlap_stats(item_sets: ItemSets) -> DataFrame:
    """Return one row with overlap statistics for all ordered pairs and the storage size of the overlapping ones."""
    n_pairs = item_sets.n_users**2
    totals = cross_join_summaries(
        overlap_moments(item_sets), similarity_storage(item_sets)
    )
    totals, stats = measured(totals, "max(overlapping_pairs) AS n_overlapping")
    # The minimum is 0 unless every pair overlaps, so the histogram is only needed in that case.
    min_overlap = (
        overlap_histogram(item_sets).agg(F.min("overlap")).first()[0]
        if stats["n_overlapping"] == n_pairs > 0
        else 0
    )
    mean_sql = f"overlap_sum / {max(n_pairs, 1)}D"
    return totals.selectExpr(
        f"if(overlapping_pairs > 0, {min_overlap}L, NULL) AS overlap_min",
        f"nullif({item_sets.most_items}L, 0L) AS overlap_max",
        f"{mean_sql} AS overlap_avg",
        f"sqrt(abs(square_sum / {max(n_pairs, 1)}D - pow({mean_sql}, 2))) AS overlap_stddev",
        "storage_bytes",
    )


def similarity_storage(item_sets: ItemSets) -> DataFrame:
    """Return one row with the count and storage size of ordered pairs that share an item, including self-pairs."""
    return overlapping_pairs(item_sets).selectExpr(
        "*", f"{BYTES_PER_SIMILARITY} * overlapping_pairs AS storage_bytes"
    )


def similarity_pair_counts(train: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row with the counts of ordered training user pairs and of (target user, training user) pairs."""
    tagged_users = union_all(
        [
            train.selectExpr("user_id", "1 AS trains"),
            targets.selectExpr("user_id", "1 AS asks"),
        ]
    )
    users = tagged_users.groupBy("user_id").agg(
        F.expr("max(trains) AS trains"), F.expr("max(asks) AS asks")
    )
    return users.selectExpr(
        "count(trains) * count(trains) AS all_pairs",
        "count(trains) * count(asks) AS target_pairs",
    )


def knn_storage_by_k(train: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Compute `knn_storage` for the users in `train` at each `k`."""
    user_count = train.select("user_id").distinct().selectExpr("count(*) AS n_users")
    sizes = user_count.select(
        "n_users", F.explode(F.lit(list(k_values)).cast("array<long>")).alias("k")
    )
    return sizes.select("k", knn_storage(F.col("n_users")).alias("storage_bytes"))


def knn_storage(n_users: Column) -> Column:
    """Return the bytes needed to store the top `k` similarities of every user."""
    return F.least("k", n_users) * n_users * BYTES_PER_SIMILARITY


def _all_pairs(item_sets: ItemSets) -> DataFrame:
    """Compute `dot`, `overlap` and summed item counts (`n_both`) for each overlapping user pair, smaller id first.

    Pairs far outnumber ratings, so they are never shuffled: each is aggregated in the task that generates its terms.
    Tasks are partitioned by user if the ratings are small enough to broadcast, and by pair of user blocks otherwise.
    Blocks are read directly from storage unless replicating their rater lists through the shuffle is cheaper.
    """
    spark = item_sets.entries.sparkSession
    limits = Limits.of(spark)
    if item_sets.n_entries <= limits.broadcast_ratings:
        right = item_sets.weights.toDF(
            *(
                name if name == "item_id" else f"their_{name}"
                for name in item_sets.weights.columns
            )
        )
        left = item_sets.weights.repartition(
            compute_heavy_partition_count(spark), "user_id"
        ).sortWithinPartitions("user_id")
        terms = left.join(F.broadcast(right), "item_id").filter(
            "user_id < their_user_id"
        )
        group_keys = "user_id", "their_user_id AS neighbor_id"
    else:
        rater_counts = materialize(
            item_sets.entries.groupBy("item_id").count().select("count")
        )
        n_products = rater_counts.selectExpr("sum(pow(count, 2))").first()[0]
        blocks_for_pairs = sqrt(
            max(
                n_products / limits.tile_pairs, 2 * compute_heavy_partition_count(spark)
            )
        )
        n_blocks = ceil(
            max(blocks_for_pairs, item_sets.n_entries / limits.block_ratings)
        )
        n_copies = rater_counts.selectExpr(
            f"sum(double(count) * least(count - 1, {n_blocks}))"
        ).first()[0]
        n_grid_blocks = max(
            choose_block_count(item_sets.weights, item_sets.n_entries),
            ceil(sqrt(n_products / limits.tile_pairs)),
        )
        if (
            n_copies > limits.copied_ratings
            and n_grid_blocks * item_sets.n_entries <= READS_PER_COPY * n_copies
        ):
            return _pairs_in_grid(item_sets, n_grid_blocks)
        terms = _terms_in_tiles(item_sets, n_blocks)
        group_keys = (
            "task",
            "least(user_id, their_user_id) AS user_id",
            "greatest(user_id, their_user_id) AS neighbor_id",
        )
    aggregates = (
        "sum(weight * their_weight) AS dot",
        "count(*) AS overlap",
        "max(n_items + their_n_items) AS n_both",
    )
    return terms.groupBy(*map(F.expr, group_keys)).agg(*map(F.expr, aggregates))


def _pairs_in_grid(item_sets: ItemSets, n_blocks: int) -> DataFrame:
    """Compute `_all_pairs` from stored blocks, falling back to a join for users that exceed the block size."""
    max_items = Limits.of(item_sets.entries.sparkSession).block_ratings
    fits_in_block = f"n_items <= {max_items}"
    pairs = Grid.triangle(item_sets.weights.filter(fits_in_block), n_blocks).run(
        kernels.ascending_pairs, kernels.PAIR_SCHEMA
    )
    if item_sets.most_items <= max_items:
        return pairs
    wide_pairs = all_pairs_by_join(
        item_sets.weights.filter(f"NOT {fits_in_block}"), item_sets.weights
    )
    unique_wide_pairs = wide_pairs.filter(
        f"neighbor_{fits_in_block} OR user_id < neighbor_id"
    )
    ordered_ids = "least(user_id, neighbor_id)", "greatest(user_id, neighbor_id)"
    return pairs.union(
        unique_wide_pairs.selectExpr(
            *ordered_ids, "dot", "overlap", "n_items + neighbor_n_items"
        )
    )


def _terms_in_tiles(item_sets: ItemSets, n_blocks: int) -> DataFrame:
    """Return one row per unordered pair of ratings of the same item, partitioned by its tile's `task`.

    Users are hashed into blocks, and each pair of blocks forms a tile. A rating is replicated to the tiles where
    its item has another rater, which spreads the quadratic cost of a hot item across all of them.
    """
    n_tasks = min(n_blocks * (n_blocks + 1) // 2, MAX_TASKS)

    rater_lists = item_sets.weights.groupBy(
        "item_id", F.expr(f"pmod(xxhash64(user_id), {n_blocks}) AS block")
    )
    rater_lists = materialize(
        rater_lists.agg(
            F.expr("collect_list(struct(user_id, weight, n_items)) AS raters")
        )
    )
    # Join to the item's block ids first, so that each block of a hot item is joined in a separate task.
    right_lists = rater_lists.toDF("item_id", "their_block", "their_raters")
    routed = skew_join(rater_lists, right_lists.drop("their_raters"), "item_id")
    routed = routed.filter(
        "block < their_block OR (block = their_block AND size(raters) > 1)"
    )
    task_sql = f"CAST((their_block * (their_block + 1) DIV 2 + block) % {n_tasks} AS INT) AS task"
    return (
        skew_join(routed, right_lists.hint("merge"), ["item_id", "their_block"])
        .selectExpr(
            task_sql, "block < their_block AS are_apart", "raters", "their_raters"
        )
        .repartitionById(n_tasks, "task")
        .selectExpr("task", "are_apart", "their_raters", "inline(raters)")
        .selectExpr(
            "*", "inline(their_raters) AS (their_user_id, their_weight, their_n_items)"
        )
        .filter("are_apart OR user_id < their_user_id")
    )


def _count_user_overlaps(tiles: Tiles) -> DataFrame:
    """Run `kernels.overlap_counts` and add the counts for wide users excluded from the tiles."""
    counts = tiles.run(kernels.overlap_counts, kernels.COUNT_SCHEMA)
    if not tiles.has_wide_users:
        return counts
    hot_overlap_sql = (
        "size(array_compact(zip_with(hits, neighbor_hits, (own, theirs) -> own * theirs)))"
        if tiles.n_hits
        else "0"
    )
    wide_pairs = all_pairs_by_join(
        tiles.wide, tiles.right, ["copies", "hits"] if tiles.n_hits else ["copies"]
    ).selectExpr(
        "overlap",
        f"CAST({hot_overlap_sql} AS BIGINT) AS shared_hits",
        "copies * neighbor_copies AS n",
    )
    deltas = wide_pairs.selectExpr(
        "stack(2, overlap + shared_hits, n, shared_hits, -n) AS (overlap, n_pairs)"
    )
    return counts.unionByName(deltas.filter("overlap > 0"))


def _count_overlaps_with_hot_items(entries: DataFrame) -> list[DataFrame]:
    """Return partial counts that sum to the overlapping pair counts, without pairing all raters of a hot item.

    Users with identical hot items are merged, and all pairs are first counted by hot-item overlap alone.
    Pairs that also share other items are then moved to the bucket for their total overlap.
    """
    entries = _merge_duplicate_users(entries)
    hot_items = Hits.find(entries, entries)
    if not hot_items.items:
        return [
            _count_user_overlaps(Tiles(entries, entries)),
            _count_overlaps_among_duplicates(entries),
        ]

    tail_entries = hot_items.carried(
        entries.filter(~hot_items.is_hit), hot_items.fans(entries)
    )
    hot_entries = entries.filter(hot_items.is_hit)
    merged_hot_entries = _merge_duplicate_users(hot_entries)
    hot_raters = (
        hot_items.listed(hot_items.fans(merged_hot_entries)).withColumn(
            "is_target", F.lit(True)
        )
        if hot_items.are_dense
        else merged_hot_entries
    )
    return [
        _count_user_overlaps(
            Tiles(
                hot_raters,
                hot_raters,
                size="1",
                n_hits=hot_items.are_dense * len(hot_items.items),
            )
        ),
        _count_overlaps_among_duplicates(merged_hot_entries),
        _count_user_overlaps(
            Tiles(tail_entries, tail_entries, n_hits=len(hot_items.items))
        ),
        _count_overlaps_among_duplicates(entries),
        _count_overlaps_among_duplicates(hot_entries).withColumn(
            "n_pairs", -F.col("n_pairs")
        ),
    ]


def _merge_duplicate_users(entries: DataFrame) -> DataFrame:
    """Deduplicate users with identical item sets, summing their `copies`."""
    by_fingerprint = fingerprint_vectors(entries, "copies").groupBy("fingerprint")
    merged = by_fingerprint.agg(
        F.expr("min(user_id) AS user_id"), F.expr("sum(copies) AS copies")
    )
    unique_users = merged.select("user_id", "fingerprint.n_items", "copies")
    return materialize(
        skew_join(
            entries.select("user_id", "item_id", "weight"), unique_users, "user_id"
        )
    )


def _count_overlaps_among_duplicates(entries: DataFrame) -> DataFrame:
    users = entries.groupBy("user_id", "copies").agg(F.expr("count(*) AS overlap"))
    return users.selectExpr("overlap", "copies * copies AS n_pairs")
