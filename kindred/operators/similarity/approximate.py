"""Similarity queries that avoid scoring every overlapping pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.operators.ratings import PAIR_KEYS
from kindred.operators.similarity import kernels
from kindred.operators.similarity.limits import Limits
from kindred.operators.similarity.neighbors import top_k_matches
from kindred.operators.similarity.pairs import BYTES_PER_SIMILARITY, score_user_pairs
from kindred.operators.similarity.tiles import Tiles, all_pairs_by_join
from kindred.operators.similarity.vectors import UserVectors
from kindred.plans.joins import skew_join, union_all
from kindred.plans.ranking import top_n
from kindred.plans.scratch import materialize

# Prefixes are only extended with items that have at most this many raters.
RARE_ITEM_RATERS = 200

# Number of 64-bit words in an item set's bitmap signature. Each item flips one bit.
SIGNATURE_WORDS = 4

# Tolerance that stops floating-point error from rounding an exact integer up to the next one.
EPSILON = 1e-9


def approx_nearest_neighbors(
    vectors: UserVectors, k: int, deferred_share: float = 0.1
) -> DataFrame:
    """Return each user's approximate top `k` positive cosine neighbours, with exact similarities.

    Most products come from ratings of popular items that are near the user's mean and contribute little.
    These are deferred: they are looked up only for pairs that they could plausibly move into the top `k`.
    No posting list is truncated and the candidate count is not capped, so recall holds as items gain raters.
    """
    weights = vectors.weights.filter("weight != 0")
    return top_k_matches(
        Tiles(defer_low_weight_entries(weights, k, deferred_share), weights), k
    ).drop("overlap")


def defer_low_weight_entries(weights: DataFrame, k: int, max_share: float) -> DataFrame:
    """Materialize the weights with `is_deferred` and `reach`, the L2 norm of the user's deferred weights.

    An entry is low-weight if its largest product with any rater of its item is below the products that another
    of the user's entries has with `k` users. The costliest are deferred, up to `max_share` of the squared norm.
    """
    signed_weights = weights.selectExpr(
        "*", "weight > 0 AS is_for", "abs(weight) AS heft"
    )
    item_stats = (
        top_n(signed_weights, ["item_id", "is_for"], [F.desc("heft"), "user_id"], k + 1)
        .groupBy("item_id", "is_for")
        .agg(
            F.expr("max(heft) AS strongest"),
            F.expr(f"max(if(rank = {k + 1}, heft, 0D)) AS last_strong"),
        )
        .join(_count_raters_per_item(weights), "item_id")
    )
    # Nothing is deferred for users with too many entries to sort in one task.
    is_sortable = f"n_items <= {Limits.of(weights.sparkSession).block_ratings}"
    user_window = "PARTITION BY user_id"
    cumulative_window = f"{user_window} ORDER BY weight * weight / n_raters, item_id"
    flagged = (
        skew_join(signed_weights.filter(is_sortable), item_stats, ["item_id", "is_for"])
        .selectExpr(
            "*",
            f"heft * strongest < max(heft * last_strong) OVER ({user_window}) AS is_light",
        )
        .selectExpr(
            "*",
            f"sum(if(is_light, weight * weight, 0)) OVER ({cumulative_window}) AS spent",
        )
        .selectExpr(
            *weights.columns, f"is_light AND spent <= {max_share}D AS is_deferred"
        )
        .selectExpr(
            "*",
            f"sqrt(sum(if(is_deferred, weight * weight, 0)) OVER ({user_window})) AS reach",
        )
    )
    return materialize(
        flagged.union(
            weights.filter(f"NOT {is_sortable}").selectExpr("*", "false", "0D")
        )
    )


def find_similar_item_sets(ratings: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all user pairs whose sets of rated items have a Jaccard similarity of at least `threshold`.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007; Xiao et al., 2008), which has no false negatives.
    With each user's items sorted rarest first, two matching users must share an item in their prefixes.
    Popular items sort last, so they only generate candidates among users who rated little else.
    """
    entries, users = _item_sets(ratings)
    with_counts = skew_join(
        _with_set_sizes(entries, users),
        _count_raters_per_item(entries),
        "item_id",
        "left",
    )
    prefixes = materialize(_build_prefixes(with_counts, threshold))
    short_prefixes, long_prefixes = (
        prefixes.filter(f"position <= {size}").selectExpr(
            *PAIR_KEYS, "weight", "n_items", f"n_items - {size} AS n_hidden"
        )
        for size in ("short_prefix", "long_prefix")
    )
    min_overlap = f"{threshold / (1 + threshold)}D * n_both - {EPSILON}"
    candidates = (
        _overlapping_pairs(
            Tiles(short_prefixes, long_prefixes), ["n_items", "n_hidden"]
        )
        .selectExpr("*", "n_items + neighbor_n_items AS n_both")
        .filter(
            "n_items < neighbor_n_items OR (n_items = neighbor_n_items AND user_id < neighbor_id)"
        )
        .filter(
            f"least(n_items, overlap + greatest(n_hidden, neighbor_n_hidden)) >= {min_overlap}"
        )
    )
    # The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    joined = skew_join(
        candidates, users.select("user_id", "signature"), "user_id", "left"
    )
    joined = skew_join(
        joined,
        users.selectExpr("user_id AS neighbor_id", "signature AS theirs"),
        "neighbor_id",
        "left",
    )
    hamming_distance = " + ".join(
        f"bit_count(signature[{word}] ^ theirs[{word}])"
        for word in range(SIGNATURE_WORDS)
    )
    filtered_candidates = joined.filter(
        f"(n_both - ({hamming_distance})) / 2 >= {min_overlap}"
    )
    return (
        score_user_pairs(
            entries,
            materialize(filtered_candidates.select("user_id", "neighbor_id", "n_both")),
        )
        .selectExpr(
            "least(user_id, neighbor_id) AS user_id",
            "greatest(user_id, neighbor_id) AS neighbor_id",
            "overlap",
            "overlap / (n_both - overlap) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )


def approx_similarity_storage(
    ratings: DataFrame, n_samples: int = 10_000, relative_error: float = 0.02
) -> DataFrame:
    """Return one row with the compute cost and estimated storage size of all-pairs similarity.

    A user pair contributes one product per common item, so the number of pairs is the number of
    products times their mean of 1 / overlap (Karp and Luby, 1983). The mean is estimated from a random
    sample of products, which grows until the standard error is within `relative_error`.
    """
    entries, users = _item_sets(ratings)
    n_users = users.count()
    totals = _count_raters_per_item(entries).selectExpr(
        "nvl(sum(n_raters), 0)", "nvl(sum(n_raters * n_raters), 0)"
    )
    n_entries, n_products = totals.first()
    n_cross_user_products = n_products - n_entries
    while True:
        n_buckets = max(1, n_cross_user_products // n_samples)
        mean, std_error = _mean_inverse_overlap(entries, users, n_buckets)
        if n_buckets == 1 or std_error < relative_error * mean:
            break
        n_samples *= 8

    n_overlapping_pairs = min(n_users + round(n_cross_user_products * mean), n_users**2)
    return ratings.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{n_users}L AS n_users",
        f"{n_users**2}L AS all_pairs",
        f"{n_products}L AS n_products",
        f"{n_overlapping_pairs}L AS overlapping_pairs",
        f"{BYTES_PER_SIMILARITY * n_overlapping_pairs}L AS storage_bytes",
    )


def _overlapping_pairs(tiles: Tiles, user_fields: list[str]) -> DataFrame:
    """Return `dot`, `overlap` and both users' integer `user_fields` for each left-right pair sharing an item."""
    fields_ddl = "".join(
        f", {field} long, neighbor_{field} long" for field in user_fields
    )
    schema = f"user_id long, neighbor_id long, dot double, overlap long{fields_ddl}"
    pairs = tiles.run(kernels.all_pairs, schema, fields=user_fields)
    return (
        pairs.unionByName(all_pairs_by_join(tiles.wide, tiles.right, user_fields))
        if tiles.has_wide_users
        else pairs
    )


def _item_sets(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct user-item pairs with weight 1, and the users with `n_items` and a bitmap `signature`."""
    pairs = materialize(ratings.select(PAIR_KEYS).distinct())
    bits = pairs.selectExpr(
        "user_id",
        f"CAST(pmod(xxhash64(item_id), {64 * SIGNATURE_WORDS}) AS INT) AS bit",
    )
    words = (
        f"bit_xor(if(bit DIV 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(SIGNATURE_WORDS)
    )
    users = materialize(
        bits.groupBy("user_id").agg(
            F.expr("count(*) AS n_items"),
            F.expr(f"array({', '.join(words)}) AS signature"),
        )
    )
    return pairs.selectExpr("*", "1D AS weight"), users


def _with_set_sizes(entries: DataFrame, users: DataFrame) -> DataFrame:
    return skew_join(entries, users.select("user_id", "n_items"), "user_id", "left")


def _count_raters_per_item(entries: DataFrame) -> DataFrame:
    return entries.groupBy("item_id").agg(F.expr("count(*) AS n_raters"))


def _build_prefixes(entries: DataFrame, threshold: float) -> DataFrame:
    """Return each user's rarest items by `position`, with the prefix lengths for matching larger and smaller sets.

    The short prefix is extended with additional rare items: they are cheap to compare, and pairs that share
    too few of them can be pruned without checking the rest. Users with too many items to sort in one task
    use their full item set as the prefix.
    """
    is_sortable = f"n_items <= {Limits.of(entries.sparkSession).block_ratings}"
    user_window = Window.partitionBy("user_id")

    def prefix_length_sql(overlap_share: float) -> str:
        return f"n_items - ceil({overlap_share}D * n_items - {EPSILON}) + 1"

    long_prefix = prefix_length_sql(threshold)
    sorted_entries = (
        entries.filter(is_sortable)
        .withColumn(
            "position", F.row_number().over(user_window.orderBy("n_raters", "item_id"))
        )
        .withColumn(
            "n_rare",
            F.count_if(F.col("n_raters") <= RARE_ITEM_RATERS).over(user_window),
        )
        .selectExpr(
            "*",
            f"least(greatest({prefix_length_sql(2 * threshold / (1 + threshold))}, n_rare), {long_prefix}) AS short_prefix",
            f"{long_prefix} AS long_prefix",
        )
    )
    unsorted_entries = entries.filter(f"NOT {is_sortable}").selectExpr(
        "*", "1 AS position", "n_items AS short_prefix", "n_items AS long_prefix"
    )
    return (
        union_all([sorted_entries, unsorted_entries])
        .filter("position <= long_prefix")
        .drop("n_rare", "n_raters")
    )


def _mean_inverse_overlap(
    entries: DataFrame, users: DataFrame, n_buckets: int
) -> tuple[float, float]:
    """Estimate the mean of 1 / overlap and its standard error, sampling one in `n_buckets` cross-user products.

    Each rating is hashed into a bucket independently for each side, and the bucket is part of the join key.
    """
    left, right = (
        _with_set_sizes(entries, users).selectExpr(
            "item_id",
            f"struct(n_items, user_id) AS {side}",
            f"pmod(xxhash64('{side}', user_id, item_id), {n_buckets}) AS bucket",
        )
        for side in ("one", "other")
    )
    sampled_pairs = (
        left.join(right, ["item_id", "bucket"])
        .filter("one != other")
        .groupBy(
            F.expr("least(one, other).user_id AS user_id"),
            F.expr("greatest(one, other).user_id AS neighbor_id"),
        )
        .agg(F.expr("count(*) AS n_draws"))
    )
    moments = score_user_pairs(entries, materialize(sampled_pairs)).selectExpr(
        "sum(n_draws) AS n",
        "sum(n_draws / overlap) / sum(n_draws) AS mean",
        "sum(n_draws / overlap / overlap) / sum(n_draws) AS mean_square",
    )
    return tuple(
        moments.selectExpr(
            "nvl(mean, 0D)", "nvl(sqrt(abs(mean_square - mean * mean) / n), 0D)"
        ).first()
    )
