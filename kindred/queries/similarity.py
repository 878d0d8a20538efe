"""Queries for user similarity, nearest neighbors and the neighbor graph."""

from pyspark.sql import DataFrame, SparkSession

from kindred.jobs.refresh import StoredNeighbors
from kindred.operators import graph
from kindred.operators.evaluation import K_GRID
from kindred.operators.predictors import TrainingSet
from kindred.operators.similarity import approximate, neighbors, pairs
from kindred.plans.concurrency import run_concurrently
from kindred.plans.scratch import new_scratch_path
from kindred.queries.inputs import held_out, load_rating_log, load_training_set
from kindred.sources.warehouse import Warehouse


def co_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-rated items for each pair of training users with at least one."""
    return pairs.co_rating_counts(load_training_set(spark, data_dir).item_sets)


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted cosine similarity for each pair of training users with a co-rated item."""
    return pairs.cosine_similarity(load_training_set(spark, data_dir).vectors)


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity for each pair of training users with a co-rated item."""
    return pairs.jaccard_similarity(load_training_set(spark, data_dir).item_sets)


def overlap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all ordered user pairs by number of co-rated items, which is the support for each similarity."""
    return pairs.overlap_histogram(load_training_set(spark, data_dir).item_sets)


def overlap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of overlap across all ordered training user pairs."""
    return pairs.overlap_stats(load_training_set(spark, data_dir).item_sets).drop(
        "storage_bytes"
    )


def similarity_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes needed to store one similarity per overlapping pair of training users."""
    return pairs.similarity_storage(load_training_set(spark, data_dir).item_sets)


def log_overlap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact overlap statistics and similarity storage size for the full rating log.

    The log is skewed: each hot item is rated by a third of all users.
    """
    return pairs.overlap_stats(TrainingSet(load_rating_log(spark, data_dir)).item_sets)


def similarity_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the similarities a dense model would compute, for all users and for test users only."""
    training_set, test_df = held_out(spark, data_dir)
    return pairs.similarity_pair_counts(training_set.ratings, test_df)


def knn_storage_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes needed to store full neighbor lists for each k in `K_GRID`."""
    return pairs.knn_storage_by_k(load_training_set(spark, data_dir).ratings, K_GRID)


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 200 nearest neighbors by adjusted cosine similarity, excluding the user."""
    return neighbors.nearest_neighbors(
        load_training_set(spark, data_dir).vectors, k=200
    )


def nearest_neighbors_with_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 943 nearest neighbors, with the user ranked first. Filter by rank for any smaller k."""
    return neighbors.nearest_neighbors_with_self(
        load_training_set(spark, data_dir).vectors, k=943
    )


def log_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's top 30 neighbors with positive cosine similarity, using the pruned index.

    Runs on the full rating log, including its hot items and guest account.
    """
    weights_df = TrainingSet(load_rating_log(spark, data_dir)).vectors.weights
    return neighbors.pruned_neighbors(weights_df, weights_df, k=30)


def jaccard_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's 30 nearest neighbors by Jaccard similarity of rated items, ignoring rating values."""
    return neighbors.nearest_neighbors(
        load_training_set(spark, data_dir).item_sets, k=30, metric="jaccard"
    )


def new_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30 most similar training users for each user in `personal_sheets`, without refitting."""
    personal_set = TrainingSet(Warehouse(spark, data_dir).table("personal_sheets"))
    training_set = load_training_set(spark, data_dir)
    return neighbors.new_user_neighbors(
        *run_concurrently(
            spark, lambda: personal_set.vectors, lambda: training_set.vectors
        ),
        k=30
    )


def refresh_neighbors(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Persist a top-30 neighbor table, refresh it with the personal ratings and return the new and previous ranks."""
    warehouse = Warehouse(spark, data_dir)
    neighbor_store = StoredNeighbors(
        spark, folder or new_scratch_path(spark, "neighbors"), k=30
    )
    neighbor_store.fit(warehouse.table("train_ratings"))
    neighbor_store.refresh(warehouse.table("personal_sheets"))
    return neighbor_store.movements()


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's 30 nearest neighbors by adjusted cosine similarity, pruning low-weight ratings."""
    return approximate.approx_nearest_neighbors(
        load_training_set(spark, data_dir).vectors, k=30
    )


def approx_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs in the full log with Jaccard similarity of at least 0.5, such as duplicate accounts."""
    return approximate.find_similar_item_sets(
        load_rating_log(spark, data_dir), threshold=0.5
    )


def approx_similarity_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the compute and storage cost of all-pairs similarity on the full log without running it."""
    return approximate.approx_similarity_storage(load_rating_log(spark, data_dir))


def user_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into the connected components of the mutual 3-nearest-neighbor graph."""
    vectors = load_training_set(spark, data_dir).vectors
    return graph.taste_groups(vectors.users, neighbors.positive_neighbors(vectors, k=3))


def neighbor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's centrality in the 30-nearest-neighbor graph."""
    vectors = load_training_set(spark, data_dir).vectors
    return graph.neighbor_influence(
        vectors.users, neighbors.positive_neighbors(vectors, k=30)
    )
