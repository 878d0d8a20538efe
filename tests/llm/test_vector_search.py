import numpy as np
import pyarrow as pa
import pytest

from kindred.llm import queries, vector_search
from kindred.llm.binary_codes import BinaryCode, MultiIndex
from kindred.llm.code_index import IndexCell, Substrings, find_near_codes
from kindred.llm.vector_search import SearchSettings, find_nearest_vectors
from tests.compare import assert_rows
from tests.llm.samples import add_clashing_columns


def create_embeddings_df(spark, ids, vectors):
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return add_clashing_columns(spark.createDataFrame(table))


def units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def recall(result_df, matrix: np.ndarray) -> float:
    """Return recall@5 with every 50th row as a query, asserting that all scores are exact."""
    similarities = units(matrix)[::50] @ units(matrix).T
    neighbors = {}
    hits = 0
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            similarities[row.query_id // 50, row.vec_id], abs=1e-12
        )
        neighbors.setdefault(row.query_id, []).append((-row.score, row.vec_id))
        assert row.rank == len(neighbors[row.query_id])
    for query_id, scores in zip(range(0, len(matrix), 50), similarities):
        assert len(neighbors[query_id]) == 5 and neighbors[query_id] == sorted(
            neighbors[query_id]
        )
        scores[query_id] = -2
        hits += len(
            set(np.argsort(-scores)[:5]) & {vec_id for _, vec_id in neighbors[query_id]}
        )
    return hits / 5 / len(similarities)


def test_probing_returns_exact_codes_at_each_hamming_distance():
    rng = np.random.default_rng(0)
    bits = rng.random((400, 128)) < np.linspace(0, 1, 400)[:, None]
    codes = np.packbits(bits ^ (rng.random(128) < 0.5), axis=1).view(np.uint64)
    shells = list(MultiIndex(codes).shells(codes[0]))
    assert [sorted(rows) for _, rows in shells] == [
        np.flatnonzero(bits.sum(axis=1) == r).tolist() for r in range(129)
    ]


def generate_clustered_codes(n_codes: int, flip_prob: float) -> np.ndarray:
    rng = np.random.default_rng(n_codes)
    bits = np.repeat(rng.random((n_codes // 10, 128)) < 0.5, 10, axis=0) ^ (
        rng.random((n_codes, 128)) < flip_prob
    )
    return np.packbits(bits, axis=1).view(np.uint64)


def create_codes_df(spark, codes: np.ndarray, substrings: Substrings):
    columns = {
        "code": [row.tobytes() for row in codes],
        "substrings": substrings.cut(codes).tolist(),
    }
    return spark.createDataFrame(pa.table({"vec_id": np.arange(len(codes)), **columns}))


def test_bucket_routing_returns_exact_codes_within_radius(spark):
    codes = generate_clustered_codes(2000, 0.1)
    substrings = Substrings(n_tables=5, cell_bits=2, bucket_bits=6, cell_codes=64)
    codes_df = create_codes_df(spark, codes, substrings)
    queries_df = codes_df.filter("vec_id < 50").selectExpr(
        "*", "vec_id AS radius", "vec_id DIV 2 - 1 AS covered"
    )
    distances = np.bitwise_count(codes[:50, None] ^ codes).sum(axis=2).tolist()
    expected = [
        (i, j)
        for i in range(50)
        for j in range(2000)
        if i // 2 - 1 < distances[i][j] <= i
    ]
    assert_rows(find_near_codes(codes_df, queries_df, substrings, crowd=2000), expected)


def test_query_in_hot_bucket_is_flagged_instead_of_joined(spark):
    codes = generate_clustered_codes(900, 0)
    substrings = Substrings.of(128, 60_000, 60_000)
    codes[:300] = codes[0]
    codes_df = create_codes_df(spark, codes, substrings)
    queries_df = codes_df.filter("vec_id IN (0, 300)").selectExpr(
        "*", "8 AS radius", "-1 AS covered"
    )
    assert_rows(
        find_near_codes(codes_df, queries_df, substrings, crowd=50),
        [(0, None), *((300, vec_id) for vec_id in range(300, 310))],
    )


def measure_search_cost(n_codes: int, radius: int = 15) -> int:
    """Count bucket lookups plus code comparisons, using every 50th code as a query."""
    substrings = Substrings.of(128, n_codes, cell_codes=2 * n_codes)
    cost = 0
    for table_idx, buckets in enumerate(
        substrings.cut(generate_clustered_codes(n_codes, 0.03)).T
    ):
        rows = pa.table(
            {
                "vec_id": np.arange(n_codes),
                "code": pa.repeat(bytes(16), n_codes),
                "bucket": buckets,
            }
        )
        cell = IndexCell(rows, substrings.bucket_bits, n_codes)
        probed_buckets = (
            buckets[::50, None]
            ^ cell.masks[: cell.n_masks[(radius - table_idx) // substrings.n_tables]]
        )
        cost += probed_buckets.size + cell.sizes[probed_buckets].sum()
    return cost


def test_search_cost_scales_subquadratically_on_clustered_data():
    costs = [measure_search_cost(n_codes) for n_codes in (8_000, 40_000, 200_000)]
    assert costs[1] < 12 * costs[0] and costs[2] < 12 * costs[1]


def test_tight_clusters_skip_sharded_search(spark, monkeypatch):
    monkeypatch.setattr(
        vector_search, "_tiles", lambda *_: pytest.fail("No query needs the shards")
    )
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(400, 64)), 10, axis=0) + 0.2 * rng.normal(
        size=(4000, 64)
    )
    df = create_embeddings_df(spark, range(4000), list(matrix))
    assert (
        recall(find_nearest_vectors(df, df.filter("vec_id % 50 = 0"), 5), matrix)
        >= 0.95
    )


def test_learned_rotation_has_lower_quantization_loss_than_random():
    rng = np.random.default_rng(0)
    points = units(
        rng.normal(size=(30, 96))[rng.integers(30, size=2000)]
        + 0.3 * rng.normal(size=(2000, 96))
    )
    encoder = BinaryCode.fit(points, 64)
    assert encoder.projection.T @ encoder.projection == pytest.approx(
        np.eye(64), abs=1e-9
    )
    randomly_rotated = (
        encoder.project(points) @ np.linalg.qr(rng.normal(size=(64, 64))).Q
    )
    assert np.abs(encoder.project(points)).sum() > 1.1 * np.abs(randomly_rotated).sum()


@pytest.mark.parametrize(
    ("length", "cluster_weight", "shift"), [(64, 0, 0), (300, 1, 1), (8, 2, 3)]
)
def test_recall_across_multiple_shards(spark, length, cluster_weight, shift):
    rng = np.random.default_rng(length)
    centers = rng.normal(size=(60, length))[rng.integers(60, size=4000)]
    matrix = (
        cluster_weight * centers + rng.normal(size=(4000, length)) + shift
    ) * rng.uniform(0.1, 9, (4000, 1))
    df = create_embeddings_df(spark, range(4000), list(matrix))
    settings = SearchSettings(tile_values=1500 * max(length, 64))
    assert (
        recall(
            find_nearest_vectors(df, df.filter("vec_id % 50 = 0"), 5, settings), matrix
        )
        >= 0.95
    )


def test_close_neighbors_bound_search_radius_in_other_shards(spark, monkeypatch):
    radii, original_tiles = [], vector_search._tiles

    def spy_tiles(vectors_df, queries_df, *shape):
        radii.extend(row.radius for row in queries_df.collect())
        return original_tiles(vectors_df, queries_df, *shape)

    monkeypatch.setattr(vector_search, "_tiles", spy_tiles)
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(400, 64)), 10, axis=0) + 0.35 * rng.normal(
        size=(4000, 64)
    )
    df = create_embeddings_df(spark, range(4000), list(matrix))
    settings = SearchSettings(tile_values=250 * 64)
    assert (
        recall(
            find_nearest_vectors(df, df.filter("vec_id % 50 = 0"), 5, settings), matrix
        )
        >= 0.95
    )
    assert max(radii) < settings.n_bits / 3


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1, 0]), (10, [1, 0]), (10, [1, 0])]
    rows += [(12, [1e300, 0]), (11, [1e-300, 0]), (13, [-3, 4])]
    df = create_embeddings_df(spark, *zip(*rows))
    result_df = find_nearest_vectors(df, df.filter("vec_id <= 10 OR vec_id IS NULL"), 5)
    assert_rows(result_df, [(10, 1, 11, 1.0), (10, 2, 12, 1.0), (10, 3, 13, -0.6)])


def test_only_compares_vectors_of_same_dimension(spark):
    df = create_embeddings_df(
        spark, range(6), [[1, 0], [3, 4], [0, 1], [1, 2, 2], [0, 0, 5], [7]]
    )
    result_df = find_nearest_vectors(df, df.filter("vec_id IN (0, 3, 5)"), 1)
    assert_rows(result_df, [(0, 1, 1, 0.6), (3, 1, 4, 2 / 3)])


@pytest.mark.parametrize("crowd", [500, 20])
def test_duplicate_vectors_are_ranked_by_id(spark, crowd):
    matrix = np.random.default_rng(0).normal(size=(900, 33))
    matrix[::3] = matrix[0]
    df = create_embeddings_df(spark, range(900), list(matrix))
    result_df = find_nearest_vectors(
        df, df.filter("vec_id = 6"), 4, SearchSettings(tile_values=10_000, crowd=crowd)
    )
    assert_rows(
        result_df,
        [(6, rank, vec_id, 1.0) for rank, vec_id in enumerate([0, 3, 9, 12], 1)],
    )


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_no_neighbors_returns_empty_result_with_expected_schema(spark, vectors):
    df = create_embeddings_df(spark, range(len(vectors)), vectors)
    result_df = find_nearest_vectors(df, df, 5)
    assert result_df.isEmpty() and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


def test_recall_on_sample_embeddings(spark, sample_dir):
    table = queries.table(spark, sample_dir, "embeddings").toArrow().sort_by("vec_id")
    assert (
        recall(
            queries.nearest_embeddings(spark, sample_dir),
            np.array(table["embedding"].to_pylist()),
        )
        >= 0.95
    )
