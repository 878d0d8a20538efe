"""Approximate nearest neighbours by cosine, with multi-index hashing.

Vectors get learned binary codes, once. A query takes every code within a Hamming radius from an index of their
substrings, and those candidates are ranked by their exact cosine. The radius follows from the best candidates
so far: it is small where near neighbours exist, and grows where they do not, so that recall holds either way.

Small radii are probed in one index over all codes, which is partitioned by bucket. A query visits only the
partitions near its own code, and floats are fetched only for its candidates.

A query with a wide radius would visit nearly every partition, and one in a crowd would list too many candidates.
Those go to the vectors instead, which are dealt into shards of bounded size with an index each. Either way
every code within the radius is found.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kindred.llm.arrays import as_binary, slice_batches
from kindred.llm.binary_codes import BinaryCode, MultiIndex
from kindred.llm.code_index import Substrings, codes_to_words, find_near_codes
from kindred.llm.resident_tiles import query_tiles
from kindred.llm.sampling import hash_sample
from kindred.plans.joins import skew_join, union_all
from kindred.plans.ranking import top_n
from kindred.plans.scratch import materialize, measured

# `reach` is the Hamming radius that holds the vectors which are as near as this one.
RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "reach": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchSettings:
    n_bits: int = 128
    # The radius lies this many standard deviations above the distance to expect of the last neighbour.
    margin: float = 2.0
    # The rising radii that are probed by bucket, as shares of the bits.
    routed_reaches: tuple[float, ...] = (0.12, 0.24)
    # A query that meets more codes than this in one place goes to the shards.
    crowd: int = 500
    # The code is learned from at most this many vectors. All vectors are indexed.
    sample_size: int = 10_000
    # A task holds one shard of vectors, or one cell of codes, of about this many numbers.
    tile_values: int = 2_000_000


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """The `k` nearest `vectors` found for each query, by `rank`, with the exact cosine as `score`.

    Both sides have `vec_id` and `embedding`. A query does not find its own id, ties go to the smaller id,
    and fewer candidates give fewer rows. A row takes no part if its id is null, or its vector is null,
    zero, or has a null or non-finite component. A query is held against all vectors of its own length. Of
    rows with the same id, the greatest vector counts. Copies of one vector are spread over the shards like any
    others. Other columns are not read, and an empty side gives no rows.
    """
    if k < 1:
        raise ValueError("A search needs at least one neighbour")
    lengths = "collect_set(size(embedding)) AS lengths"
    (vectors, offered), (queries, asked) = (
        measured(_get_valid_vectors(side), lengths) for side in (vectors, queries)
    )
    found = [
        vectors.selectExpr(
            "vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score"
        ).limit(0)
    ]
    for length in sorted({*offered["lengths"]} & {*asked["lengths"]}):
        found.append(
            _search(
                *(
                    side.where(f"size(embedding) = {length}")
                    for side in (vectors, queries)
                ),
                k,
                settings,
            )
        )
    return union_all(found)


def _search(
    vectors: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """`nearest_vectors` among usable vectors of one length."""
    (length, n_vectors), n_bits = (
        vectors.selectExpr("max(size(embedding))", "count(*)").first(),
        settings.n_bits,
    )
    code = _fit_binary_code(
        hash_sample(vectors, "vec_id", settings.sample_size), n_bits
    )
    substrings = Substrings.of(
        n_bits, n_vectors, ceil(settings.tile_values / (n_bits // 16))
    )
    codes = materialize(_encode_vectors(vectors, code, substrings).drop("embedding"))
    unsettled = materialize(_encode_vectors(queries, code, substrings))
    unsettled = unsettled.selectExpr("*", f"{n_bits} AS radius", "false AS is_crowded")

    def ranked(found: DataFrame) -> DataFrame:
        return top_n(found, ["query_id"], [F.desc("score"), "vec_id"], k)

    def merged(best: DataFrame, found: DataFrame) -> DataFrame:
        return ranked(
            best.unionByName(ranked(found)).dropDuplicates(["query_id", "vec_id"])
        )

    best = vectors.selectExpr(
        "vec_id AS query_id", "vec_id", "0D AS score", "0L AS reach", "0L AS rank"
    ).limit(0)
    for covered, limit in pairwise(
        [-1, *(int(reach * n_bits) for reach in settings.routed_reaches)]
    ):
        ring = {"covered": F.lit(covered), "radius": F.expr(f"least(radius, {limit})")}
        near = find_near_codes(
            codes,
            unsettled.where("NOT is_crowded").withColumns(ring),
            substrings,
            settings.crowd,
        )
        near, met = measured(near.where("NOT vec_id <=> query_id"), "count(*) AS n")
        if met["n"]:
            best = materialize(
                merged(
                    best,
                    _rerank_candidates(near, vectors, queries, code, settings.margin),
                )
            )
            unsettled = materialize(
                _with_radius(
                    _with_overflow_flag(unsettled, near).drop("radius"), best, k, n_bits
                )
            )
        unsettled = unsettled.where(f"is_crowded OR radius > {limit}")
        if unsettled.isEmpty():
            break
    else:
        shard_rows = max(1, settings.tile_values // max(length, n_bits // 2))
        tiles = _tiles(vectors, unsettled, ceil(n_vectors / shard_rows))
        found = query_tiles(
            *tiles,
            lambda rows: partial(Shard(rows, code).best, k, settings.margin),
            RESULT_SCHEMA,
        )
        best = merged(best, found)
    return best.selectExpr("query_id", "CAST(rank AS INT) AS rank", "vec_id", "score")


class Vectors:
    """Rows as a matrix of doubles. Each is scaled by a power of two, which is exact and keeps squares finite."""

    def __init__(self, embeddings: pa.Array | pa.ChunkedArray):
        matrix = (
            pc.list_flatten(embeddings)
            .to_numpy()
            .astype(np.float64)
            .reshape(len(embeddings), -1)
        )
        self.matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None], out=matrix
        )
        self.norms = np.linalg.norm(self.matrix, axis=1)

    def units(self, rows: np.ndarray | slice | int = slice(None)) -> np.ndarray:
        return self.matrix[rows] / self.norms[rows, None]

    def cosines(
        self, rows: np.ndarray | slice, others: "Vectors", other_rows: slice | int
    ) -> np.ndarray:
        # Unlike a matrix product, this sums every row alike, so equal vectors tie exactly.
        dots = (self.matrix[rows] * others.matrix[other_rows]).sum(axis=1)
        return dots / (self.norms[rows] * others.norms[other_rows])


class Shard:
    """Vectors with an index of their own."""

    def __init__(self, rows: pa.Table, code: BinaryCode):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = Vectors(rows["embedding"])
        self.code = code
        self.index = MultiIndex(code.encode(self.vectors.units()))

    def best(
        self, k: int, margin: float, asking: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Each query's `k` best within its `radius`, which shrinks as they are found."""
        queries = Vectors(asking["embedding"])
        ids = asking["vec_id"].to_numpy()
        limits = asking["radius"].to_numpy()
        for query, own_code in enumerate(codes_to_words(asking["code"])):
            best = np.empty(0, np.int64)
            scores = np.empty(0)
            radius = np.inf
            for distance, rows in self.index.shells(own_code):
                if len(rows):
                    rows = rows[self.ids[rows] != ids[query]]
                    cosines = self.vectors.cosines(rows, queries, query)
                    enters = cosines >= (scores[-1] if len(best) == k else -np.inf)
                    if enters.any():
                        best = np.append(best, rows[enters])
                        scores = np.append(scores, cosines[enters])
                        order = np.lexsort((self.ids[best], -scores))[:k]
                        best, scores = best[order], scores[order]
                        if len(best) == k:
                            radius = self.code.radii(
                                queries.units(query), self.vectors.units(best), margin
                            ).max()
                if distance >= min(radius, limits[query]):
                    break
            reaches = self.code.radii(
                queries.units(query), self.vectors.units(best), margin
            )
            yield pa.record_batch(
                [np.full(len(best), ids[query]), self.ids[best], scores, reaches],
                RESULT_SCHEMA,
            )


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    usable = rows.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding").where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return usable.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _fit_binary_code(sample: DataFrame, n_bits: int) -> BinaryCode:
    """Fit on the bounded sample in a task, where the many small decompositions do not fight over threads."""

    def fit(rows: pa.Table) -> pa.Table:
        code = BinaryCode.fit(
            Vectors(rows.sort_by("vec_id")["embedding"]).units(), n_bits
        )
        return pa.table(
            {"center": [code.center], "projection": [code.projection.ravel()]}
        )

    center, projection = (
        sample.groupBy()
        .applyInArrow(fit, "center array<double>, projection array<double>")
        .first()
    )
    return BinaryCode(np.array(center), np.reshape(projection, (-1, n_bits)))


def _encode_vectors(
    rows: DataFrame, code: BinaryCode, substrings: Substrings
) -> DataFrame:
    """Add each vector's `code` and its `substrings`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding"):
            words = code.encode(Vectors(batch["embedding"]).units())
            steps = np.arange(len(batch) + 1)
            cuts = pa.ListArray.from_arrays(
                steps * substrings.n_tables, substrings.cut(words).ravel()
            )
            coded = batch.append_column(
                "code", as_binary(words.ravel(), steps * words.shape[1])
            )
            yield coded.append_column("substrings", cuts)

    return rows.mapInArrow(
        encode, f"{rows.schema.toDDL()}, code binary, substrings array<long>"
    )


def _rerank_candidates(
    near: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    code: BinaryCode,
    margin: float,
) -> DataFrame:
    """Fetch the floats of the `near` pairs, and score them."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding"):
            found = Vectors(batch["embedding"])
            asked = Vectors(batch["asked"])
            scores = found.cosines(slice(None), asked, slice(None))
            reaches = code.radii(asked.units(), found.units(), margin)
            yield pa.record_batch(
                [batch["query_id"], batch["vec_id"], scores, reaches], RESULT_SCHEMA
            )

    asked = queries.selectExpr("vec_id AS query_id", "embedding AS asked")
    pairs = skew_join(skew_join(vectors, near, "vec_id"), asked, "query_id")
    return pairs.mapInArrow(score, from_arrow_schema(RESULT_SCHEMA))


def _with_overflow_flag(queries: DataFrame, near: DataFrame) -> DataFrame:
    """Set `is_crowded` for the queries of which `near` does not list every code."""
    crowded = near.where("vec_id IS NULL").selectExpr(
        "query_id AS vec_id", "true AS met_crowd"
    )
    marked = queries.join(crowded, "vec_id", "left").withColumn(
        "is_crowded", F.expr("nvl(met_crowd, is_crowded)")
    )
    return marked.drop("met_crowd")


def _with_radius(queries: DataFrame, best: DataFrame, k: int, n_bits: int) -> DataFrame:
    """Add the `radius` beyond which nothing should beat a query's `best`. Without a full list there is none."""
    lists = best.groupBy(F.col("query_id").alias("vec_id"))
    radii = lists.agg(F.expr(f"if(count(*) = {k}, max(reach), NULL) AS radius"))
    return queries.join(radii, "vec_id", "left").fillna(n_bits, "radius")


def _tiles(
    vectors: DataFrame, queries: DataFrame, n_shards: int
) -> tuple[DataFrame, DataFrame, int]:
    """Both sides with their `tile`, and the number of tiles. A shard is copied only to employ idle cores."""
    counts = {
        "shard": n_shards,
        "copy": ceil(vectors.sparkSession.sparkContext.defaultParallelism / n_shards),
    }

    def side(rows: DataFrame, own: str, every: str) -> DataFrame:
        one = f"pmod(xxhash64(vec_id), {counts[own]})"
        each = f"explode(sequence(0L, {counts[every] - 1}))"
        dealt = rows.selectExpr("*", f"{one} AS {own}", f"{each} AS {every}")
        return dealt.selectExpr(*rows.columns, f"copy * {n_shards} + shard AS tile")

    asking = queries.select("vec_id", "embedding", "code", "radius")
    return (
        side(vectors, "shard", "copy"),
        side(asking, "copy", "shard"),
        n_shards * counts["copy"],
    )
