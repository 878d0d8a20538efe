import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kindred.llm import queries
from kindred.llm.sharding import shard_documents, write_shards
from tests.compare import assert_rows
from tests.llm.samples import create_documents_df, make_edge_case_rows, generate_text


def group_by_shard(assignments_df) -> dict[int, list]:
    """Group rows by shard, asserting that each shard's slots are contiguous and start at 0."""
    shards = defaultdict(list)
    for row in sorted(assignments_df.collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def assert_balanced(shards: dict[int, list], n_shards: int) -> None:
    """Assert that shards are balanced and that duplicate texts are colocated if they fit in one shard.

    No shard may deviate from the mean size by more than the largest document or unsplit duplicate group.
    """
    rows = [row for rows in shards.values() for row in rows]
    groups = defaultdict(list)
    mean_size = sum(row.size for row in rows) / n_shards
    for row in rows:
        groups[row.size, row.text_crc32].append(row.shard)
    unsplit_groups = {
        key: shard_ids
        for key, shard_ids in groups.items()
        if key[0] * len(shard_ids) <= mean_size
    }
    assert all(len(set(shard_ids)) == 1 for shard_ids in unsplit_groups.values())
    max_unsplit_size = max(
        size * len(unsplit_groups.get((size, crc), [0])) for size, crc in groups
    )
    assert set(shards) <= set(range(n_shards))
    for shard in range(n_shards):
        assert (
            abs(sum(row.size for row in shards[shard]) - mean_size)
            <= max_unsplit_size + 1
        )


def reference_kd_tree_shards(
    points: np.ndarray, sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Assign points to shards, splitting each node on its widest dimension at the boundary nearest the target size."""
    points, shards = (points - points.min(0)) / np.ptp(points, axis=0), np.empty(
        len(sizes), int
    )

    def split(indices: np.ndarray, start: int, end: int, offset: int) -> None:
        shards[indices], mid = start, (start + end) // 2
        if end - start > 1:
            indices = indices[
                np.argsort(points[indices, np.ptp(points[indices], axis=0).argmax()])
            ]
            boundaries = offset + np.cumsum([0, *sizes[indices]])
            split_idx = np.abs(
                boundaries - round(sizes.sum() / n_shards * mid)
            ).argmin()
            split(indices[:split_idx], start, mid, offset)
            split(indices[split_idx:], mid, end, boundaries[split_idx])

    split(np.arange(len(sizes)), 0, n_shards, 0)
    return shards


def test_shards_match_reference_kd_tree(spark):
    rng = np.random.default_rng(0)
    values = rng.uniform(-3, 9, (3, 150))
    lengths = rng.integers(100, 400, 150)
    texts = [str(doc_id).ljust(length) for doc_id, length in enumerate(lengths)]
    docs = spark.createDataFrame(
        pa.table({"doc_id": range(150), "text": texts, **dict(zip("xyz", values))})
    )
    assignments_df = shard_documents(docs, ["x", "y", "z"], n_shards=7).select(
        "doc_id", "shard"
    )
    assert_rows(
        assignments_df,
        enumerate(
            reference_kd_tree_shards(np.arcsinh(values.T), lengths + 8, 7).tolist()
        ),
    )


def test_splits_grid_into_squares_along_widest_dimension(spark, without_python):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id",
        "lpad(id, 92, '.') AS text",
        "timestamp_seconds(id % 16) AS crawled",
        "date_from_unix_date(CAST(id DIV 16 AS INT)) AS published",
    )
    shards = group_by_shard(
        shard_documents(grid_df, ["crawled", "published"], target_bytes=1600)
    )
    assert len(shards) == 16
    for rows in shards.values():
        assert (
            len(rows) == 16
            and len({(row.doc_id % 16 // 4, row.doc_id // 64) for row in rows}) == 1
        )


def test_spreads_hot_text_in_skewed_source_across_shards(spark):
    texts = [
        generate_text(n, n % 50) if n % 3 else generate_text(0, 20) for n in range(900)
    ]
    rows = [
        (n, text, "en", "hot" if n % 2 else f"s{n % 7}") for n, text in enumerate(texts)
    ]
    shards = group_by_shard(
        shard_documents(
            create_documents_df(spark, rows), ["source", "n_chars"], n_shards=7
        )
    )
    assert_balanced(shards, 7)
    assert (
        len(
            {
                row.shard
                for rows in shards.values()
                for row in rows
                if row.doc_id % 3 == 0
            }
        )
        > 1
    )


def test_edge_case_rows_are_assigned_and_written_to_shards(spark, tmp_path):
    docs = create_documents_df(spark, make_edge_case_rows()).selectExpr(
        "*", "if(doc_id % 2 = 0, double('nan'), double(doc_id)) AS odd"
    )
    assignments_df = shard_documents(docs, ["lang", "odd", "n_chars"], n_shards=3)
    shards = group_by_shard(assignments_df)
    assert_balanced(shards, 3)
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    )
    assert Counter(row[:3] for rows in shards.values() for row in rows) == expected

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(f"{tmp_path}/shards").selectExpr(
        "doc_id", "8 + octet_length(nvl(text, ''))", "shard"
    )
    assert_rows(written_df, assignments_df.select("doc_id", "size", "shard").collect())


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(
        create_documents_df(spark, []), ["lang"], n_shards=4
    ).isEmpty()


@pytest.mark.parametrize(
    "wanted", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 5}]
)
def test_requires_exactly_one_of_n_shards_or_target_bytes(spark, wanted):
    with pytest.raises(ValueError, match="n_shards or target_bytes"):
        shard_documents(create_documents_df(spark, []), ["lang"], **wanted)


def test_corpus_shards_are_balanced_and_colocate_duplicates(spark, sample_dir):
    shards = group_by_shard(queries.document_shards(spark, sample_dir))
    assert len(shards) == 24
    assert_balanced(shards, 24)
    rows = [row for rows in shards.values() for row in rows]
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == queries.table(spark, sample_dir, "documents").count()
    )
