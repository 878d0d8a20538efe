import pytest
from pyspark.errors import AnalysisException

from kindred.plans.joins import filter_by_keys
from kindred.sources import tables
from kindred.sources.tables import MissingTableError, Table, overwrite_table
from tests.compare import assert_rows
from tests.plan_metrics import count_scanned_rows
from tests.sample_data import create_df

SCHEMA = "key long, text string"


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        Table(spark, str(tmp_path / "absent")).read()


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = create_df(spark, [(1, "a")], SCHEMA)
    assert [table.append(df, label) for label in ("first", "first", "second")] == [
        True,
        False,
        True,
    ]
    assert_rows(table.read(), [(1, "a"), (1, "a")])


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(create_df(spark, [(1, "a")], SCHEMA), "first")
    failing_df = spark.range(9).selectExpr(
        "id AS key", "if(id < 8, '', raise_error('stopped for the test')) AS text"
    )
    with pytest.raises(Exception, match="stopped for the test"):
        table.append(failing_df, "next")
    assert table.last_label() == "first"
    assert table.append(create_df(spark, [(2, "b")], SCHEMA), "next")
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_overwrite_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    old_df = overwrite_table(create_df(spark, [(1, "a")], SCHEMA), str(tmp_path))
    new_df = overwrite_table(create_df(spark, [(2, "b")], SCHEMA), str(tmp_path))
    assert_rows(old_df, [(1, "a")])
    assert_rows(new_df, [(2, "b")])
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    stored_df = overwrite_table(
        create_df(spark, [], SCHEMA), str(tmp_path), partition_by=["key"]
    )
    assert (
        stored_df.dtypes == [("key", "bigint"), ("text", "string")]
        and stored_df.isEmpty()
    )


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["key"])
    table.replace(
        create_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")], SCHEMA)
    )
    table.upsert(
        create_df(spark, [(1, "f"), (5, "g")], SCHEMA),
        deleted_keys=create_df(spark, [(1,), (2,), (3,)], "key long"),
    )
    table.upsert(create_df(spark, [(3, "h"), (5, "i"), (5, "j")], SCHEMA))
    assert_rows(
        Table(spark, str(tmp_path)).read(),
        [(1, "f"), (3, "h"), (4, "e"), (5, "i"), (5, "j")],
    )


def test_upsert_compaction_preserves_commit_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_DELTAS", 2)
    table = Table(spark, str(tmp_path), key=["key"])
    table.replace(create_df(spark, [(7, "deleted"), (8, "kept")], SCHEMA))
    table.upsert(
        create_df(spark, [], SCHEMA), deleted_keys=create_df(spark, [(7,)], "key long")
    )
    for batch_id in range(3):
        table.upsert(
            create_df(spark, [(batch_id % 2, str(batch_id))], SCHEMA),
            f"batch-{batch_id}",
        )
    assert not table.upsert(create_df(spark, [(0, "again")], SCHEMA), "batch-0")
    assert len(table.folders()) == 2
    assert_rows(table.read(), [(0, "2"), (1, "1"), (8, "kept")])


def test_active_commit_count_grows_logarithmically_with_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGED_DELTAS", 2)
    table = Table(spark, str(tmp_path), partition_by=["text"])
    for batch_id in range(1, 12):
        table.append(create_df(spark, [(batch_id, "a")], SCHEMA), f"batch-{batch_id}")
        assert len(table.folders()) == batch_id.bit_count()
    assert_rows(table.read(), [(batch_id, "a") for batch_id in range(1, 12)])
    assert_rows(table.read_label("batch-2"), [(2, "a")])


def test_direct_parquet_read_succeeds_on_active_commit_and_fails_on_table_root(
    spark, tmp_path
):
    for _ in range(2):
        overwrite_table(create_df(spark, [(1, "a")], SCHEMA), str(tmp_path))
    assert_rows(spark.read.parquet(*Table(spark, str(tmp_path)).folders()), [(1, "a")])
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_point_lookups_on_sorted_table_use_data_skipping(spark, tmp_path):
    table = Table(spark, str(tmp_path), sorted_by=["key"])
    table.replace(spark.range(2_000_000).selectExpr("id * 7919 % 2000000 AS key"))
    lookup_keys = [(5,), (777_777,), (1_999_999,)]
    matched_df = filter_by_keys(
        table.read(),
        create_df(spark, [*lookup_keys, (None,), (-1,)], "key long"),
        "key",
    )
    assert_rows(matched_df, lookup_keys)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
    assert (
        filter_by_keys(table.read(), spark.range(1000).toDF("key"), "key").count()
        == 1000
    )


def test_bulk_lookups_on_sorted_table_use_data_skipping(spark, tmp_path):
    table = Table(spark, str(tmp_path / "history"), sorted_by=["key"])
    table.replace(spark.range(5_000_000).toDF("key"))
    scattered_keys_df = spark.range(5000).selectExpr(
        "id DIV 20 * 19997 + id % 20 * 3 AS key"
    )
    clustered_keys_df = spark.range(60_000).selectExpr(
        "id DIV 2000 * 160000 + id % 2000 * 3 AS key"
    )
    for keys_df in (scattered_keys_df, clustered_keys_df):
        matched_df = filter_by_keys(table.read(), keys_df, "key")
        assert (
            matched_df.count()
            == keys_df.count()
            < count_scanned_rows(matched_df, "history")
            < 400_000
        )


def test_invalid_write_mode_or_label_raises(spark, tmp_path):
    empty_df = create_df(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="no key"):
        Table(spark, str(tmp_path)).upsert(empty_df)
    with pytest.raises(ValueError, match="has a key"):
        Table(spark, str(tmp_path), key=["key"]).append(empty_df)
    with pytest.raises(ValueError, match="label"):
        Table(spark, str(tmp_path)).append(empty_df, "../elsewhere")
