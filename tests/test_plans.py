"""Tests for the skew-handling utilities and the physical plans the library relies on."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kindred.plans.concurrency import run_concurrently
from kindred.plans.joins import skew_join, spread_join
from kindred.plans.ranking import number_rows, running_totals, top_n
from kindred.plans.scratch import (
    iterate,
    materialize,
    measured,
    scratch_scope,
    get_scratch_root,
    materialize_with_cleanup,
)
from kindred.queries import statistics
from tests.compare import assert_rows
from tests.plan_metrics import measure_total_shuffle_bytes

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_unlike_plain_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS x"
    )
    min_df = skewed_df.groupBy("key").agg(F.min("x").alias("smallest"))

    def has_skew_split(joined_df):
        counts_df = joined_df.groupBy("key").agg(F.count_if(F.expr("x > smallest")))
        assert sum(count for _, count in counts_df.collect()) == 60_000 - 500
        return "skew=true" in explain_plan(counts_df, capsys)

    assert has_skew_split(skew_join(skewed_df, min_df, "key", "left"))
    assert not has_skew_split(skewed_df.join(min_df, "key", "left"))


def test_skew_join_has_low_shuffle_overhead(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    fact_df = spark.range(200_000, numPartitions=4).selectExpr(
        "pmod(xxhash64(id), 50000) AS key", "id"
    )
    lookup_df = spark.range(50_000, numPartitions=4).selectExpr(
        "id AS key", "id % 7 AS x"
    )

    def measure_join_shuffle(joined_df):
        totals_df = joined_df.selectExpr("count(x)", "sum(id)")
        return measure_total_shuffle_bytes(
            spark, lambda: assert_rows(totals_df, [(200_000, sum(range(200_000)))])
        )

    assert (
        0
        < measure_join_shuffle(skew_join(fact_df, lookup_df, "key"))
        < 1.3 * measure_join_shuffle(fact_df.join(lookup_df, "key"))
    )


def test_spread_join_distributes_two_sided_hot_key_across_tasks(spark, configure):
    configure(NO_COALESCING)
    left_df, right_df = (
        spark.range(300).selectExpr("if(id < 200, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = spread_join(left_df, right_df, ["key"], part_rows=5).selectExpr(
        "a", "b", "spark_partition_id() AS task"
    )
    assert (
        joined_df.select("a", "b").distinct().count()
        == joined_df.count()
        == 200 * 200 + 100
    )
    assert (
        joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < 200 * 200 / 3
    )


def test_metrics_are_collected_by_write_job(spark):
    spark.sparkContext.setJobGroup("measured", "")
    metrics = [
        measured(spark.range(n), "count(*) AS n", "max(id) AS last")[1] for n in (0, 5)
    ]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert metrics == [{"n": 0, "last": None}, {"n": 5, "last": 4}]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("measured")) == 2


def test_top_n_applies_group_limit_before_shuffle(spark, capsys):
    top_df = top_n(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in explain_plan(top_df, capsys)
    assert_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_two_stage_top_n_handles_large_n(spark):
    top_df = top_n(
        spark.range(9000, numPartitions=3).selectExpr("0 AS key", "id"),
        ["key"],
        [F.desc("id")],
        1500,
    )
    assert_rows(top_df, [(0, 9000 - rank, rank) for rank in range(1, 1501)])


def test_row_numbers_are_contiguous_across_empty_partitions(spark):
    numbered_df, count = number_rows(
        spark.range(100, numPartitions=10).filter("id < 15 OR id >= 70")
    )
    assert count == 45
    assert_rows(
        numbered_df.select("position", "id"), enumerate([*range(15), *range(70, 100)])
    )


def test_running_totals_accumulate_across_partitions(spark, configure):
    configure(NO_COALESCING)
    totals_df = running_totals(
        spark.range(60).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], "id"
    )
    assert_rows(
        totals_df,
        [(n % 2, n, sum(range(n % 2, 60, 2)), sum(range(n, 60, 2))) for n in range(60)],
    )


def test_scratch_uses_shared_root_and_scope_deletes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_iteration_and_materialization_clean_up_intermediate_results(spark):
    def list_scratch_dirs():
        return set(
            Path(urlparse(get_scratch_root(spark)).path).glob("kindred-scratch-*")
        )

    def step(state_df):
        return (
            materialize(state_df).selectExpr("id + 1 AS id")
            if state_df.first().id < 3
            else None
        )

    initial_dirs = list_scratch_dirs()
    iterated_df = iterate(spark.range(1), step)
    materialized_df = materialize_with_cleanup(
        spark, lambda: materialize(iterated_df).selectExpr("2 * id")
    )
    assert len(list_scratch_dirs() - initial_dirs) == 2
    assert_rows(iterated_df.union(materialized_df), [(3,), (6,)])


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = explain_plan(statistics.item_deviations(spark, sample_dir), capsys)
    assert "GreaterThanOrEqual(rating,1.0)" in plan and "rated_at" not in plan


@pytest.mark.parametrize("query", [statistics.user_averages])
def test_simple_models_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, capsys, query
):
    plan = explain_plan(query(spark, sample_dir), capsys)
    assert not [
        operator
        for operator in ("Python", "InArrow", "NestedLoop", "Cartesian")
        if operator in plan
    ]
