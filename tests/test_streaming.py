"""Tests that streaming jobs match the full batch result after incremental input and a mid-batch failure."""

import pytest
from kindred.queries import sql_parts, streams_sql
from kindred.sources.tables import Table
from kindred.sources.warehouse import Warehouse
from kindred.streaming import activity, ingest
from tests.compare import assert_same_table, run_duckdb_query
from tests.faults import stopped_after_writing
from tests.sample_data import INVALID_RATINGS, generate_edge_case_tables, write_table


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def tables(spark, awkward_dir):
    return Warehouse(spark, awkward_dir).table


@pytest.fixture
def check(spark, awkward_dir, tmp_path):
    """Run a job on half the input, fail it on the rest after it writes `stop_at`, then restart and verify the result."""

    def check_job(start_job, expected_sql, stop_at, source="rating_updates"):
        rows = generate_edge_case_tables()[source]
        input_dir = tmp_path / "inbox"

        def run_job():
            return start_job(
                Warehouse(spark, str(input_dir)).stream(source), str(tmp_path)
            ).result()

        write_table(
            input_dir / f"{source}.parquet" / "early.parquet", source, rows[::2]
        )
        run_job()
        write_table(
            input_dir / f"{source}.parquet" / "late.parquet", source, rows[1::2]
        )
        with stopped_after_writing(stop_at):
            run_job()
        assert_same_table(
            run_job().toArrow(), run_duckdb_query(awkward_dir, expected_sql)
        )

    return check_job


def test_each_line_is_loaded_or_quarantined_exactly_once(
    spark, check, tables, awkward_dir, tmp_path
):
    check(
        lambda lines_df, output_dir: ingest.ingest_rating_lines(
            lines_df, tables("rating_files"), output_dir
        ),
        streams_sql.FILE_PROGRESS,
        stop_at="ratings",
        source="rating_lines",
    )
    loaded_df, quarantined_df = (
        Table(spark, f"{tmp_path}/{name}").read()
        for name in ("ratings", "quarantine/rating_lines")
    )
    valid_lines_sql = f"SELECT file_id, file_kind, user_id, item_id, rating FROM {sql_parts.valid_ratings(sql_parts.RATING_LINES)}"
    assert_same_table(
        loaded_df.toArrow(), run_duckdb_query(awkward_dir, valid_lines_sql)
    )
    assert loaded_df.count() + quarantined_df.count() == tables("rating_lines").count()


def test_latest_ratings(spark, check, tmp_path):
    check(
        ingest.track_latest_ratings,
        streams_sql.LATEST_RATINGS,
        stop_at="current_ratings",
    )
    assert Table(spark, f"{tmp_path}/quarantine/updates").read().count() == 2 + len(
        INVALID_RATINGS
    )


def test_running_averages(check, tables):
    check(
        lambda updates_df, output_dir: activity.track_running_averages(
            updates_df, tables("ratings"), output_dir
        ),
        streams_sql.RUNNING_AVERAGES,
        stop_at="means",
    )


def test_trending_items(check):
    check(activity.track_trending_items, streams_sql.TRENDING_ITEMS, stop_at="trending")


def test_ready_users(check):
    check(
        activity.track_ready_users, streams_sql.READY_USERS, stop_at="earliest_ratings"
    )
