"""Tests that jobs with persisted tables produce the same result when interrupted, rerun or run incrementally."""

import pyarrow.parquet as pq
import pytest
from kindred.jobs.rating_store import CurrentRatings, append_ratings
from kindred.jobs.refresh import StoredBaseline, StoredNeighbors
from kindred.queries import ingest_sql, prediction_sql
from kindred.sources.warehouse import Warehouse
from tests.brute_force import DenseRatings
from tests.compare import assert_rows, assert_same_table, run_duckdb_query
from tests.faults import stopped_after_writing
from tests.sample_data import (
    INVALID_RATINGS,
    WORKED_TRAIN,
    create_df,
    generate_skewed_ratings,
    write_table,
)


def test_append_is_idempotent(spark, tmp_path):
    personal_df = create_df(spark, [(1, 1, 4.0), (1, 1, 4.0), (1, 2, -1.0)])
    append_ratings(create_df(spark, [(1, 1, 2.0)]), "train", str(tmp_path))
    for _ in range(2):
        stored_df = append_ratings(personal_df, "personal", str(tmp_path))
    assert_rows(
        stored_df,
        [(1, 1, 2.0, "train"), (1, 1, 4.0, "personal"), (1, 1, 4.0, "personal")],
    )


def test_cumulative_batch_appends_only_new_rows_and_named_batch_appends_all(
    spark, tmp_path
):
    first_batch = [(1, 1, 4.0), (1, 1, 4.0)]
    second_batch = [*first_batch, (1, 1, 4.0), (2, 5, 3.0)]
    for rows in (first_batch, second_batch, second_batch):
        stored_df = append_ratings(create_df(spark, rows), "personal", str(tmp_path))
        assert_rows(stored_df.drop("source"), rows)
    for _ in range(2):
        stored_df = append_ratings(
            create_df(spark, first_batch), "personal", str(tmp_path), delivery="monday"
        )
    assert_rows(stored_df.drop("source"), second_batch + first_batch)


def test_previous_rank_reflects_state_before_last_refresh(spark, tmp_path):
    def refresh_and_get_ranks(new_rows):
        store.fit(create_df(spark, WORKED_TRAIN))
        store.refresh(create_df(spark, new_rows))
        return (
            store.movements()
            .filter("user_id = 1")
            .select("neighbor_id", "rank", "previous_rank")
        )

    # User 1's nearest neighbors start as 6 and 4. Users 8 and then 7 are added with the same preferences as user 1.
    store = StoredNeighbors(spark, str(tmp_path), k=3)
    first_batch, second_batch = ([(user, 1, 5.0), (user, 3, 1.0)] for user in (8, 7))
    assert_rows(
        refresh_and_get_ranks(first_batch), [(8, 1, None), (6, 2, 1), (4, 3, 2)]
    )
    for _ in range(2):
        assert_rows(
            refresh_and_get_ranks(first_batch + second_batch),
            [(7, 1, None), (8, 2, 1), (6, 3, 2)],
        )
    assert_rows(
        refresh_and_get_ranks([(9, 99, 1.0)]), [(7, 1, 1), (8, 2, 2), (6, 3, 3)]
    )


def test_merging_overlapping_batches_matches_full_merge(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, awkward_dir)
    current_ratings = CurrentRatings(spark, str(tmp_path))
    for predicate in ("update_id % 3 != 0", "update_id % 3 != 1"):
        current_ratings.start_from(warehouse.table("ratings"))
        current_ratings.merge(warehouse.table("rating_updates").filter(predicate))
    assert_same_table(
        current_ratings.table.read().toArrow(),
        run_duckdb_query(awkward_dir, ingest_sql.UPSERT_RATINGS),
    )
    expected_counts = [
        ("missing_id", 2),
        ("missing_rating", 1),
        ("out_of_range", len(INVALID_RATINGS) - 1),
    ]
    assert_rows(
        current_ratings.quarantine.read().groupBy("reason").count(), expected_counts
    )


@pytest.mark.parametrize("last_written", ["ledger", "item_deviations"])
def test_interrupted_baseline_refresh_applies_updates_exactly_once(
    spark, awkward_dir, tmp_path, last_written
):
    warehouse = Warehouse(spark, awkward_dir)
    store = StoredBaseline(spark, str(tmp_path))
    store.fit(warehouse.table("ratings"))
    with stopped_after_writing(last_written):
        store.refresh(warehouse.table("rating_updates").filter("update_id % 2 = 0"))

    store.fit(warehouse.table("ratings"))
    store.refresh(warehouse.table("rating_updates"))
    assert_same_table(
        store.drift().toArrow(),
        run_duckdb_query(awkward_dir, prediction_sql.REFRESH_BASELINE_MODEL),
    )


def test_neighbor_refresh_after_interruption_matches_full_recompute(spark, tmp_path):
    initial_rows = generate_skewed_ratings(seed=21)
    first_batch = [(3, 1, 5.0), (3, 2, 1.0), (3, 40, 1.0), (800, 1, 5.0), (800, 2, 2.0)]
    second_batch = [
        *first_batch,
        (91, 2, 1.0),
        (91, 4, 5.0),
        (801, 3, 1.0),
        (801, 9, 4.0),
    ]
    store = StoredNeighbors(spark, str(tmp_path), k=4)
    store.fit(create_df(spark, initial_rows))
    with stopped_after_writing("vectors"):
        store.refresh(create_df(spark, first_batch))

    store.refresh(create_df(spark, second_batch))
    assert_rows(store.current(), DenseRatings(initial_rows + second_batch).neighbors(4))
