"""Test the jobs that publish files and tables from the rating log. All titles are synthetic."""

from pathlib import Path

import pytest

from kindred.cli import main
from kindred.jobs import curation
from kindred.sources.deliveries import RefusedInputError
from kindred.sources.sheets import parse_sheets, read_sheet_file
from kindred.sources.tables import Table
from kindred.sources.warehouse import SCHEMAS
from tests.compare import assert_rows
from tests.sample_data import create_df, write_table


def create_ratings_df(spark, rows):
    return create_df(spark, rows, SCHEMAS["ratings"])


def titles(spark, rows):
    return create_df(spark, rows, SCHEMAS["movies"])


@pytest.mark.parametrize("sep", ["", ".", "0", "\n"])
def test_export_rejects_ambiguous_separator(spark, tmp_path, sep):
    with pytest.raises(RefusedInputError):
        curation.export_rating_files(create_ratings_df(spark, []), str(tmp_path), sep)


def test_title_deduplication_is_case_insensitive_and_accent_sensitive(spark, tmp_path):
    raw_titles = [
        "ΟΔΟΣ İ",
        " οδος\t\x01i\u0307\n",
        "οδοσ i",
        "Été",
        "E\u0301te\u0301",
        "ete",
        "ÉTÉ",
        " ",
        " ",
        None,
        None,
    ]
    ratings = create_ratings_df(
        spark, [(1, 0, 2.0), (1, 1, 4.0), (2, 1, 1.0), (2, 99, 3.0)]
    )
    summary = curation.merge_duplicate_movies(
        ratings, titles(spark, list(enumerate(raw_titles))), str(tmp_path)
    )
    merged = summary.filter("item_id != merged_id OR item_id = 99")
    assert_rows(
        merged,
        [
            (1, 0, 2, raw_titles[0], 2, 2.5),
            (6, 3, 2, "Été", 0, None),
            (99, 99, 1, None, 1, 3.0),
        ],
    )
    assert Table(spark, f"{tmp_path}/catalogue").read().count() == len(raw_titles) - 2


def test_dense_core_cli_prunes_chain_iteratively(spark, tmp_path):
    core = [(user, item, 3.0, None) for user in (0, 1) for item in (0, 1)]
    chain = [
        (user, item, 3.0, None)
        for user in range(2, 5)
        for item in (user - 1, user, user)
    ]
    write_table(tmp_path / "log.parquet", "ratings", core + chain + core[:1])
    threshold_args = ["--min-items", "2", "--min-raters", "2"]
    main(
        [
            "dense-core",
            "--ratings",
            f"{tmp_path}/log.parquet",
            "--output",
            f"{tmp_path}/core",
            *threshold_args,
        ]
    )
    assert_rows(Table(spark, f"{tmp_path}/core/ratings").read(), core + core[:1])


def test_starter_sheet_lines_parse_as_unrated(spark, tmp_path):
    users_by_item = {1: [1, 2, 3], 2: [1, 2], 3: [4], 4: [1, 2, 3, 4, 5]}
    ratings = create_ratings_df(
        spark,
        [(user, item, 3.0) for item, users in users_by_item.items() for user in users],
    )
    movies = titles(spark, [(1, "One::5"), (2, "Two\r\nlines:"), (3, "::"), (4, "\t")])
    selected_items = curation.build_starter_sheet(
        ratings, movies, str(tmp_path), sep="::"
    )
    assert_rows(
        selected_items.drop("title"),
        [(1, 1, 3, 3, 0.6), (2, 3, 1, 1, 0.8), (3, 2, 2, 0, 0.8)],
    )

    (path,) = Path(tmp_path).rglob("part-*.txt")
    assert path.read_text() == "1::One 5::\n3:: ::\n2::Two  lines: ::\n"
    assert_rows(
        parse_sheets(read_sheet_file(spark, str(path), 9, "::")).select(
            "rating", "reason"
        ),
        [(None, None)] * 3,
    )
