"""End-to-end tests from text files to reports, via the readers and the CLI. Malformed lines are synthetic."""

import json

import pytest

from kindred.cli import main
from kindred.jobs import ingest
from kindred.queries import ingest_sql
from kindred.sources.deliveries import LineCountError, check_row_count, read_text_folder
from kindred.sources.ratings import read_ratings_delimited
from kindred.sources.sheets import read_sheet_file
from kindred.sources.tables import Table
from kindred.sources.warehouse import Warehouse
from tests.compare import assert_rows, assert_same_table, run_duckdb_query
from tests.sample_data import WORKED_TEST, WORKED_TRAIN, create_df, write_table


def write_lines(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def rating_lines(rows, sep="\t"):
    return [sep.join([*map(str, row), "881250949"]) for row in rows]


@pytest.fixture
def split(tmp_path):
    train_path = write_lines(
        tmp_path / "train.txt", [*rating_lines(WORKED_TRAIN, "::"), "1::2::many"]
    )
    test_path = write_lines(tmp_path / "test.txt", rating_lines(WORKED_TEST, "::"))
    return ["--train", train_path, "--test", test_path, "--separator", "::"]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(*args):
        main(
            [
                *args,
                "--folder",
                str(tmp_path / "out"),
                "--report",
                str(tmp_path / "report"),
            ]
        )
        if (tmp_path / "report").is_file():
            return json.loads((tmp_path / "report").read_text())
        part_files = tmp_path.glob("report/_commits/*/part-*")
        return [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        ]

    return run_job


def test_delimited_reader_parses_valid_file_and_raises_on_invalid_line(spark, tmp_path):
    valid_path = write_lines(
        tmp_path / "clean.txt", ["1::2::3.5::978", " 4 :: 5 :: 1 "]
    )
    assert_rows(
        read_ratings_delimited(spark, valid_path, "::"), [(1, 2, 3.5), (4, 5, 1.0)]
    )
    with pytest.raises(Exception, match="out_of_range in line: 1,2,0.5"):
        read_ratings_delimited(
            spark, write_lines(tmp_path / "bad.txt", ["1,2,0.5"]), ","
        ).count()


def test_load_sheets_keeps_unrated_movies_and_quarantines_titles_with_commas(
    spark, tmp_path
):
    path = write_lines(
        tmp_path / "sheet.csv",
        ["1,Alpha,", "2,Beta,5", "3,Gamma", "4,Delta, The,3", "5,,-1.0"],
    )
    entries_df = ingest.load_sheets(
        read_sheet_file(spark, path, user_id=7), str(tmp_path)
    )
    expected = [
        (7, 1, "Alpha", None),
        (7, 2, "Beta", 5.0),
        (7, 3, "Gamma", None),
        (7, 5, None, None),
    ]
    assert_rows(entries_df.drop("sheet_id"), expected)
    rejected_df = Table(spark, f"{tmp_path}/quarantine/sheet_lines").read()
    assert_rows(rejected_df.drop("file_id"), [("4,Delta, The,3", "bad_rating")])


def test_folder_ingestion_follows_manifest_and_is_idempotent(spark, tmp_path):
    for name, lines in {
        "a b+c%.txt": ["1,2,3", "", "1,2,3"],
        "short.txt": ["1;2;3"],
        "stray.txt": ["1,2,3"],
    }.items():
        write_lines(tmp_path / "inbox" / name, lines)
    manifest_rows = [
        ("a b+c%.txt", "train", ",", 3),
        ("short.txt", "test", ";", 2),
        ("lost.txt", "test", ",", 1),
    ]
    manifest_df = create_df(
        spark,
        manifest_rows,
        "file_id string, file_kind string, sep string, expected_lines long",
    )
    delivery = read_text_folder(spark, str(tmp_path / "inbox"), manifest_df)

    assert_rows(
        check_row_count(delivery).select("status"),
        [("ok",), ("short",), ("missing",), ("unlisted",)],
    )
    with pytest.raises(LineCountError, match="lost.txt is missing"):
        check_row_count(delivery, strict=True)
    for _ in range(2):
        assert_rows(
            ingest.ingest_ratings(delivery, str(tmp_path)),
            [("a b+c%.txt", "train", 1, 2, 3.0)] * 2,
        )
    rejected_df = (
        Table(spark, f"{tmp_path}/quarantine/rating_lines").read().drop("file_id")
    )
    assert_rows(
        rejected_df,
        [("", "too_few_fields"), ("1;2;3", "line_count"), ("1,2,3", "unknown_file")],
    )
    assert list(tmp_path.glob("ratings/**/file_kind=train")) and list(
        tmp_path.glob("quarantine/**/reason=line_count")
    )


def test_ingesting_part_files_with_mixed_separators_matches_reference_sql(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, awkward_dir)
    inbox = str(tmp_path / "inbox")
    warehouse.table("rating_lines").drop("line_no").repartition(3).write.partitionBy(
        "file_id"
    ).text(inbox)
    loaded_df = ingest.ingest_ratings(
        read_text_folder(spark, inbox, warehouse.table("rating_files")), str(tmp_path)
    )
    assert_same_table(
        loaded_df.toArrow(), run_duckdb_query(awkward_dir, ingest_sql.READ_RATINGS)
    )


def test_each_file_loads_atomically_and_error_reports_invalid_line(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    good_path = write_lines(tmp_path / "good.txt", ["1 2\t\t3", "1  2 3"])
    bad_path = write_lines(
        tmp_path / "bad.txt", [*["4 5 1"] * 300, "4 5 nine", *["4 5 1"] * 99, "4 five"]
    )
    for _ in range(2):
        with pytest.raises(
            SystemExit, match="bad.txt .* bad_rating in line 301: '4 5 nine'"
        ):
            main(
                [
                    "load-whole",
                    good_path,
                    bad_path,
                    "--separator",
                    r"\s+",
                    "--pattern",
                    "--folder",
                    str(tmp_path),
                ]
            )
        assert_rows(
            Table(spark, f"{tmp_path}/ratings").read().drop("file_id"),
            [("train", 1, 2, 3.0)] * 2,
        )


def test_job_fails_on_wrong_separator_or_any_invalid_line_in_strict_mode(run, split):
    with pytest.raises(
        SystemExit, match="has 6 bad lines of 6, such as too_few_fields"
    ):
        run("compare-models", *split, "--separator", ":+")
    with pytest.raises(
        SystemExit, match="has 1 bad lines of 21, such as bad_rating in '1::2::many'"
    ):
        run("compare-models", *split, "--separator", ":+", "--pattern", "--strict")


def test_mae_can_be_computed_over_all_targets(run, split, tmp_path):
    write_lines(
        tmp_path / "test.txt",
        rating_lines([*WORKED_TEST, (9, 1, 5.0), (9, 2, 5.0), (9, 3, 5.0)], "::"),
    )
    report = run("compare-models", *split, "--methods", "user", "--all-targets")
    assert report == {"methods": {"user": {"mae": 0.5, "n_scored": 6, "n_targets": 9}}}


def test_verdict_report(run, split):
    # With k=1, every prediction is the user's own mean. The per-user error sums are 2, 1, 0, 0.5 and 1.
    report = run("judge", *split, "--baseline-mae", "0.4", "--k", "1")
    metrics = {
        "mae": 0.75,
        "mae_all_targets": 0.75,
        "margin": 0.35,
        "std_error": 0.1667,
        "verdict": "worse",
    }
    assert report["given_mae"] == 0.4 and report["models"]["knn_1"] == {
        "n_targets": 6,
        "n_scored": 6,
        **metrics,
    }
    assert report["models"]["cosine"]["verdict"] == "unclear"


def test_profile_report_is_not_overwritten(run, tmp_path):
    data_path = write_lines(tmp_path / "all.txt", rating_lines(WORKED_TRAIN))
    report = run("profile", "--data", data_path, "--data-lines", "20")
    assert report["global_avg"] == pytest.approx(3.3)
    assert report["levels"]["user"]["ratio_close"] == pytest.approx(5 / 6)
    with pytest.raises(SystemExit, match="already exists"):
        run("profile", "--data", data_path)


def test_job_fails_on_line_count_mismatch(run, split):
    with pytest.raises(
        SystemExit, match=r"train.txt \(train\) is long: 21 lines, 20 declared"
    ):
        run("compare-models", *split, "--train-lines", "20")


def test_model_comparison_report(run, split):
    report = run("compare-models", *split, "--methods", "Baseline", "USER")
    assert report == {
        "methods": {
            "baseline": {
                "mae": pytest.approx(0.537269, abs=1e-6),
                "n_scored": 6,
                "n_targets": 6,
            },
            "user": {"mae": 0.75, "n_scored": 6, "n_targets": 6},
        }
    }


def test_similarity_report(run, split):
    report = run("compare-similarities", *split)
    assert (
        report["errors"]["cosine_mae"],
        report["errors"]["jaccard_minus_cosine"],
    ) == (0.4872, 0.1465)
    assert report["cost"] == {"all_pairs": 36, "target_pairs": 30, "storage_bytes": 208}


def test_select_k_report(run, split):
    report = run("select-k", *split, "--k", "2", "6")
    assert (report["baseline_mae"], report["lowest_k"], report["closest_k"]) == (
        0.5373,
        6,
        6,
    )
    assert report["by_k"]["2"] == {"mae": 0.6389, "margin": 0.1016, "storage_bytes": 96}


def test_select_k_compares_against_given_baseline_mae(run, split):
    report = run("select-k", *split, "--k", "2", "6", "--baseline-mae", "0.7")
    assert (report["baseline_mae"], report["lowest_k"]) == (0.7, 2)


def test_ratings_outside_the_declared_shape_are_quarantined(
    spark, run, split, tmp_path
):
    report = run("evaluate-knn", *split, "--k", "1", "--users", "6", "--movies", "7")
    assert report == {"by_k": {"1": {"mae": 0.5667, "n_scored": 5, "n_targets": 5}}}
    rejected_df = Table(spark, f"{tmp_path}/out/quarantine/rating_lines").read()
    assert_rows(rejected_df.select("reason"), [("bad_rating",), ("outside_shape",)])


@pytest.mark.parametrize(
    ("job", "which", "items"),
    [
        (["recommend"], {"model": "baseline"}, [6, 4, 5, 7]),
        (["recommend-knn", "--k", "3"], {"k": 3}, [5, 4, 6, 7]),
    ],
)
def test_recommendation_reports(run, tmp_path, job, which, items):
    data_path = write_lines(
        tmp_path / "others.txt",
        rating_lines(row for row in WORKED_TRAIN if row[0] != 1),
    )
    unrated_lines = [f'{n},"Été" {n},' for n in range(4, 8)]
    sheet_path = write_lines(
        tmp_path / "mine.csv", ["1,One,5", "2,Two,3", "3,Three,1", *unrated_lines]
    )
    records = run(*job, "--data", data_path, "--personal", sheet_path, "--user", "1")
    (record,) = [record for record in records if which.items() <= record.items()]
    assert [(entry["item_id"], entry["title"]) for entry in record["items"]] == [
        (n, f'"Été" {n}') for n in items
    ]


def test_fit_and_score_are_separate_commands(spark, tmp_path):
    write_table(tmp_path / "train.parquet", "train_ratings", WORKED_TRAIN)
    requests = [(1, 4, None), (1, 4, 9.0), (9, 1, None), (None, 1, 3.0)]
    write_table(tmp_path / "requests.parquet", "test_ratings", requests)
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    main(
        [
            "fit",
            "--train",
            str(tmp_path / "train.parquet"),
            "--model",
            model_path,
            "--k",
            "2",
        ]
    )
    write_table(tmp_path / "train.parquet", "train_ratings", [])
    main(
        [
            "score",
            "--model",
            model_path,
            "--requests",
            str(tmp_path / "requests.parquet"),
            "--output",
            scores_path,
        ]
    )
    assert_rows(
        Table(spark, scores_path).read(), [(1, 4, 3.65, 4.246235), (9, 1, None, None)]
    )


def test_query_command_runs_query_by_name(spark, tmp_path):
    write_table(tmp_path / "ratings.parquet", "ratings", WORKED_TRAIN)
    main(
        [
            "query",
            "global_average",
            "--warehouse",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows(Table(spark, str(tmp_path / "out")).read(), [(20, 3.3)])
    with pytest.raises(SystemExit, match="takes no --folder"):
        main(
            [
                "query",
                "global_average",
                "--warehouse",
                str(tmp_path),
                "--folder",
                str(tmp_path / "job"),
            ]
        )
