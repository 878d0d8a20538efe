"""The command line: `python -m kindred <job> ...`. Run a job with `--help` for its options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from inspect import signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kindred.functions.scale import FIVE_STARS, POPULARITY_THRESHOLD, Scale
from kindred.jobs import curation, erasure, ingest, studies
from kindred.jobs.provenance import OtherModelError
from kindred.jobs.sheet_index import index_ratings
from kindred.jobs.stored_model import StoredModel, UnfinishedModelError, fit_model
from kindred.operators.curation import CORE_MINIMUM, SHEET_LENGTH
from kindred.operators.evaluation import K_GRID, SIMPLE_MODELS
from kindred.operators.predictors import DEFAULT_K, PREDICTORS, TrainingSet
from kindred.operators.recommend import SHEET_KS
from kindred.operators.similarity.items import similar_items
from kindred.plans.scratch import new_scratch_path, scratch_scope
from kindred.queries.listing import all_queries
from kindred.session import build_session
from kindred.sources.deliveries import Delivery, RefusedInputError, Strictness
from kindred.sources.files import SharedPath
from kindred.sources.ratings import read_rating_file
from kindred.sources.sheets import read_sheet_file
from kindred.sources.tables import overwrite_table

# Results longer than this are cut off on the screen, not in reports or tables.
MAX_DISPLAY_ROWS = 50

Job = Callable[[SparkSession, Namespace], DataFrame | None]


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the global mean and how user and item means spread around it."""
    return studies.rating_profile(
        _build_data_delivery(spark, args), **_get_study_options(spark, args)
    )


def compare_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the mean absolute error of several predictors."""
    data = _build_train_test_delivery(spark, args)
    options = _get_study_options(spark, args)
    return studies.compare_simple_models(
        data, methods=args.methods, over_all_targets=args.all_targets, **options
    )


def compare_similarities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report cosine, Jaccard and baseline error, user overlap and storage."""
    return studies.compare_similarity_models(
        _build_train_test_delivery(spark, args), **_get_study_options(spark, args)
    )


def select_k(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report error and storage by neighbourhood size, against the baseline."""
    data = _build_train_test_delivery(spark, args)
    options = _get_study_options(spark, args)
    return studies.select_k(data, ks=args.k, baseline_mae=args.baseline_mae, **options)


def judge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which models beat a given error by more than chance."""
    data = _build_train_test_delivery(spark, args)
    options = _get_study_options(spark, args)
    return studies.judge_against_given_mae(
        data, args.baseline_mae, ks=args.k, **options
    )


def evaluate_knn(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the cosine neighbour error on a matrix of a declared shape."""
    data = _build_train_test_delivery(
        spark, args, max_user_id=args.users, max_item_id=args.movies
    )
    return studies.evaluate_knn(data, ks=args.k, **_get_study_options(spark, args))


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend from a personal sheet by the baseline and the popularity model."""
    data = _build_data_delivery(spark, args)
    personal = _build_personal_delivery(spark, args)
    return studies.recommend_baseline_popular(
        data, personal, threshold=args.threshold, **_get_study_options(spark, args)
    )


def recommend_knn(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend from a personal sheet by cosine neighbours."""
    return studies.recommend_knn(
        _build_data_delivery(spark, args),
        _build_personal_delivery(spark, args),
        ks=args.k,
        **_get_study_options(spark, args),
    )


def index(spark: SparkSession, args: Namespace) -> None:
    """Index a rating file, so that sheets can be answered without a refit."""
    scale = Scale(*args.scale)
    index_ratings(
        ingest.load_ratings(
            _build_data_delivery(spark, args), _folder(spark, args), scale
        ),
        args.index,
        args.k,
        scale,
    )


def recommend_indexed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend from a personal sheet by cosine neighbours in a stored index."""
    return studies.recommend_from_index(
        args.index,
        _build_personal_delivery(spark, args),
        ks=args.k,
        **_get_output_options(spark, args),
    )


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a train and a test file into a typed table."""
    ratings = ingest.ingest_ratings(
        _build_train_test_delivery(spark, args),
        _folder(spark, args),
        Scale(*args.scale),
    )
    return ratings.groupBy("file_kind").count()


def load_whole(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load rating files, each whole or not at all, and name the first line that fails."""
    files = [read_rating_file(spark, path, sep=args.separator) for path in args.files]
    delivery = _apply_delivery_options(sum(files[1:], files[0]), args)
    return ingest.load_whole_files(
        delivery, args.separator, _folder(spark, args), Scale(*args.scale)
    )


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit the baseline and neighbour models and store them as tables."""
    store = erasure.create_store if args.keep_ratings else fit_model
    store(spark.read.parquet(args.train), args.model, args.k, Scale(*args.scale))


def erase(spark: SparkSession, args: Namespace) -> None:
    """Write a stored model and its ratings anew, without the people who withdrew."""
    erasure.erase_users(args.model, spark.read.parquet(args.users), args.output)
    print(f"Switch to {args.output} and delete {args.model} to complete the erasure")


def relate(spark: SparkSession, args: Namespace) -> DataFrame:
    """List related titles for every rated movie."""
    training = TrainingSet(spark.read.parquet(args.ratings), Scale(*args.scale))
    return overwrite_table(
        similar_items(training.vectors, spark.read.parquet(args.titles)), args.output
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score requested pairs from a stored model."""
    return overwrite_table(
        StoredModel.load(spark, args.model).score(spark.read.parquet(args.requests)),
        args.output,
    )


def export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the log as train and test files with ids from 1."""
    log = spark.read.parquet(args.ratings)
    rows = curation.export_rating_files(
        log, args.output, args.separator, Scale(*args.scale)
    )
    return rows.groupBy("file_kind").count()


def merge_movies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give movies that are listed several times one id, and join their ratings."""
    log, titles = map(spark.read.parquet, (args.ratings, args.titles))
    return curation.merge_duplicate_movies(
        log, titles, args.output, Scale(*args.scale)
    ).filter("n_ids > 1")


def dense_core(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut the log down to its well-known users and movies."""
    log = spark.read.parquet(args.ratings)
    return curation.dense_rating_core(
        log, args.output, args.min_items, args.min_raters, Scale(*args.scale)
    )


def starter_sheet(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a blank personal sheet that overlaps with many known users."""
    log, titles = map(spark.read.parquet, (args.ratings, args.titles))
    return curation.build_starter_sheet(
        log, titles, args.output, args.length, args.separator, Scale(*args.scale)
    )


def past_means(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give every logged rating the means as they stood just before it."""
    return curation.point_in_time_means(
        spark.read.parquet(args.ratings), args.output, Scale(*args.scale)
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries on a warehouse folder."""
    run = all_queries()[args.name]
    if args.folder and "folder" not in signature(run).parameters:
        raise SystemExit(
            f"kindred: {args.name} keeps nothing from run to run, so it takes no --folder"
        )
    result = (
        run(spark, args.warehouse, folder=args.folder)
        if args.folder
        else run(spark, args.warehouse)
    )
    return overwrite_table(result, args.output) if args.output else result


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="kindred", description="Rating analytics and recommendation on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Job, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for add_group in option_groups:
            add_group(options)
        return options

    def add_sizes(options: ArgumentParser, default: Sequence[int]) -> None:
        options.add_argument(
            "--k", type=int, nargs="+", default=default, help="neighbourhood sizes"
        )

    study = (_text_options, _scale_option, _report_option)
    add(profile, _data_options, *study)
    options = add(compare_models, _split_options, *study)
    options.add_argument(
        "--methods",
        type=str.lower,
        nargs="+",
        choices=PREDICTORS,
        default=SIMPLE_MODELS,
    )
    options.add_argument(
        "--all-targets",
        action="store_true",
        help="divide by all test rows, not the scored ones",
    )
    add(compare_similarities, _split_options, *study)
    for job in (select_k, judge):
        options = add(job, _split_options, *study)
        add_sizes(options, K_GRID)
        options.add_argument(
            "--baseline-mae",
            type=float,
            required=job is judge,
            help="the error to beat",
        )

    options = add(evaluate_knn, _split_options, *study)
    add_sizes(options, studies.EVALUATED_KS)
    options.add_argument(
        "--users", type=int, required=True, help="user ids run from 1 to this"
    )
    options.add_argument(
        "--movies", type=int, required=True, help="movie ids run from 1 to this"
    )

    add(recommend, _data_options, _sheet_options, *study).add_argument(
        "--threshold",
        type=int,
        default=POPULARITY_THRESHOLD,
        help="ratings that make an item half popular",
    )
    add_sizes(add(recommend_knn, _data_options, _sheet_options, *study), SHEET_KS)
    add(index, _data_options, _index_option, _text_options, _scale_option).add_argument(
        "--k",
        type=int,
        default=max(SHEET_KS),
        help="the largest neighbourhood that should be fast",
    )
    add_sizes(
        add(
            recommend_indexed,
            _index_option,
            _sheet_options,
            _text_options,
            _report_option,
        ),
        SHEET_KS,
    )
    add(load, _split_options, _text_options, _scale_option)
    add(load_whole, _text_options, _scale_option).add_argument(
        "files", nargs="+", help="rating files"
    )

    options = add(fit, _scale_option)
    options.add_argument(
        "--train", required=True, help="Parquet with user_id, item_id and rating"
    )
    options.add_argument("--model", required=True, help="folder for the model's tables")
    options.add_argument("--k", type=int, default=DEFAULT_K, help="neighbourhood size")
    options.add_argument(
        "--keep-ratings",
        action="store_true",
        help="store the ratings too, as `erase` needs",
    )

    options = add(erase)
    options.add_argument(
        "--model", required=True, help="folder of a fit with its ratings"
    )
    options.add_argument(
        "--users", required=True, help="Parquet with the user_id of everyone to erase"
    )
    options.add_argument(
        "--output", required=True, help="folder for the model and ratings without them"
    )

    options = add(relate, _titles_option, _scale_option)
    options.add_argument(
        "--ratings", required=True, help="Parquet with user_id, item_id and rating"
    )
    options.add_argument("--output", required=True, help="table for the lists")

    options = add(score)
    options.add_argument("--model", required=True, help="folder of a finished fit")
    options.add_argument(
        "--requests", required=True, help="Parquet with user_id and item_id"
    )
    options.add_argument("--output", required=True, help="table for the scores")

    add(export, _log_options).add_argument(
        "--separator", default="\t", help="text between fields; a tab by default"
    )
    add(merge_movies, _log_options, _titles_option)
    add(past_means, _log_options)

    options = add(dense_core, _log_options)
    options.add_argument(
        "--min-items",
        type=int,
        default=CORE_MINIMUM,
        help="movies that every user has rated",
    )
    options.add_argument(
        "--min-raters",
        type=int,
        default=CORE_MINIMUM,
        help="users who have rated every movie",
    )

    options = add(starter_sheet, _log_options, _titles_option)
    options.add_argument(
        "--length", type=int, default=SHEET_LENGTH, help="movies on the sheet"
    )
    options.add_argument(
        "--separator", default=",", help="text between the sheet's fields"
    )

    options = add(query)
    options.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    options.add_argument(
        "--warehouse", required=True, help="folder of the input tables"
    )
    options.add_argument("--output", help="table for the result")
    options.add_argument(
        "--folder",
        help="where a stream, a merge or a refresh keeps its tables between runs",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            result = args.job(spark, args)
            if result is not None:
                result.show(MAX_DISPLAY_ROWS, truncate=False)
    except (
        AnalysisException,
        FileExistsError,
        OtherModelError,
        RefusedInputError,
        UnfinishedModelError,
    ) as refusal:
        raise SystemExit(f"kindred: {refusal}") from refusal


def _data_options(options: ArgumentParser) -> None:
    options.add_argument("--data", required=True, help="rating file, folder or glob")
    options.add_argument(
        "--data-lines", type=int, help="refuse the data unless it has this many lines"
    )


def _split_options(options: ArgumentParser) -> None:
    for kind in ("train", "test"):
        options.add_argument(
            f"--{kind}", required=True, help="rating file, folder or glob"
        )
        options.add_argument(
            f"--{kind}-lines",
            type=int,
            help="refuse that input unless it has this many lines",
        )


def _sheet_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--personal", required=True, help="sheet of item, title and optional rating"
    )
    options.add_argument(
        "--personal-lines",
        type=int,
        help="refuse the sheet unless it has this many lines",
    )
    options.add_argument(
        "--personal-separator", default=",", help="text between the sheet's fields"
    )
    options.add_argument(
        "--user", type=int, required=True, help="user id of the sheet's owner"
    )


def _text_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--separator", default="\t", help="text between fields; a tab by default"
    )
    options.add_argument(
        "--pattern", action="store_true", help="take separators as regular expressions"
    )
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail if any line is bad, not only if all are",
    )
    options.add_argument(
        "--folder", help="folder for tables and quarantined lines; a new one by default"
    )


def _log_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--ratings",
        required=True,
        help="Parquet with user_id, item_id, rating and rated_at",
    )
    options.add_argument("--output", required=True, help="folder for the job's tables")
    _scale_option(options)


def _titles_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--titles", required=True, help="Parquet with item_id and title"
    )


def _index_option(options: ArgumentParser) -> None:
    options.add_argument("--index", required=True, help="folder of the index")


def _scale_option(options: ArgumentParser) -> None:
    default = (FIVE_STARS.low, FIVE_STARS.high)
    options.add_argument(
        "--scale", type=float, nargs=2, default=default, metavar=("LOW", "HIGH")
    )


def _report_option(options: ArgumentParser) -> None:
    options.add_argument("--report", help="unused path for the JSON report")


def _build_data_delivery(spark: SparkSession, args: Namespace) -> Delivery:
    return _apply_delivery_options(
        read_rating_file(spark, args.data, "train", args.separator, args.data_lines),
        args,
    )


def _build_train_test_delivery(
    spark: SparkSession, args: Namespace, **shape: int
) -> Delivery:
    train = read_rating_file(
        spark, args.train, "train", args.separator, args.train_lines, **shape
    )
    return _apply_delivery_options(
        train
        + read_rating_file(
            spark, args.test, "test", args.separator, args.test_lines, **shape
        ),
        args,
    )


def _build_personal_delivery(spark: SparkSession, args: Namespace) -> Delivery:
    return _apply_delivery_options(
        read_sheet_file(
            spark,
            args.personal,
            args.user,
            args.personal_separator,
            args.personal_lines,
        ),
        args,
    )


def _apply_delivery_options(delivery: Delivery, args: Namespace) -> Delivery:
    """With one file per role, a job that went on without a refused file would report on nothing."""
    strictness = Strictness.ANY_LINE if args.strict else Strictness.WHOLE_FILE
    return replace(delivery, are_patterns=args.pattern, strictness=strictness)


def _folder(spark: SparkSession, args: Namespace) -> str:
    folder = args.folder or new_scratch_path(spark, "job")
    print(f"Tables and quarantined lines go to {folder}")
    return folder


def _get_study_options(spark: SparkSession, args: Namespace) -> dict:
    return _get_output_options(spark, args) | {"scale": Scale(*args.scale)}


def _get_output_options(spark: SparkSession, args: Namespace) -> dict:
    if args.report and SharedPath(spark, args.report).exists():
        raise FileExistsError(f"{args.report} already exists")
    return {"folder": _folder(spark, args), "report": args.report}
