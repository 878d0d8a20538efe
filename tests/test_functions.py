import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kindred.functions.dates import utc_date
from kindred.functions.rounding import round_metric, round_score
from kindred.functions.scale import (
    Scale,
    damp_prediction,
    denormalize_rating,
    mean_rating,
    normalize_rating,
    popularity_sigmoid,
    rating_scale,
)
from kindred.functions.text import (
    PADDING,
    literal_pattern,
    parse_decimal,
    parse_integer,
    trim_field,
)
from tests.sample_data import create_df

hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def values(spark, rows, schema, column):
    return [row[0] for row in create_df(spark, rows, schema).select(column).collect()]


def test_rating_scale_is_distance_from_mean_to_bound_in_rating_direction(spark):
    rows = [(5.0, 3.5), (2.0, 3.5), (3.5, 3.5), (None, 3.5)]
    assert values(
        spark, rows, "x double, y double", rating_scale(F.col("x"), F.col("y"))
    ) == [1.5, 2.5, 1.0, None]


@hypothesis_settings
@given(st.lists(st.tuples(st.floats(0, 10), st.floats(0, 10)), min_size=20))
def test_normalization_round_trips_on_custom_scale(spark, pairs):
    scale = Scale(0, 10)
    deviation = normalize_rating(F.col("x"), F.col("y"), scale)
    round_trip = F.struct(deviation, denormalize_rating(F.col("y"), deviation, scale))
    for (rating, _), (normalized, restored) in zip(
        pairs, values(spark, pairs, "x double, y double", round_trip)
    ):
        assert -1 <= normalized <= 1
        assert restored == pytest.approx(rating, abs=1e-12)


def test_scale_rejects_equal_bounds():
    with pytest.raises(ValueError, match="low < high"):
        Scale(5, 5)


def test_popularity_sigmoid_is_logistic_and_handles_overflow(spark):
    weights = values(
        spark,
        [(0,), (999,), (1000,), (10**12,)],
        "x long",
        popularity_sigmoid(F.col("x"), 1000),
    )
    assert weights == [0.0, pytest.approx(1 / (1 + math.e)), 0.5, 1.0]


def test_damping_shrinks_prediction_towards_minimum_rating(spark):
    rows = [(4.0, 0.0), (4.0, 0.5), (4.0, 1.0)]
    assert values(
        spark, rows, "x double, y double", damp_prediction(F.col("x"), F.col("y"))
    ) == [1.0, 2.5, 4.0]


def test_mean_of_identical_ratings_is_exact(spark):
    assert values(spark, [(3.3,)] * 3, "rating double", mean_rating()) == [3.3]


def test_scores_round_half_away_from_zero_without_negative_zero(spark):
    rounded = values(
        spark,
        [(1 / 1024,), (-1 / 1024,), (-1e-17,), (None,)],
        "x double",
        round_score(F.col("x")),
    )
    assert list(map(str, rounded)) == ["0.000976563", "-0.000976563", "0.0", "None"]


def test_metrics_round_half_up(spark):
    assert values(
        spark, [(0.76685,), (0.00025,)], "x double", round_metric(F.col("x"))
    ) == [0.7669, 0.0003]


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        (datetime(2024, 1, 1, 0, 30, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),),
    ]
    assert values(spark, timestamps, "x timestamp", utc_date(F.col("x"))) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]


@hypothesis_settings
@given(st.lists(st.text("0123456789+-.e \x00\x1f\x7f\x85٣", max_size=4), min_size=50))
def test_field_parsing_matches_python_reference(spark, fields):
    fields = [
        *fields,
        *(f"{pad}7{pad}" for pad in PADDING),
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]

    def parse(field):
        text = field.strip(PADDING)
        is_integer = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        is_decimal = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text)
        return (
            text,
            int(text) if is_integer else None,
            float(text) if is_decimal else None,
        )

    parsed = F.struct(
        trim_field(F.col("x")), parse_integer(F.col("x")), parse_decimal(F.col("x"))
    )
    assert values(spark, [(field,) for field in fields], "x string", parsed) == list(
        map(parse, fields)
    )


def test_separators_are_literal(spark):
    rows = [
        (f"a{sep}{sep}b", sep)
        for sep in ["|", ".", "::", "\\E", "[a]", "$^", "\t", "(?i)"]
    ]
    fields = F.split(F.col("x"), literal_pattern(F.col("y")))
    assert values(spark, rows, "x string, y string", fields) == [["a", "", "b"]] * len(
        rows
    )
