"""The rating scale and conversions between ratings and normalized deviations."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scale:
    """The inclusive range of valid ratings."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(
                f"A rating scale needs low < high, got {self.low} and {self.high}"
            )

    def contains(self, rating: Column) -> Column:
        """Return true if `rating` is in range, false if it is out of range or NaN, and null if it is null."""
        return rating.between(self.low, self.high)


FIVE_STARS = Scale(1.0, 5.0)

# The rating count at which an item's popularity weight is 0.5.
POPULARITY_THRESHOLD = 400


def rating_scale(rating: Column, mean: Column, scale: Scale = FIVE_STARS) -> Column:
    """Return the distance from `mean` to the scale bound in the direction of `rating`, or 1 at the mean."""
    return (
        F.when(rating > mean, scale.high - mean)
        .when(rating < mean, mean - scale.low)
        .when(rating == mean, 1.0)
    )


def normalize_rating(rating: Column, mean: Column, scale: Scale = FIVE_STARS) -> Column:
    """Normalize a rating's deviation from `mean` to [-1, 1], dividing by the mean's distance to the scale bound."""
    return (rating - mean) / rating_scale(rating, mean, scale)


def denormalize_rating(
    mean: Column, deviation: Column, scale: Scale = FIVE_STARS
) -> Column:
    """Convert a normalized `deviation` from `mean` back to a rating; the inverse of `normalize_rating`."""
    return mean + deviation * F.when(deviation > 0, scale.high - mean).otherwise(
        mean - scale.low
    )


def popularity_sigmoid(
    n_ratings: Column, threshold: float = POPULARITY_THRESHOLD
) -> Column:
    """Return a logistic weight that rises from 0 to 1 and equals 0.5 at `threshold` ratings."""
    return 1.0 / (1.0 + F.exp(float(threshold) - n_ratings))


def damp_prediction(
    prediction: Column, weight: Column, scale: Scale = FIVE_STARS
) -> Column:
    """Shrink a prediction towards the minimum rating: weight 1 leaves it unchanged, weight 0 gives the minimum."""
    return weight * (prediction - scale.low) + scale.low


def mean_rating(column: str = "rating") -> Column:
    """Return the mean, clamped to the group's minimum and maximum.

    Three ratings of 3.3 average to 3.2999999999999994 in floating point. After L2 normalization, that
    rounding error would make a user with constant ratings appear to have strong preferences.
    """
    return F.expr(f"least(greatest(avg({column}), min({column})), max({column}))")
