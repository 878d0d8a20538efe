"""Train models and persist them as tables under a folder. Each job returns a model backed by those tables."""

from dataclasses import replace

from pyspark.sql import DataFrame

from kindred.functions.scale import FIVE_STARS, Scale
from kindred.operators.learning.associations import PENALTY, AssociationModel
from kindred.operators.learning.factors import FactorModel, FactorSettings
from kindred.plans.concurrency import run_concurrently
from kindred.sources.tables import overwrite_table


def train_factor_model(
    ratings: DataFrame,
    folder: str,
    settings: FactorSettings = FactorSettings(),
    scale: Scale = FIVE_STARS,
) -> FactorModel:
    """Fit a factor model on valid ratings and write the `user_vectors` and `item_vectors` tables."""
    model = FactorModel.fit(ratings, settings, scale)
    users, items = run_concurrently(
        ratings.sparkSession,
        lambda: overwrite_table(model.users, f"{folder}/user_vectors"),
        lambda: overwrite_table(model.items, f"{folder}/item_vectors"),
    )
    return replace(model, users=users, items=items)


def train_association_model(
    ratings: DataFrame,
    titles: DataFrame,
    folder: str,
    penalty: float = PENALTY,
    scale: Scale = FIVE_STARS,
) -> AssociationModel:
    """Fit on one valid rating per user-item pair and write the `associations` and `item_raters` tables."""
    model = AssociationModel.fit(ratings, titles, penalty, scale)
    stored_tables = run_concurrently(
        ratings.sparkSession,
        lambda: overwrite_table(model.associations, f"{folder}/associations"),
        lambda: overwrite_table(model.items, f"{folder}/item_raters"),
    )
    return AssociationModel(*stored_tables)
