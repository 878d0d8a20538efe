"""Optimisation-based and count-based models, as alternatives to the mean and user kNN predictors."""
