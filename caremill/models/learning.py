"""Shared model utilities: data split names and logistic regression as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, exp, lit, when, year

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# Cutoff for time-based splits: models are trained on earlier data and evaluated on the rest.
TEST_PERIOD_START = date(2024, 1, 1)

_MAX_PLAUSIBLE_AGE = 110


def fit_log_odds(train: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a logistic regression on a boolean label and return its log-odds as a column expression.

    Features must not be null. Falls back to the smoothed base rate if either class has no rows.
    """
    num_positives, num_negatives = train.agg(count_if(label), count_if(~label)).first()
    if not num_positives or not num_negatives:
        return lit(math.log((num_positives + 1) / (num_negatives + 1)))
    examples = train.select(
        array_to_vector(array(*[feature.cast("double") for feature in features])).alias(
            "features"
        ),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(examples)
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def plausible_age(as_of_date: Column | str) -> Column:
    """Compute age from ``birth_year`` and the year of ``as_of_date``; null if outside the plausible range."""
    age = year(as_of_date) - col("birth_year")
    return when(age.between(0, _MAX_PLAUSIBLE_AGE), age)


def impute_with_missing_indicator(value: Column) -> list[Column]:
    """Return two features: the value with nulls imputed as 0, and a missing-value indicator."""
    return [coalesce(value, lit(0)).cast("double"), value.isNull().cast("double")]
