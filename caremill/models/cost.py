"""Predict an encounter's claim amount from its base cost, type and duration."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    when,
)

from caremill.functions.numbers import finite_or_null
from caremill.models.learning import (
    TEST,
    TEST_PERIOD_START,
    TRAIN,
    UNLABELLED,
    impute_with_missing_indicator,
)
from caremill.sources.tables import read_table
from caremill.storage import materialize

# Encounter types are hashed into this many features to keep the model size fixed.
_NUM_HASH_FEATURES = 256


def build_claim_features(
    encounters: DataFrame, test_start: date = TEST_PERIOD_START
) -> DataFrame:
    """Return the amount, ``split`` and features of each distinct encounter row with a non-null id and start."""
    has_amount = finite_or_null("total_claim_cost") > 0
    in_train_period = col("start").cast("date") < test_start
    days = (col("stop") - col("start")).cast("long") / timedelta(days=1).total_seconds()
    return (
        encounters.dropna(subset=["id", "start"])
        .distinct()
        .select(
            lower("id").alias("encounter_id"),
            col("total_claim_cost").alias("allowed_amount"),
            when(has_amount & in_train_period, TRAIN)
            .when(has_amount, TEST)
            .otherwise(UNLABELLED)
            .alias("split"),
            log(finite_or_null("base_encounter_cost")).alias("log_price"),
            when(days >= 0, days).alias("days"),
            lower("encounterclass").alias("encounter_type"),
        )
    )


def predict_amounts(claims: DataFrame) -> DataFrame:
    """Fit a linear regression on the training split and predict ``expected_amount`` for every claim.

    The target is log-transformed so that a few 100x outliers do not skew the fit, which is solved
    in one pass. Predictions are clipped to the range of the training amounts.
    """
    output_cols = ["encounter_id", "allowed_amount", "split"]
    encoded = _encode_features(claims)
    train = encoded.where(col("split") == TRAIN).withColumn(
        "label", log("allowed_amount")
    )
    min_amount, max_amount = train.agg(
        F.min("allowed_amount"), F.max("allowed_amount")
    ).first()
    if min_amount == max_amount:
        return claims.select(
            *output_cols, lit(min_amount).cast("double").alias("expected_amount")
        )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(train)
    expected_amount = least(
        greatest(exp("prediction"), lit(min_amount)), lit(max_amount)
    )
    return model.transform(encoded).select(
        *output_cols, expected_amount.alias("expected_amount")
    )


def _encode_features(claims: DataFrame) -> DataFrame:
    log_price = col("log_price")
    days = col("days")
    # Two duration transforms let cost grow anywhere from logarithmically to linearly with length of stay.
    numeric_features = [
        *impute_with_missing_indicator(log_price),
        *impute_with_missing_indicator(log1p(days)),
        log1p(coalesce(days, lit(0)) / 7),
    ]
    # Cross the encounter type with the null flags so it acts as a proxy for a missing price or duration.
    feature_cross = concat_ws(
        "/",
        "encounter_type",
        log_price.isNull().cast("string"),
        days.isNull().cast("string"),
    )
    featurized = claims.withColumn("kind", array(feature_cross)).select(
        "*",
        array_to_vector(array(*numeric_features)).alias(
            "measures", metadata={"ml_attr": {"num_attrs": len(numeric_features)}}
        ),
    )
    hashed = HashingTF(
        inputCol="kind", outputCol="kinds", numFeatures=_NUM_HASH_FEATURES
    ).transform(featurized)
    return VectorAssembler(
        inputCols=["measures", "kinds"], outputCol="features"
    ).transform(hashed)


def encounter_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's expected claim cost alongside its billed amount, which may be missing."""
    return predict_amounts(
        materialize(build_claim_features(read_table(spark, data_dir, "encounters")))
    )
