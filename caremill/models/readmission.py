"""Prediction of 30-day readmission risk at discharge."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p, when

from caremill.analytics.cohorts import get_cases, get_patient_lifespans
from caremill.analytics.encounters import flag_readmissions, get_inpatient_stays
from caremill.functions.names import patient_key
from caremill.functions.times import epoch_day
from caremill.models import learning
from caremill.operators.intervals import count_earlier_events
from caremill.operators.joins import lookup_join
from caremill.sources.tables import read_tables
from caremill.storage import materialize

_HISTORY_FEATURES = ("earlier_stays", "earlier_visits", "earlier_conditions")


def build_stay_features(
    encounters: DataFrame, patients: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Return each distinct stay with its readmission label and the features known before the discharge date."""
    stays = materialize(
        get_inpatient_stays(encounters).select("patient_id", "start", "stop").distinct()
    )
    history = [
        stays.withColumn("at", epoch_day("start")),
        encounters.select(patient_key(), "start")
        .distinct()
        .withColumn("at", epoch_day("start")),
        get_cases(conditions).withColumn("at", epoch_day("onset")),
    ]
    birth_years = get_patient_lifespans(patients).select("patient_id", "birth_year")
    labelled = materialize(
        flag_readmissions(lookup_join(stays, birth_years, ["patient_id"]))
    )
    return count_earlier_events(
        labelled,
        dict(zip(_HISTORY_FEATURES, history)),
        ["patient_id"],
        epoch_day("stop"),
    )


def predict_readmission_risk(
    stay_features: DataFrame, test_start: date = learning.TEST_PERIOD_START
) -> DataFrame:
    """Predict each stay's ``risk`` with a logistic regression fitted on stays that ended before ``test_start``."""
    is_train = col("stop").cast("date") < test_start
    features = [
        *learning.impute_with_missing_indicator(learning.plausible_age("stop")),
        log1p(
            (col("stop") - col("start")).cast("long")
            / timedelta(days=1).total_seconds()
        ),
        *map(log1p, _HISTORY_FEATURES),
    ]
    log_odds = learning.fit_log_odds(
        stay_features.where(is_train), features, col("readmitted")
    )
    return stay_features.select(
        "patient_id",
        "start",
        "stop",
        when(is_train, learning.TRAIN).otherwise(learning.TEST).alias("split"),
        "readmitted",
        learning.log_odds_to_probability(log_odds).alias("risk"),
    )


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each inpatient stay for the risk of readmission."""
    tables = read_tables(spark, data_dir, "encounters", "patients", "conditions")
    return predict_readmission_risk(materialize(build_stay_features(*tables)))
