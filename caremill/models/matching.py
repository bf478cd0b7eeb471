"""Propensity score matching of treated and untreated patients.

For each condition, the study medication is the one most often started within 30 days of onset.
Cases on that medication are treated; cases with no medication for the condition in that window
are untreated. The outcome is an emergency visit, an admission or death in the year after the
window. Only cases alive at the 30-day landmark are included, so that early deaths do not count
against the untreated arm. The comparison is observational and adjusts only for recorded covariates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    lower,
    sqrt,
    try_divide,
    when,
)

from caremill.analytics import cohorts
from caremill.functions.aggregates import most_frequent, total
from caremill.functions.names import patient_key
from caremill.functions.times import epoch_day
from caremill.models import learning
from caremill.operators.duplicates import count_rows_by_key
from caremill.operators.intervals import count_earlier_events, flag_event_within
from caremill.operators.joins import lookup_join
from caremill.sources.tables import Sources, read_sources
from caremill.storage import materialize

OUTCOME_WINDOW_DAYS = 365
ACUTE_TYPES = ("emergency", "inpatient")
# Width of each matching stratum on the log-odds of treatment.
CALIPER = 0.2

_STUDY_KEYS = ["code", "medication_code"]
_HISTORY_FEATURES = ("earlier_visits", "earlier_acute_visits", "earlier_conditions")


def assign_arms(cases: DataFrame, medications: DataFrame) -> DataFrame:
    """Return the treated and untreated cases of each condition, with the study's ``medication_code``."""
    case_keys = ["patient_id", "code"]
    days_to_treatment = datediff(col("treatment_start").cast("date"), "onset")
    early_treatments = materialize(
        lookup_join(
            cohorts.get_treatments(medications),
            cases,
            ["patient_id", "reason"],
            "inner",
        )
        .where(days_to_treatment.between(0, cohorts.TREATMENT_WINDOW_DAYS))
        .select(*case_keys, col("medication_code").alias("given"))
        .distinct()
    )
    study_medications = materialize(
        count_rows_by_key(early_treatments, ["code", "given"])
        .groupBy("code")
        .agg(most_frequent("given", "copies").alias("medication_code"))
        .dropna()
    )
    medicated = (
        lookup_join(early_treatments, study_medications, ["code"], "inner")
        .groupBy(*case_keys)
        .agg(bool_or(col("given").eqNullSafe(col("medication_code"))).alias("treated"))
    )
    arms = lookup_join(cases, study_medications, ["code"], "inner").join(
        medicated, case_keys, "left"
    )
    return arms.where(isnull("treated") | col("treated")).fillna({"treated": False})


def enrol_cases(sources: Sources, study_end: date = cohorts.STUDY_END) -> DataFrame:
    """Return the arm, baseline covariates and ``outcome`` of each case with a full year of follow-up."""
    cases = materialize(cohorts.get_cases(sources.conditions))
    landmark = epoch_day("onset") + cohorts.TREATMENT_WINDOW_DAYS
    follow_up_end = landmark + OUTCOME_WINDOW_DAYS
    death_day = epoch_day("death")
    is_acute = bool_or(lower("encounterclass").isin(*ACUTE_TYPES)).alias("acute")
    visits = materialize(
        sources.encounters.groupBy(patient_key(), epoch_day("start").alias("at")).agg(
            is_acute
        )
    )
    enrolled = materialize(
        assign_arms(cases, sources.medications)
        .join(cohorts.get_patient_lifespans(sources.patients), "patient_id")
        .where(
            (follow_up_end <= epoch_day(lit(study_end)))
            & (death_day.isNull() | (death_day > landmark))
        )
    )
    with_acute_care = flag_event_within(
        enrolled,
        visits.where("acute"),
        ["patient_id"],
        landmark + 1,
        OUTCOME_WINDOW_DAYS - 1,
        "acute_care",
    )
    history = [
        visits,
        visits.where("acute"),
        cases.withColumn("at", epoch_day("onset")),
    ]
    with_history = count_earlier_events(
        with_acute_care,
        dict(zip(_HISTORY_FEATURES, history)),
        ["patient_id"],
        epoch_day("onset"),
    )
    return with_history.select(
        "patient_id",
        *_STUDY_KEYS,
        "treated",
        learning.plausible_age("onset").alias("age"),
        *_HISTORY_FEATURES,
        (col("acute_care") | (death_day <= follow_up_end).eqNullSafe(True)).alias(
            "outcome"
        ),
    )


def with_propensity(enrolled: DataFrame) -> DataFrame:
    """Add the ``log_odds`` of treatment, fitted on age, history and the condition's base treatment rate."""
    treated = col("treated")
    base_log_odds = log((count_if(treated) + 1) / (count_if(~treated) + 1))
    df = lookup_join(
        enrolled,
        materialize(enrolled.groupBy("code").agg(base_log_odds.alias("usual"))),
        ["code"],
        "inner",
    )
    features = [
        col("usual"),
        *learning.impute_with_missing_indicator(col("age")),
        *map(log1p, _HISTORY_FEATURES),
    ]
    return df.withColumn("log_odds", learning.fit_log_odds(df, features, treated)).drop(
        "usual"
    )


def compare_matched_outcomes(scored: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Compare outcome rates of treated cases and their untreated matches for each condition.

    Each treated case is matched with all untreated cases in its stratum, which share its weight.
    This needs only per-stratum sums rather than explicit pairs. Treated cases in a stratum with no
    untreated cases stay unmatched. The age gaps report covariate balance before and after matching.
    """
    arms = {"treated": col("treated"), "untreated": ~col("treated")}
    metrics = {
        "count": lit(1),
        "events": col("outcome").cast("int"),
        "aged": isnotnull("age").cast("int"),
        "years": col("age"),
    }
    sums = [
        total(metrics[name], arms[arm]).alias(f"{arm}_{name}")
        for arm in arms
        for name in metrics
    ]
    strata = scored.groupBy(
        *_STUDY_KEYS, floor(col("log_odds") / caliper).alias("band")
    ).agg(*sums)
    treated = col("treated_count")
    untreated = col("untreated_count")
    is_matched = (treated > 0) & (untreated > 0)
    weights = {
        "treated": when(is_matched, 1.0),
        "untreated": when(is_matched, try_divide(treated, untreated)),
    }

    def mean(arm: str, numerator: str, denominator: str, matched: bool) -> Column:
        weight = weights[arm] if matched else 1
        return try_divide(
            F.sum(col(f"{arm}_{numerator}") * weight),
            F.sum(col(f"{arm}_{denominator}") * weight),
        )

    def mean_difference(numerator: str, denominator: str, matched: bool) -> Column:
        return mean("treated", numerator, denominator, matched) - mean(
            "untreated", numerator, denominator, matched
        )

    def variance(arm: str) -> Column:
        rate = mean(arm, "events", "count", matched=True)
        count = col(f"{arm}_count")
        return (
            rate
            * (1 - rate)
            * try_divide(
                F.sum(count * weights[arm] ** 2), F.sum(count * weights[arm]) ** 2
            )
        )

    return strata.groupBy(*_STUDY_KEYS).agg(
        total(treated).alias("treated_count"),
        total(untreated).alias("untreated_count"),
        total(treated, is_matched).alias("matched_treated"),
        total(untreated, is_matched).alias("matched_untreated"),
        mean("treated", "events", "count", matched=True).alias("treated_rate"),
        mean("untreated", "events", "count", matched=True).alias("untreated_rate"),
        mean_difference("events", "count", matched=True).alias("risk_difference"),
        sqrt(F.abs(variance("treated") + variance("untreated"))).alias(
            "standard_error"
        ),
        mean_difference("events", "count", matched=False).alias("unmatched_difference"),
        mean_difference("years", "aged", matched=False).alias("age_gap_before"),
        mean_difference("years", "aged", matched=True).alias("age_gap_after"),
    )


def matched_treatment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patients on each condition's most common medication with matched untreated patients."""
    return compare_matched_outcomes(
        with_propensity(materialize(enrol_cases(read_sources(spark, data_dir))))
    )
