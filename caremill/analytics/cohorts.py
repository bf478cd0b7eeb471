"""Cohort analytics: incidence, attrition, time to treatment and survival.

A case is a distinct (patient, condition code) pair. Its onset is the date of the earliest diagnosis.
Even a shared account has at most one case per code, so joining cases on patient needs no skew handling.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    make_date,
    product,
    regexp_replace,
    when,
)

from caremill.functions.aggregates import nulls_last
from caremill.functions.names import patient_key
from caremill.functions.times import epoch_day, parse_date, parse_time
from caremill.operators.intervals import flag_event_within
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import Sources, read_sources, read_tables
from caremill.storage import materialize

ADULT_AGE = 18
DAYS_PER_YEAR = 365.25
TREATMENT_WINDOW_DAYS = 30
FOLLOW_UP_WINDOW_DAYS = 90
STUDY_START = date(2020, 1, 1)
STUDY_END = date(2024, 12, 31)
# Cohort inclusion criteria. They are cumulative: each also requires all preceding criteria.
CRITERIA = ("diagnosed", "registered", "adult", "treated", "followed_up")


def get_cases(conditions: DataFrame) -> DataFrame:
    """Return ``patient_id``, ``code`` and ``onset`` per case, plus the code as the string join key ``reason``."""
    return (
        conditions.dropna(subset=["patient", "code", "start"])
        .groupBy(patient_key(), "code")
        .agg(F.min("start").cast("date").alias("onset"))
        .withColumn("reason", col("code").cast("string"))
    )


def get_treatments(medications: DataFrame) -> DataFrame:
    """Return the medication records that have a patient, a valid ``treatment_start`` and a ``reason`` code.

    The reason stays a string because some condition codes overflow the standardized table's integer type.
    """
    treatments = medications.select(
        patient_key(),
        regexp_replace("reasoncode", r"\.0\z", "").alias("reason"),
        parse_time("start").alias("treatment_start"),
        col("code").alias("medication_code"),
    )
    return treatments.dropna(subset=["patient_id", "reason", "treatment_start"])


def get_patient_lifespans(patients: DataFrame) -> DataFrame:
    """Return the earliest valid ``birth``, its year and the latest valid ``death`` for each registered patient."""
    return (
        patients.dropna(subset="patient_id")
        .groupBy(patient_key("patient_id"))
        .agg(
            F.min(parse_time("birthdate")).cast("date").alias("birth"),
            F.max(parse_date("deathdate")).alias("death"),
        )
        .withColumn("birth_year", F.year("birth"))
    )


def screen_cases(sources: Sources) -> DataFrame:
    """Return every case with ``criteria_met``, the number of ``CRITERIA`` it passes before the first failure."""
    registry = get_patient_lifespans(sources.patients).withColumn(
        "registered", lit(True)
    )
    treatments = get_treatments(sources.medications).withColumn(
        "at", epoch_day("treatment_start")
    )
    visits = sources.encounters.select(patient_key(), epoch_day("start").alias("at"))
    onset = epoch_day("onset")

    cases = materialize(get_cases(sources.conditions)).join(
        registry, "patient_id", "left"
    )
    cases = cases.withColumn("adult", F.year("onset") - col("birth_year") >= ADULT_AGE)
    cases = flag_event_within(
        cases,
        treatments,
        ["patient_id", "reason"],
        onset,
        TREATMENT_WINDOW_DAYS,
        "treated",
    )
    cases = flag_event_within(
        cases,
        visits,
        ["patient_id"],
        onset + 1,
        FOLLOW_UP_WINDOW_DAYS - 1,
        "followed_up",
    )
    failed_indexes = [
        when(~col(name).eqNullSafe(True), index)
        for index, name in enumerate(CRITERIA)
        if index
    ]
    criteria_met = coalesce(*failed_indexes, lit(len(CRITERIA)))
    return cases.select(
        "patient_id", "code", "onset", criteria_met.alias("criteria_met")
    )


def compute_attrition(screened_cases: DataFrame) -> DataFrame:
    """Count the cases remaining after each inclusion criterion, per condition code."""
    counts = [
        count_if(col("criteria_met") > index).alias(name)
        for index, name in enumerate(CRITERIA)
    ]
    return screened_cases.groupBy("code").agg(*counts)


def get_first_treatments(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Return each case with the first medication dispensed for it on or after the onset date, if any."""
    # Pre-aggregate to one candidate per day, so the number of calendar days bounds each case's join fan-out.
    daily_first_treatments = (
        get_treatments(medications)
        .groupBy(
            "patient_id", "reason", col("treatment_start").cast("date").alias("day")
        )
        .agg(F.min(nulls_last("treatment_start", "medication_code")).alias("first"))
    )
    return (
        get_cases(conditions)
        .join(daily_first_treatments, ["patient_id", "reason"], "left")
        .groupBy("patient_id", "reason", "code", "onset")
        .agg(F.min(when(col("day") >= col("onset"), col("first"))).alias("first"))
        .select(
            "patient_id",
            "code",
            "onset",
            "first.treatment_start",
            "first.medication_code",
        )
        .withColumn(
            "days_waited", datediff(col("treatment_start").cast("date"), "onset")
        )
    )


def compute_survival_curves(
    conditions: DataFrame, patients: DataFrame, study_end: date = STUDY_END
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per condition code, for each day since onset with at least one death.

    Cases with an unregistered patient, an onset after ``study_end`` or a death before onset are excluded.
    The rest are followed until death or censored at ``study_end``.
    """
    onset = col("onset")
    death = col("death")
    end = lit(study_end)
    registered_cases = get_cases(conditions).join(
        get_patient_lifespans(patients), "patient_id"
    )
    eligible_cases = registered_cases.where(
        (onset <= end) & (death.isNull() | (death >= onset))
    )
    exit_counts = eligible_cases.groupBy(
        "code", datediff(least(death, end), onset).alias("day_no")
    ).agg(count("*").alias("leaving"), count_if(death <= end).alias("deaths"))
    code_window = Window.partitionBy("code")
    conditional_survival = 1 - col("deaths") / col("at_risk")
    return (
        exit_counts.withColumn(
            "at_risk", F.sum("leaving").over(code_window.orderBy(desc("day_no")))
        )
        .where(col("deaths") > 0)
        .select("code", "day_no", "at_risk", "deaths")
        .withColumn(
            "survival",
            product(conditional_survival).over(code_window.orderBy("day_no")),
        )
    )


def compute_incidence(
    conditions: DataFrame,
    patients: DataFrame,
    study_start: date = STUDY_START,
    study_end: date = STUDY_END,
) -> DataFrame:
    """Compute incidence per 1,000 person-years at risk, for each condition code and year with new cases.

    A patient with a valid birth date is at risk on each day they are alive during the study, up to and
    including the onset date. Person-days are summed once for the whole population, and each code then
    subtracts the post-onset days of its own cases. This avoids a cross join of patients and codes.
    """
    year = col("year")
    start = col("first_day")
    end = col("last_day")
    onset = col("onset")
    years = explode(lit(list(range(study_start.year, study_end.year + 1))))
    observation_bounds = {
        "first_day": greatest(
            "birth", lit(study_start), make_date(year, lit(1), lit(1))
        ),
        "last_day": least("death", lit(study_end), make_date(year, lit(12), lit(31))),
    }

    def explode_by_year(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("year", years)
            .withColumns(observation_bounds)
            .where(start <= end)
        )

    lifespans = get_patient_lifespans(patients).dropna(subset="birth")
    person_days = (
        explode_by_year(lifespans)
        .groupBy("year")
        .agg(F.sum(datediff(end, start) + 1).alias("days_lived"))
    )
    days_after_onset = greatest(datediff(end, greatest(onset, start - 1)), lit(0))
    case_counts = (
        explode_by_year(get_cases(conditions).join(lifespans, "patient_id"))
        .groupBy("code", "year")
        .agg(
            count_if(onset.between(start, end)).alias("new_cases"),
            F.sum(days_after_onset).alias("days_ill"),
        )
        .where(col("new_cases") > 0)
    )
    return (
        case_counts.join(person_days, "year")
        .select(
            "code",
            "year",
            "new_cases",
            (col("days_lived") - col("days_ill")).alias("days_at_risk"),
        )
        .withColumn(
            "cases_per_1000_years",
            1000 * DAYS_PER_YEAR * col("new_cases") / col("days_at_risk"),
        )
    )


def cohort_attrition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a study cohort for every condition, and count the cases remaining after each criterion."""
    screened_cases = materialize(screen_cases(read_sources(spark, data_dir)))
    members = screened_cases.where(col("criteria_met") == len(CRITERIA)).drop(
        "criteria_met"
    )
    Warehouse(spark, output_dir).overwrite("cohort_members", members)
    return compute_attrition(screened_cases)


def time_to_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days from onset to first medication for each case."""
    return get_first_treatments(
        *read_tables(spark, data_dir, "conditions", "medications")
    )


def survival_after_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survival curves from the onset of each condition."""
    return compute_survival_curves(
        *read_tables(spark, data_dir, "conditions", "patients")
    )


def condition_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the annual incidence rate of each condition from 2020 to 2024."""
    return compute_incidence(*read_tables(spark, data_dir, "conditions", "patients"))
