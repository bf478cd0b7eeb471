"""Build joinable tables for external analysts: pseudonymize ids, generalize dates to years, suppress rare demographics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lower, sha2, when, year

from caremill.functions.names import patient_key
from caremill.functions.times import parse_time
from caremill.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_source,
)
from caremill.operators.joins import lookup_join
from caremill.session import run_concurrently
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import Sources, read_sources
from caremill.storage import materialized

RELEASE_SCHEMA = "release"
DEMOGRAPHIC_COLUMNS = ("birth_year", "state", "sex")
# Demographics are suppressed for groups with fewer patients than this.
MIN_GROUP_SIZE = 5
# This secret is public, so it is only used for demo runs whose output is discarded.
DEMO_SECRET = "release-1"


def build_demographics(patients: DataFrame, patient_gender: DataFrame) -> DataFrame:
    """Return the earliest valid birth year and the minimum state and sex for each patient id."""
    sex_by_patient = patient_gender.groupBy(patient_key("id")).agg(
        F.min("gender").alias("sex")
    )
    return (
        patients.dropna(subset="patient_id")
        .groupBy(patient_key("patient_id"))
        .agg(
            year(F.min(parse_time("birthdate"))).alias("birth_year"),
            F.min("state").alias("state"),
        )
        .join(sex_by_patient, "patient_id", "left")
    )


def write_release(
    sources: Sources,
    warehouse: Warehouse,
    secret: str,
    min_group_size: int = MIN_GROUP_SIZE,
) -> dict[str, DataFrame]:
    """Write patients, conditions, medications and encounters under ``release/``, and return the written tables.

    A pseudonym is the SHA-256 of ``<secret>:<lowercased id>``, so it is consistent across tables.
    Demographics are suppressed when fewer than ``min_group_size`` patients share the same birth
    year, state and sex. Event tables contain only pseudonyms, the start year and the code.
    """
    # Pass the secret as a scalar subquery rather than a literal to keep it out of query plans and logs.
    secret_prefix = create_literal_df(
        warehouse.spark, [(f"{secret}:",)], "prefix string"
    ).scalar()

    def pseudonymize(column: str, entity: str) -> Column:
        return sha2(concat(secret_prefix, lower(column)), 256).alias(
            f"{entity}_pseudonym"
        )

    def pseudonymize_events(
        df: DataFrame, encounter_column: str, start_column: Column | str
    ) -> DataFrame:
        pseudonyms = pseudonymize("patient", "patient"), pseudonymize(
            encounter_column, "encounter"
        )
        return df.select(
            *pseudonyms,
            year(start_column).alias("start_year"),
            col("code").cast("string"),
        )

    def write_table(name: str) -> DataFrame:
        return warehouse.table(name, RELEASE_SCHEMA).overwrite(tables[name])

    with materialized(
        warehouse.spark, build_demographics(sources.patients, sources.patient_gender)
    ) as demographics:
        with_group_size = lookup_join(
            demographics,
            demographics.groupBy(*DEMOGRAPHIC_COLUMNS).count(),
            DEMOGRAPHIC_COLUMNS,
            "inner",
            nulls_equal=True,
        )
        masked_columns = [
            when(col("count") >= min_group_size, col(name)).alias(name)
            for name in DEMOGRAPHIC_COLUMNS
        ]
        tables = {
            "patients": with_group_size.select(
                pseudonymize("patient_id", "patient"), *masked_columns
            ),
            "conditions": pseudonymize_events(sources.conditions, "encounter", "start"),
            "medications": pseudonymize_events(
                sources.medications, "encounter", parse_time("start")
            ),
            "encounters": pseudonymize_events(sources.encounters, "id", "start"),
        }
        return dict(zip(tables, run_concurrently(warehouse.spark, write_table, tables)))


def pseudonymized_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write the four release tables, and return their union with each patient's demographics."""
    if output_dir and not secret:
        raise ValueError("A release that is kept needs a secret of your own.")
    release_tables = write_release(
        read_sources(spark, data_dir),
        Warehouse(spark, output_dir),
        secret or DEMO_SECRET,
    )
    patients = release_tables.pop("patients")
    events = lookup_join(
        union_with_source(release_tables, "source"), patients, ["patient_pseudonym"]
    )
    return union_by_name([union_with_source({"patients": patients}, "source"), events])
