"""Entity resolution: find records with different ids that may belong to the same patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    when,
)

from caremill.functions.names import patient_key, strip_digits
from caremill.operators.frames import union_by_name
from caremill.operators.graph import connected_components, build_star_edges
from caremill.operators.joins import skew_join
from caremill.operators.similarity import find_similar_pairs
from caremill.plans.summaries import get_registered_patient_ids
from caremill.sources.tables import read_table
from caremill.storage import materialize

DOCUMENTS = ("ssn", "passport", "drivers")
# Placeholder values that the registry uses for a missing identity document.
PLACEHOLDERS = ("", "000-00-0000")


def document_number(column: str) -> Column:
    """Return the document number, or null if it is a placeholder."""
    return when(~col(column).isin(*PLACEHOLDERS), col(column))


def normalize_full_name() -> Column:
    """Concatenate the raw first and last name, strip digits and lowercase; return null if either is null."""
    return lower(strip_digits(concat("first", lit(" "), "last")))


def find_similar_patients(patients: DataFrame) -> DataFrame:
    """Find all pairs of patient ids with the same birth date and names within an edit distance of 2.

    Distinct names are matched first and then joined back to their ids, so duplicate names are compared only once.
    """
    patient_names = materialize(
        patients.select(
            patient_key("patient_id"), "birthdate", normalize_full_name().alias("name")
        )
        .dropna()
        .distinct()
    )
    exact_matches = (
        patient_names.groupBy("birthdate", "name")
        .count()
        .where(col("count") > 1)
        .select(
            "birthdate",
            col("name").alias("text_a"),
            col("name").alias("text_b"),
            lit(0).alias("distance"),
        )
    )
    matches = materialize(
        union_by_name(
            [find_similar_pairs(patient_names, ["birthdate"], "name"), exact_matches]
        )
    )
    for side in "ab":
        ids = patient_names.toDF(f"id_{side}", "birthdate", f"text_{side}")
        matches = skew_join(matches, ids, ["birthdate", f"text_{side}"], "inner")
    return (
        matches.where(col("id_a") != col("id_b"))
        .groupBy(
            least("id_a", "id_b").alias("patient_id_a"),
            greatest("id_a", "id_b").alias("patient_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """Assign each patient to a cluster: the connected component of ids linked by shared document numbers."""
    document_numbers = posexplode(array(*map(document_number, DOCUMENTS))).alias(
        "document", "number"
    )
    patient_documents = patients.select(patient_key("patient_id"), document_numbers)
    components = connected_components(
        build_star_edges(patient_documents, "patient_id", ["document", "number"])
    )
    return (
        get_registered_patient_ids(patients)
        .join(components.withColumnRenamed("node", "patient_id"), "patient_id", "left")
        .select(
            "patient_id",
            coalesce("component", "patient_id").alias("cluster_id"),
            coalesce("component_size", lit(1)).alias("cluster_size"),
        )
    )


def similar_patient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate patients that exact matching misses."""
    return find_similar_patients(read_table(spark, data_dir, "patients"))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient ids that share identity documents, directly or transitively."""
    return build_identity_clusters(read_table(spark, data_dir, "patients"))
