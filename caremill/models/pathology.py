"""Pathology classification and patient clustering based on symptom scores."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    flatten,
    floor,
    get,
    isnull,
    lit,
    substring,
    transform,
    when,
)

from caremill.functions.names import patient_key
from caremill.functions.packed import pairs
from caremill.models.learning import TEST, TRAIN, UNLABELLED
from caremill.operators.duplicates import count_rows_by_key
from caremill.operators.frames import vocabulary
from caremill.plans.symptoms import SCORE_COLUMNS, compute_patient_peak_scores
from caremill.sources.tables import read_table
from caremill.storage import materialize

# Patients whose id begins with one of these are held out, with all their reports.
HOLDOUT_ID_PREFIXES = ("1", "2", "3")
_BIN_WIDTH = 16
_NUM_HASH_FEATURES = 2048


def split_reports(symptoms: DataFrame) -> DataFrame:
    """Deduplicate reports and assign a ``split``, dropping those with a null patient id or symptom string."""
    reports = symptoms.select(patient_key(), "symptoms", "pathology").dropna(
        subset=["patient_id", "symptoms"]
    )
    is_holdout = substring("patient_id", 1, 1).isin(*HOLDOUT_ID_PREFIXES)
    split = (
        when(isnull("pathology"), UNLABELLED).when(is_holdout, TEST).otherwise(TRAIN)
    )
    return reports.distinct().withColumn("split", split)


def predict_pathologies(reports: DataFrame) -> DataFrame:
    """Add ``predicted_pathology`` using a naive Bayes model fitted only on the training split's symptoms."""
    is_train = col("split") == TRAIN
    classes = vocabulary(reports.where(is_train), col("pathology"))
    if not classes:
        return reports.withColumn("predicted_pathology", lit(None).cast("string"))
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    encoded = hashing_tf.transform(
        reports.withColumn("tokens", _score_band_tokens("symptoms"))
    )
    labelled = encoded.where(is_train).withColumn(
        "label", array_position(lit(classes), col("pathology")) - 1
    )
    model = NaiveBayes(smoothing=0.05, rawPredictionCol="", probabilityCol="").fit(
        labelled
    )
    predicted = get(lit(classes), col("prediction").cast("int"))
    return model.transform(encoded).select(
        *reports.columns, predicted.alias("predicted_pathology")
    )


def _score_band_tokens(packed_column: str) -> Column:
    """Encode each symptom score as tokens for two overlapping bins, so that similar scores share a feature."""

    def build_bin_tokens(pair: Column) -> Column:
        half_bin_index = floor(pair["value"] / (_BIN_WIDTH // 2))
        return array(
            *[
                concat_ws(":", pair["name"], half_bin_index + offset)
                for offset in (0, 1)
            ]
        )

    return flatten(transform(pairs(packed_column), build_bin_tokens))


def cluster_patients(
    symptoms: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return patients that have all four peak scores, each with a zero-based k-means ``cluster``.

    The model is fitted on distinct score combinations weighted by patient count, because the
    number of combinations plateaus as the number of patients grows.
    """
    patients = materialize(compute_patient_peak_scores(symptoms).dropna())
    if patients.isEmpty():
        return patients.withColumn("cluster", lit(0))
    features = array_to_vector(array(*SCORE_COLUMNS).cast("array<double>"))
    weighted_points = count_rows_by_key(patients, SCORE_COLUMNS).withColumn(
        "features", features
    )
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="copies",
        predictionCol="cluster",
        maxIter=100,
        tol=0.25,
    )
    return (
        kmeans.fit(weighted_points)
        .transform(patients.withColumn("features", features))
        .drop("features")
    )


def pathology_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a pathology for every report, including unlabelled ones."""
    return predict_pathologies(split_reports(read_table(spark, data_dir, "symptoms")))


def symptom_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into six clusters by their four symptom scores."""
    return cluster_patients(read_table(spark, data_dir, "symptoms"))
