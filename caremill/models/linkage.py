"""Unsupervised probabilistic record linkage and master records for patients.

Record pairs are compared field by field with the Fellegi-Sunter model (1969). Match weights are
estimated from the data: u-probabilities (non-matches) from random pairs, and m-probabilities
(matches) by expectation maximisation. Likely matches and records that share a patient id are then
clustered into connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    isnotnull,
    lead,
    levenshtein,
    lit,
    lower,
    max_by,
    md5,
    nullif,
    pmod,
    struct,
    to_json,
    trim,
    upper,
    when,
    xxhash64,
)

from caremill.analytics.identity import document_number
from caremill.functions.names import patient_key
from caremill.models.learning import log_odds_to_probability
from caremill.operators.frames import union_by_name
from caremill.operators.graph import connected_components, build_star_edges
from caremill.operators.joins import lookup_join, skew_join
from caremill.operators.similarity import MAX_EDITS, find_similar_pairs
from caremill.plans.standardize import standardize_registrations
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import read_tables
from caremill.storage import materialize

NAME_FIELDS = ("first_name", "last_name")
DOCUMENT_FIELDS = ("social_security_number", "passport_number", "drivers_name_plate")
COMPARISON_FIELDS = (*NAME_FIELDS, "birth_date", "sex", "address", *DOCUMENT_FIELDS)
MASTER_FIELDS = (*COMPARISON_FIELDS, "zip_code", "marital_status", "death_date")
# Two records form a candidate pair if they agree on every field of any blocking key.
BLOCKING_KEYS = (
    (*NAME_FIELDS, "birth_date"),
    (*NAME_FIELDS, "address"),
    ("birth_date", "address"),
    *[
        (document, *others)
        for document in DOCUMENT_FIELDS
        for others in ((), ("birth_date",), NAME_FIELDS)
    ],
)
# Maximum block size for exhaustive pairwise comparison.
MAX_BLOCK_SIZE = 32

# Comparison levels for a single field. NEAR applies only to names.
DIFFERENT, NEAR, EQUAL, UNKNOWN = range(4)
_INITIAL_M_PROBABILITIES = (0.1, 0.1, 0.8)
_EM_STEPS = 200

PatternCounts = Mapping[tuple[int, ...], int]


class MatchModel(NamedTuple):
    """Model of match log-odds: a prior plus a weight for each field and comparison level."""

    prior: float
    weights: list[list[float]]

    def log_odds(self, pattern: Column) -> Column:
        """Return the match log-odds for an array of per-field comparison levels."""
        return sum(
            (
                lit(field_weights)[pattern[i]]
                for i, field_weights in enumerate(self.weights)
            ),
            lit(self.prior),
        )


def get_distinct_records(
    patients: DataFrame, patient_gender: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each distinct registration version with a ``record_id`` and a ``last_seen`` timestamp."""
    sex = upper("gender")
    sex_lookup = patient_gender.groupBy(patient_key("id")).agg(
        when(F.min(sex) == F.max(sex), F.min(sex)).alias("sex")
    )
    versions = lookup_join(
        standardize_registrations(union_by_name([patients, updates])),
        sex_lookup,
        ["patient_id"],
    )
    record_columns = ["patient_id", *MASTER_FIELDS]
    return (
        versions.withColumns(
            {name: nullif(trim(name), lit("")) for name in MASTER_FIELDS}
        )
        .withColumns({name: document_number(name) for name in DOCUMENT_FIELDS})
        .groupBy(*record_columns)
        .agg(F.max("extracted_at").alias("last_seen"))
        .withColumn("record_id", md5(to_json(struct(*record_columns))))
    )


def generate_candidate_pairs(
    records: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Generate candidate record id pairs ``a`` < ``b``. Blocking keeps their count linear, not quadratic.

    Records that are identical on all comparison fields are paired with the lowest id, which then
    represents them in blocking. Misspelt names are found by an exact similarity search among records
    with the same birth date, and those records are also added to the blocks of the other spelling.
    """
    normalized = records.select(
        "record_id", array(*map(lower, COMPARISON_FIELDS)).alias("fields")
    )
    exact_pairs = build_star_edges(
        normalized.withColumn("content", md5(to_json("fields"))),
        "record_id",
        ["content"],
    )
    deduplicated = materialize(
        normalized.groupBy("fields").agg(F.min("record_id").alias("record_id"))
    )
    members = deduplicated.withColumn(
        "shared", explode(lit([_fields_to_bitmask(key) for key in BLOCKING_KEYS]))
    )
    name_variants = _expand_similar_names(deduplicated).withColumn(
        "shared", lit(_fields_to_bitmask(BLOCKING_KEYS[0]))
    )
    return union_by_name(
        [
            exact_pairs,
            *_generate_block_pairs(
                union_by_name([members, name_variants]), max_block_size
            ),
        ]
    ).distinct()


def _fields_to_bitmask(names: Iterable[str]) -> int:
    return sum(1 << COMPARISON_FIELDS.index(name) for name in names)


def _expand_similar_names(records: DataFrame) -> DataFrame:
    """Emit a copy of each record under every similar, alphabetically earlier name with the same birth date."""
    fields = col("fields")
    names = F.slice("fields", 1, len(NAME_FIELDS))
    keyed = records.withColumns(
        {
            "birth_date": fields[len(NAME_FIELDS)],
            "name": concat(fields[0], lit(" "), fields[1]),
        }
    )
    similar_pairs = materialize(find_similar_pairs(keyed, ["birth_date"], "name"))
    spellings = keyed.select(
        "birth_date", col("name").alias("text_a"), names.alias("names")
    ).distinct()
    variants = lookup_join(
        similar_pairs, spellings, ["birth_date", "text_a"], "inner"
    ).withColumnRenamed("text_b", "name")
    other_fields = F.slice("fields", len(NAME_FIELDS) + 1, len(COMPARISON_FIELDS))
    joined = skew_join(keyed, materialize(variants), ["birth_date", "name"], "inner")
    return joined.select("record_id", concat("names", other_fields).alias("fields"))


def _generate_block_pairs(
    members: DataFrame, max_block_size: int
) -> Iterator[DataFrame]:
    """Yield all pairs within each small block of records that agree on the fields in the ``shared`` bitmask.

    Oversized blocks are split repeatedly on each additional field. Two records are therefore
    compared unless more than ``max_block_size`` records share all the values they agree on. Even
    then, each is compared with the block's lowest record id.
    """
    indices = range(len(COMPARISON_FIELDS))
    bitmask = col("shared")
    is_key_field = [bitmask.bitwiseAND(1 << i) > 0 for i in indices]
    key_values = [
        when(is_key_field[i], col("fields")[i]).otherwise("") for i in indices
    ]
    extended_bitmask = explode(
        array_remove(array(*[bitmask.bitwiseOR(1 << i) for i in indices]), bitmask)
    )
    while True:
        blocked = members.where(concat(*key_values).isNotNull()).withColumn(
            "block", xxhash64(bitmask, *key_values)
        )
        block_sizes = materialize(
            blocked.groupBy("block")
            .agg(F.count("*").alias("size"))
            .where(col("size") > 1)
        )
        with_sizes = materialize(lookup_join(blocked, block_sizes, ["block"], "inner"))
        is_small = col("size") <= max_block_size
        small_blocks = (
            with_sizes.where(is_small)
            .groupBy("block")
            .agg(collect_set("record_id").alias("ids"))
        )
        yield small_blocks.select(explode("ids").alias("a"), "ids").select(
            "a", explode("ids").alias("b")
        ).where("a < b")
        oversized = with_sizes.where(~is_small)
        if oversized.isEmpty():
            return
        yield build_star_edges(oversized, "record_id", ["block"])
        members = oversized.select(
            "record_id", "fields", extended_bitmask.alias("shared")
        ).distinct()


def generate_random_pairs(records: DataFrame) -> DataFrame:
    """Pair each record with the next id in its bucket. Ids are hashes, so pairs are random and buckets balanced."""
    num_buckets = max(records.count() // 10_000, 1)
    window = Window.partitionBy(pmod(xxhash64("record_id"), lit(num_buckets))).orderBy(
        "record_id"
    )
    return records.select(
        col("record_id").alias("a"), lead("record_id").over(window).alias("b")
    ).dropna()


def compare_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the comparison vector ``pattern``, excluding pairs that share a patient id."""
    values = struct(
        "patient_id", *[lower(name).alias(name) for name in COMPARISON_FIELDS]
    )
    joined = pairs
    for side in "ab":
        side_records = records.select(
            col("record_id").alias(side), values.alias(f"of_{side}")
        )
        joined = lookup_join(joined, side_records, [side], "inner")

    def compare_field(name: str) -> Column:
        left = col("of_a")[name]
        right = col("of_b")[name]
        level = when(left.isNull() | right.isNull(), UNKNOWN).when(left == right, EQUAL)
        if name in NAME_FIELDS:
            level = level.when(levenshtein(left, right, MAX_EDITS) > 0, NEAR)
        return level.otherwise(DIFFERENT)

    same_id = (col("of_a.patient_id") == col("of_b.patient_id")).eqNullSafe(True)
    return joined.where(~same_id).select(
        *pairs.columns, array(*map(compare_field, COMPARISON_FIELDS)).alias("pattern")
    )


def fit_match_model(
    candidate_counts: PatternCounts, random_counts: PatternCounts, record_count: int
) -> MatchModel:
    """Estimate match weights from pattern counts by EM. Non-candidate pairs are treated as non-matches."""

    def encode_patterns(counts: PatternCounts) -> tuple[np.ndarray, np.ndarray]:
        patterns = np.array(list(counts), dtype=int).reshape(-1, len(COMPARISON_FIELDS))
        return patterns[:, :, None] == np.arange(UNKNOWN), np.array(
            list(counts.values()), dtype=float
        )

    def estimate_probabilities(
        one_hot: np.ndarray, pair_counts: np.ndarray, smoothing: np.ndarray
    ) -> np.ndarray:
        level_counts = np.tensordot(pair_counts, one_hot, axes=1) + smoothing
        return level_counts / level_counts.sum(axis=1, keepdims=True)

    initial_m = np.array(_INITIAL_M_PROBABILITIES)
    u_probabilities = estimate_probabilities(
        *encode_patterns(random_counts), smoothing=initial_m[::-1]
    )
    one_hot, pair_counts = encode_patterns(candidate_counts)
    total_pairs = record_count * (record_count - 1) / 2
    expected_matches = np.zeros_like(pair_counts)
    for _ in range(_EM_STEPS):
        weights = np.log(
            estimate_probabilities(one_hot, expected_matches, initial_m)
            / u_probabilities
        )
        prior = np.log(
            (expected_matches.sum() + 1) / (total_pairs - expected_matches.sum() + 1)
        )
        expected_matches = pair_counts / (
            1 + np.exp(-prior - (one_hot * weights).sum(axis=(1, 2)))
        )
    return MatchModel(
        float(prior), [[*field_weights, 0.0] for field_weights in weights.tolist()]
    )


def score_candidates(records: DataFrame) -> DataFrame:
    """Compute ``match_probability`` for candidate pairs that do not share a patient id."""
    candidates = generate_candidate_pairs(records).withColumn("candidate", lit(True))
    random_pairs = generate_random_pairs(records).withColumn("candidate", lit(False))
    compared = materialize(
        compare_pairs(materialize(union_by_name([candidates, random_pairs])), records)
    )
    # Safe to collect: eight fields with four levels each bound the pattern count, regardless of the number of pairs.
    counts: dict[bool, dict[tuple[int, ...], int]] = {True: {}, False: {}}
    for is_candidate, pattern, count in sorted(
        compared.groupBy("candidate", "pattern").count().collect()
    ):
        counts[is_candidate][tuple(pattern)] = count
    model = fit_match_model(counts[True], counts[False], records.count())
    match_probability = log_odds_to_probability(model.log_odds(col("pattern")))
    return compared.where("candidate").select(
        "a", "b", match_probability.alias("match_probability")
    )


def assign_persons(
    records: DataFrame, scored_pairs: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Add ``person``, a cluster id for records linked transitively by shared patient ids or likely matches."""
    matches = scored_pairs.where(col("match_probability") >= threshold).select("a", "b")
    components = connected_components(
        union_by_name([matches, build_star_edges(records, "record_id", ["patient_id"])])
    )
    persons = components.select(
        col("node").alias("record_id"), col("component").alias("person")
    )
    return records.join(persons, "record_id", "left").withColumn(
        "person", coalesce("person", "record_id")
    )


def build_master_records(linked: DataFrame) -> DataFrame:
    """Build one master record per ``person`` from the lowest patient id and each field's latest non-null value."""
    recency = struct("last_seen", "record_id")
    latest_values = [
        max_by(name, when(isnotnull(name), recency)).alias(name)
        for name in MASTER_FIELDS
    ]
    id_counts = linked.groupBy("person").agg(
        count_distinct("patient_id").alias("id_count")
    )
    masters = linked.groupBy("person").agg(
        coalesce(F.min("patient_id"), col("person")).alias("master_id"),
        F.count("*").alias("record_count"),
        *latest_values,
    )
    return masters.join(id_counts, "person").select(
        "person", "master_id", "id_count", "record_count", *MASTER_FIELDS
    )


def probabilistic_patient_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scored pairs, linked records and master records; return each patient id with its master record."""
    warehouse = Warehouse(spark, output_dir)
    tables = read_tables(
        spark, data_dir, "patients", "patient_gender", "patient_updates"
    )
    records = materialize(get_distinct_records(*tables))
    scored_pairs = warehouse.overwrite(
        "patient_match_scores", score_candidates(records)
    )
    linked = warehouse.overwrite(
        "linked_patient_records", assign_persons(records, scored_pairs)
    )
    masters = warehouse.overwrite("master_patients", build_master_records(linked))
    return lookup_join(
        linked.select("patient_id", "person").distinct(), masters, ["person"], "inner"
    ).drop("person")
