"""A star schema: encounter facts with dimensions for patients, facilities, providers and payers.

Surrogate keys are stable across loads, and key 0 is the unknown member. The patient dimension is
SCD Type 2, with one row per version, and each fact references the version valid at encounter start.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    shiftright,
    struct,
    when,
    xxhash64,
)

from caremill.functions.names import patient_key
from caremill.functions.times import epoch_day
from caremill.operators.frames import create_literal_df, union_by_name
from caremill.operators.joins import (
    join_on,
    lookup_join,
    lookup_join_many,
    selective_lookup_join,
)
from caremill.operators.ordered import BucketedWindow, apply_skew_aware_window
from caremill.plans.history import build_history
from caremill.plans.incremental import upsert_encounter_updates
from caremill.plans.standardize import standard_encounters
from caremill.session import run_concurrently
from caremill.sinks.table import Table
from caremill.sinks.warehouse import Warehouse
from caremill.sources.tables import read_tables
from caremill.storage import materialize

STAR_SCHEMA = "star"
UNKNOWN_KEY = 0
MEASURES = ("encounter_id", "encounter_start_date", "allowed_amount")
# Id-only dimension -> its source column in the standardized encounters table.
ID_COLUMNS = {
    "facility": "facility_id",
    "provider": "attending_provider_id",
    "payer": "attending_provider_name",
}
DIMENSIONS = ("patient", *ID_COLUMNS)

# New members are split into 4,096 hash buckets for surrogate key assignment.
_BUCKET_SHIFT = 52


class Dimension(NamedTuple):
    """A dimension ``table`` with surrogate key ``key`` and natural key columns ``identity``."""

    table: Table
    key: str
    identity: Sequence[str]

    def merge(self, members: DataFrame, label: str | None = None) -> None:
        """Upsert ``members`` on the first natural key column. Existing members keep their surrogate keys."""
        unknown_member = create_literal_df(
            members.sparkSession, [(UNKNOWN_KEY,)], f"{self.key} bigint"
        )
        is_initial_load = not self.table.exists()
        key = col(self.key)
        existing = (
            union_by_name([unknown_member, members.limit(0)])
            if is_initial_load
            else self.table.read()
        )
        existing_keys = existing.select(self.key, *self.identity)
        keyed = materialize(
            join_on(members, existing_keys, self.identity, "left", nulls_equal=True)
        )
        hash_window = BucketedWindow(
            [], ["draw", *self.identity], shiftright("draw", _BUCKET_SHIFT)
        )
        numbered = hash_window.with_places(
            keyed.where(key.isNull()).withColumn("draw", xxhash64(*self.identity))
        )
        new_members = numbered.withColumn(
            self.key, col("place") + existing.agg(F.max(key)).scalar()
        ).select(*keyed.columns)
        has_attributes = len(members.columns) > len(self.identity)
        changed = (
            union_by_name([keyed.where(key.isNotNull()), new_members])
            if has_attributes
            else new_members
        )
        self.table.upsert(
            union_by_name([existing, changed]) if is_initial_load else changed,
            self.identity[:1],
            label,
        )


class EncounterStar:
    """The encounter fact table and its dimensions, stored under ``star/`` in a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.facts = warehouse.table("encounter_facts", STAR_SCHEMA)
        natural_keys = {
            "patient": ["patient_id", "valid_from"],
            **{name: [f"{name}_id"] for name in ID_COLUMNS},
        }
        self.dimensions = {
            name: Dimension(
                warehouse.table(f"{name}_dimension", STAR_SCHEMA),
                f"{name}_key",
                natural_key,
            )
            for name, natural_key in natural_keys.items()
        }

    def load(
        self, history: DataFrame, encounters: DataFrame, label: str | None = None
    ) -> None:
        """Upsert dimensions and facts from standardized ``encounters`` and the given patients' full ``history``.

        Facts are replaced by encounter id, so pass either all encounters with a null id or none of them.
        """
        id_columns = [
            col(column).alias(f"{name}_id") for name, column in ID_COLUMNS.items()
        ]
        facts = encounters.select(*MEASURES, "patient_id", *id_columns)
        members = {
            "patient": history,
            **{
                name: facts.select(f"{name}_id").dropna().distinct()
                for name in ID_COLUMNS
            },
        }
        run_concurrently(
            self.facts.spark,
            lambda name: self.dimensions[name].merge(members[name], label),
            DIMENSIONS,
        )

        facts = self._with_keys(facts)
        foreign_keys = [
            coalesce(f"{name}_key", lit(UNKNOWN_KEY)).alias(f"{name}_key")
            for name in DIMENSIONS
        ]
        # Wrap the id in a struct to make the upsert key null-safe.
        self.facts.upsert(
            facts.select(
                struct("encounter_id").alias("fact"), *MEASURES, *foreign_keys
            ),
            ["fact"],
            label,
        )

    def load_changes(
        self,
        history: DataFrame,
        encounters: DataFrame,
        changed_ids: DataFrame,
        label: str | None = None,
    ) -> None:
        """Merge the ``history`` of changed patients, and rewrite only the facts that may have changed.

        ``encounters`` is the full standardized table. An encounter is reloaded if it is in ``changed_ids``
        or starts on or after a non-null ``valid_from`` in its changed patient's old or new history.
        """
        history = materialize(history)
        existing_versions = self.dimensions["patient"].table.read_keys(
            history.select("patient_id").distinct()
        )
        dated_versions = union_by_name([history, existing_versions]).dropna(
            subset="valid_from"
        )
        cutoffs = materialize(
            dated_versions.groupBy("patient_id").agg(F.min("valid_from").alias("since"))
        )
        encounters = encounters.select(*MEASURES, "patient_id", *ID_COLUMNS.values())
        start = col("encounter_start_date")
        candidates = encounters.where(start >= cutoffs.agg(F.min("since")).scalar())
        to_rekey = selective_lookup_join(
            candidates, cutoffs, ["patient_id"], "inner"
        ).where(start >= col("since"))
        affected_ids = materialize(
            union_by_name([changed_ids, to_rekey.select("encounter_id")]).distinct()
        )
        affected_encounters = selective_lookup_join(
            encounters, affected_ids, ["encounter_id"], nulls_equal=True
        )
        self.load(history, materialize(affected_encounters), label)

    def read(self) -> DataFrame:
        """Return the fact table joined to its four dimensions."""
        lookups = {
            dimension.key: materialize(dimension.table.read())
            for dimension in self.dimensions.values()
        }
        return lookup_join_many(self.facts.read().drop("fact"), lookups, "inner")

    def _with_keys(self, facts: DataFrame) -> DataFrame:
        """Resolve ids to surrogate keys. Id-only dimensions are joined first so rows are narrower in the patient shuffle."""
        lookups = {
            f"{name}_id": materialize(self.dimensions[name].table.read())
            for name in ID_COLUMNS
        }
        join_keys = ["patient_id", "time"]
        key_delta = col("step")

        def resolve_keys(df: DataFrame, time_window: BucketedWindow) -> DataFrame:
            if time_window.bucket is None:
                running_totals = time_window.with_places(
                    lookup_join_many(df, lookups, keep=False), key_delta
                )
                return running_totals.where("is_fact").drop("group_size")
            # A skewed patient may have any number of facts per timestamp, so sort only the distinct timestamps.
            running_totals = time_window.with_places(
                df.select(*join_keys, "is_fact", key_delta).distinct(), key_delta
            )
            patient_keys = materialize(
                running_totals.where("is_fact").select(*join_keys, "place")
            )
            return lookup_join(
                lookup_join_many(df.where("is_fact"), lookups, keep=False),
                patient_keys,
                join_keys,
            )

        time_window = BucketedWindow(
            ["patient_id"], ["time", "is_fact"], epoch_day("time")
        )
        resolved = apply_skew_aware_window(
            self._timeline(facts), time_window, resolve_keys
        )
        return resolved.withColumn("patient_key", when(isnotnull("time"), col("place")))

    def _timeline(self, facts: DataFrame) -> DataFrame:
        """Union facts with patient version boundaries, so the running sum of ``step`` is the key valid at each ``time``.

        Each version adds its surrogate key at ``valid_from`` and subtracts it at ``valid_to``.
        """
        members = self.dimensions["patient"].table.read()
        key = col("patient_key")
        versions = materialize(
            members.select("patient_id", key, "valid_from", "valid_to").dropna(
                subset="patient_id"
            )
        )
        start_events = versions.select(
            "patient_id", col("valid_from").alias("time"), key.alias("step")
        )
        end_events = versions.select(
            "patient_id", col("valid_to").alias("time"), (-key).alias("step")
        ).dropna()
        fact_events = facts.withColumns(
            {"time": col("encounter_start_date"), "step": lit(0), "is_fact": lit(True)}
        )
        return union_by_name(
            [
                union_by_name([start_events, end_events]).withColumn(
                    "is_fact", lit(False)
                ),
                fact_events,
            ]
        )


def encounter_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Load the star from the first extract, merge the later updates in, and list the facts with their members."""
    warehouse = Warehouse(spark, output_dir)
    star = EncounterStar(warehouse)
    table_names = "patients", "patient_updates", "encounters", "encounter_updates"
    patients, patient_updates, encounters, encounter_updates = read_tables(
        spark, data_dir, *table_names
    )

    initial_encounters = warehouse.append(
        "encounters", standard_encounters(encounters), "first extract"
    )
    star.load(
        build_history(patients, patient_updates.limit(0)),
        initial_encounters,
        "first extract",
    )

    upsert_encounter_updates(encounter_updates, warehouse, label)
    changed_patient_ids = patient_updates.select(patient_key("patient_id")).distinct()
    registrations = patients.withColumn("patient_id", lower("patient_id"))
    initial_patients = selective_lookup_join(
        registrations, changed_patient_ids, ["patient_id"]
    )
    changed_encounter_ids = encounter_updates.select(
        lower("id").alias("encounter_id")
    ).dropna()
    star.load_changes(
        build_history(initial_patients, patient_updates),
        warehouse.read("encounters"),
        changed_encounter_ids,
        label,
    )

    key_columns = [f"{name}_key" for name in DIMENSIONS]
    id_columns = [f"{name}_id" for name in ID_COLUMNS]
    return star.read().select(
        *MEASURES, *key_columns, "patient_id", "version_no", "zip_code", *id_columns
    )
