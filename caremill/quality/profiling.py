"""Data profiling for the raw sources: column statistics, referential integrity and lossy casts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    when,
)

from caremill.functions.aggregates import most_frequent, total
from caremill.functions.names import named
from caremill.functions.numbers import (
    DECIMAL_PATTERN,
    double_to_int,
    finite_or_null,
    text_to_int,
)
from caremill.operators.duplicates import count_rows_by_key
from caremill.operators.frames import inline_records, create_literal_df, union_by_name
from caremill.quality.checks import to_comparable_string
from caremill.sources.tables import Sources, read_sources

ID_COLUMNS = ("patient_id", "id", "patient", "encounter")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact column statistics: null and distinct counts, most frequent value and maximum string length."""
    columns, unpivoted_dfs = [], []
    for source, df in tables.items():
        values = array(*[to_comparable_string(df, name) for name in df.columns])
        unpivoted_df = df.select(posexplode(values).alias("column_no", "value"))
        unpivoted_dfs.append(
            unpivoted_df.withColumn("column_no", col("column_no") + len(columns))
        )
        columns += [(source, name, dtype == "string") for name, dtype in df.dtypes]
    value = col("value")
    count_aggs = {
        "row_count": total("copies"),
        "null_count": total("copies", value.isNull()),
        "distinct_count": count(value),
        "top_count": F.max(when(value.isNotNull(), col("copies"))),
    }
    string_aggs = {
        "empty_count": total("copies", value == ""),
        "max_length": F.max(length(value)),
        "top_value": most_frequent("value", "copies"),
    }
    stats_df = (
        count_rows_by_key(union_by_name(unpivoted_dfs))
        .groupBy("column_no")
        .agg(
            *[expr.alias(name) for name, expr in {**count_aggs, **string_aggs}.items()]
        )
    )
    columns_df = create_literal_df(
        stats_df.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no int, source string, column_name string, is_text boolean",
    )
    string_only_stats = [
        when(col("is_text"), col(name)).alias(name) for name in string_aggs
    ]
    return (
        columns_df.join(stats_df, "column_no", "left")
        .fillna(0, [*count_aggs, "empty_count"])
        .select("source", "column_name", *count_aggs, *string_only_stats)
    )


def count_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows per table, before and after lowercasing IDs. First occurrences are not counted.

    Only rows with uppercase characters in an ID need a case-sensitive pre-aggregation. All others
    are shuffled once for both counts.
    """

    def summarize_duplicates(source: str, df: DataFrame) -> DataFrame:
        lowercase_ids = {name: lower(name) for name in df.columns if name in ID_COLUMNS}
        has_lowercase_ids = array(*lowercase_ids).eqNullSafe(
            array(*lowercase_ids.values())
        )
        case_variant_counts = count_rows_by_key(
            df.where(~has_lowercase_ids)
        ).withColumns(lowercase_ids)
        lowercase_row_count = count_if(isnull("copies"))
        grouped_df = (
            union_by_name([df.where(has_lowercase_ids), case_variant_counts])
            .groupBy(*map(named, df.columns))
            .agg(
                (lowercase_row_count + total("copies")).alias("rows"),
                (least(lowercase_row_count, lit(1)) + count("copies")).alias(
                    "spellings"
                ),
            )
        )
        return grouped_df.select(
            lit(source).alias("source"),
            total("rows").alias("row_count"),
            (total("rows") - total("spellings")).alias("duplicate_rows"),
            (total("rows") - count("*")).alias("duplicate_rows_lower_ids"),
        )

    return union_by_name(
        summarize_duplicates(source, df) for source, df in tables.items()
    )


def check_referential_integrity(
    parent_ids: DataFrame, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null, matched and orphaned rows per foreign key. Each input DataFrame must have one column.

    Parent and child keys are unioned and aggregated, first by exact ID and then by lowercased ID.
    This avoids join skew: an ID that accounts for a third of a table is just one large count.
    """
    key_dfs = [
        parent_ids.toDF("id"),
        *(df.toDF("id").withColumn("link", lit(fk)) for fk, df in foreign_keys.items()),
    ]
    fk_indices = range(len(foreign_keys))
    exact_id_counts = (
        union_by_name(key_dfs)
        .groupBy("id")
        .agg(
            bool_or(isnull("link")).alias("known"),
            *[
                count_if(col("link") == fk).alias(f"rows_{i}")
                for i, fk in enumerate(foreign_keys)
            ],
        )
    )
    has_parent = col("known")
    has_id = isnotnull("id")
    lowercase_id_counts = exact_id_counts.groupBy(lower("id").alias("id")).agg(
        bool_or(has_parent).alias("known"),
        *[total(f"rows_{i}").alias(f"rows_{i}") for i in fk_indices],
        *[total(f"rows_{i}", has_parent).alias(f"exact_{i}") for i in fk_indices],
    )

    def build_metrics(
        fk: str, row_count: Column, exact_count: Column
    ) -> dict[str, Column | str]:
        return {
            "link": fk,
            "row_count": total(row_count),
            "null_rows": total(row_count, ~has_id),
            "exact_rows": total(exact_count, has_id),
            "case_only_rows": total(row_count - exact_count, has_id & has_parent),
            "orphan_rows": total(row_count, has_id & ~has_parent),
            "orphan_ids": count_if(has_id & ~has_parent & (row_count > 0)),
        }

    return lowercase_id_counts.select(
        inline_records(
            build_metrics(fk, col(f"rows_{i}"), col(f"exact_{i}"))
            for i, fk in enumerate(foreign_keys)
        )
    )


def check_source_referential_integrity(sources: Sources) -> DataFrame:
    """Check the seven source foreign keys that reference patients and encounters."""

    def select_foreign_keys(*foreign_keys: str) -> dict[str, DataFrame]:
        return {
            fk: getattr(sources, fk.split(".")[0]).select(fk.split(".")[1])
            for fk in foreign_keys
        }

    patient_fks = select_foreign_keys(
        "patient_gender.id",
        "symptoms.patient",
        "medications.patient",
        "conditions.patient",
        "encounters.patient",
    )
    encounter_fks = select_foreign_keys("medications.encounter", "conditions.encounter")
    return union_by_name(
        [
            check_referential_integrity(
                sources.patients.select("patient_id"), patient_fks
            ),
            check_referential_integrity(sources.encounters.select("id"), encounter_fks),
        ]
    )


def profile_integer_casts(fields: Mapping[str, DataFrame]) -> DataFrame:
    """Count the outcomes of casting each single-column string or double DataFrame to int."""

    def count_cast_outcomes(field: str, df: DataFrame) -> DataFrame:
        value = col("value")
        if df.dtypes[0][1] == "string":
            is_number = value.rlike(DECIMAL_PATTERN)
            int_value = text_to_int(value)
            has_fraction = regexp_extract(value, DECIMAL_PATTERN, 2).rlike("[1-9]")
        else:
            is_number = finite_or_null(value).isNotNull()
            int_value = double_to_int(value)
            has_fraction = value != int_value
        outcome = (
            when(value.isNull(), "missing")
            .when(~is_number, "not_a_number")
            .when(int_value.isNull(), "overflow")
            .when(has_fraction, "truncated")
            .otherwise("exact")
        )
        return (
            count_rows_by_key(df.toDF("value"))
            .groupBy(lit(field).alias("field"), outcome.alias("outcome"))
            .agg(F.sum("copies").alias("row_count"), count(value).alias("value_count"))
        )

    return union_by_name(count_cast_outcomes(field, df) for field, df in fields.items())


def build_code_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the most frequent ``description`` per table and ``code``, with the count of rows that differ."""
    codes_df = union_by_name(
        df.dropna(subset="code").select(
            lit(source).alias("source"), col("code").cast("string"), "description"
        )
        for source, df in tables.items()
    )
    preferred_count = F.max(when(isnotnull("description"), col("copies")).otherwise(0))
    return (
        count_rows_by_key(codes_df)
        .groupBy("source", "code")
        .agg(
            most_frequent("description", "copies").alias("preferred_description"),
            count("description").alias("description_count"),
            F.sum("copies").alias("row_count"),
            (F.sum("copies") - preferred_count).alias("deviating_rows"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column to help choose data quality checks."""
    return profile_columns(read_sources(spark, data_dir).by_name())


def source_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count full-row duplicates in each source."""
    return count_duplicate_rows(read_sources(spark, data_dir).by_name())


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity across the sources, including keys that only match case-insensitively."""
    return check_source_referential_integrity(read_sources(spark, data_dir))


def integer_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many county and reason codes are lost or altered by the daily job's integer casts."""
    sources = read_sources(spark, data_dir)
    return profile_integer_casts(
        {
            "patients.fips": sources.patients.select("fips"),
            "medications.reasoncode": sources.medications.select("reasoncode"),
            "encounters.reasoncode": sources.encounters.select("reasoncode"),
        }
    )


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one description for each condition, medication and encounter code."""
    return build_code_dictionary(
        read_sources(spark, data_dir).by_name("conditions", "medications", "encounters")
    )
