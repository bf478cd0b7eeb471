"""Forecast monthly demand per medication as an exponentially weighted level times a seasonal index.

All medications are fitted together using window functions and aggregations over their monthly
counts. For codes with few dispensings, the seasonal index is shrunk toward the global index.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    make_date,
    month,
    sequence,
    when,
    year,
)

from caremill.analytics.medications import clean_medications
from caremill.sources.tables import read_table
from caremill.storage import materialize

FIRST_FORECAST_MONTH = date(2024, 7, 1)
# Half-life of the exponential decay that weights past months when estimating the level.
HALF_LIFE_MONTHS = 4
# Number of dispensings at which a code's own seasonal index and the global index get equal weight.
SEASONALITY_PRIOR = 500


def count_monthly_starts(medications: DataFrame) -> DataFrame:
    """Count distinct rows per ``code`` and ``month_no`` (months since January of year 0)."""
    month_no = (year("start") * 12 + month("start") - 1).alias("month_no")
    return (
        clean_medications(medications)
        .groupBy("code", month_no)
        .agg(count("*").alias("starts"))
        .dropna()
    )


def forecast_starts(
    monthly_counts: DataFrame,
    first_month: date = FIRST_FORECAST_MONTH,
    horizon_months: int = 6,
) -> DataFrame:
    """Return forecasts and actuals over ``horizon_months`` for each code seen before ``first_month``."""
    cutoff = first_month.year * 12 + first_month.month - 1
    month_no = col("month_no")
    historical_count = col("seen")
    seasonal_index = col("season")
    month_spine = (
        monthly_counts.where(month_no < cutoff)
        .groupBy("code")
        .agg(
            explode(sequence(F.min(month_no), lit(cutoff + horizon_months - 1))).alias(
                "month_no"
            )
        )
    )
    series = (
        month_spine.join(monthly_counts, ["code", "month_no"], "left")
        .fillna({"starts": 0})
        .withColumns(
            {
                "seen": when(month_no < cutoff, col("starts")),
                "month_of_year": month_no % 12 + 1,
            }
        )
    )
    code_window = Window.partitionBy("code")
    weight = when(
        historical_count.isNotNull(), F.pow(0.5, (cutoff - month_no) / HALF_LIFE_MONTHS)
    )
    level = F.sum(weight * historical_count).over(code_window) / F.sum(
        weight * seasonal_index
    ).over(code_window)
    return (
        _with_seasonal_index(series)
        .withColumn("forecast", level * seasonal_index)
        .where(month_no >= cutoff)
        .select(
            "code",
            make_date(floor(month_no / 12).cast("int"), "month_of_year", lit(1)).alias(
                "month"
            ),
            col("starts").alias("actual_count"),
            "forecast",
        )
    )


def _with_seasonal_index(series: DataFrame) -> DataFrame:
    """Add ``season``, each calendar month's ratio to the centred 12-month moving average. Always positive."""
    time_window = Window.partitionBy("code").orderBy("month_no")
    has_full_year = count("seen").over(time_window.rowsBetween(-6, 6)) == 13
    moving_avg = (
        avg("seen").over(time_window.rowsBetween(-6, 5))
        + avg("seen").over(time_window.rowsBetween(-5, 6))
    ) / 2
    with_trend = series.withColumns(
        {
            "observed": when(has_full_year, col("seen")).otherwise(0),
            "usual": when(has_full_year, moving_avg).otherwise(0),
        }
    )
    global_index = with_trend.groupBy("month_of_year").agg(
        ((F.sum("observed") + 1) / (F.sum("usual") + 1)).alias("common")
    )
    season_window = Window.partitionBy("code", "month_of_year")
    seasonal_index = (
        F.sum("observed").over(season_window) + SEASONALITY_PRIOR * col("common")
    ) / (F.sum("usual").over(season_window) + SEASONALITY_PRIOR)
    return with_trend.join(global_index, "month_of_year").withColumn(
        "season", seasonal_index
    )


def medication_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each medication's starts from July to December 2024."""
    return forecast_starts(
        materialize(count_monthly_starts(read_table(spark, data_dir, "medications")))
    )
