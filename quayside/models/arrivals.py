"""Forecast the daily number of change files for each table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.routing import filter_active_tables, find_routed_objects
from quayside.schemas import VERSION_KEY

# Half-life of the exponential decay used to weight days when estimating a table's level.
_HALF_LIFE_DAYS = 21
# Prior strength: the file count at which per-table and global weekday patterns have equal weight.
_PATTERN_PRIOR_FILES = 20


def count_daily_change_files(
    listing: DataFrame, tables: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count ``actual_files`` per active table and day in the range, filling empty days with 0."""
    day = F.col("s3_modified").cast("date")
    counts = (
        find_routed_objects(listing.where(day.between(start_date, end_date)), tables)
        .where("is_cdc")
        .groupBy("table_id", day.alias("day"))
        .agg(F.count_distinct(*VERSION_KEY).alias("actual_files"))
    )
    date_spine = filter_active_tables(tables).select(
        F.col("id").alias("table_id"),
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day"),
    )
    return date_spine.join(counts, ["table_id", "day"], "left").fillna(0)


def forecast(daily_counts: DataFrame, history_end: date) -> DataFrame:
    """Forecast ``predicted_files`` for days after ``history_end``, using only data up to that date.

    The forecast is a table's recent level times a weekday factor, which shrinks towards the global
    factor for low-volume tables. ``mean_files``, the historical average, is the baseline.
    """
    observed_files = F.col("known")
    age_days = F.datediff(F.lit(history_end), "day")
    days = daily_counts.withColumns(
        {
            "weekday": F.weekday("day"),
            "known": F.when(age_days >= 0, F.col("actual_files")),
        }
    )
    global_mean = days.agg(F.avg(observed_files)).scalar()
    global_seasonality = days.groupBy("weekday").agg(
        F.avg(observed_files).alias("mean")
    )
    global_seasonality = global_seasonality.select(
        "weekday",
        F.coalesce(F.try_divide("mean", global_mean), F.lit(1.0)).alias("common"),
    )

    # Each window partition holds at most one row per day in the date range.
    table_window = Window.partitionBy("table_id")
    weekday_window = Window.partitionBy("table_id", "weekday")
    table_mean = F.coalesce(F.avg(observed_files).over(table_window), F.lit(0.0))
    weekday_factor = (
        F.sum(observed_files).over(weekday_window)
        + _PATTERN_PRIOR_FILES * F.col("common")
    ) / (
        F.count(observed_files).over(weekday_window) * table_mean + _PATTERN_PRIOR_FILES
    )
    weight = F.when(age_days >= 0, F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    level = F.try_divide(
        F.sum(weight * observed_files).over(table_window),
        F.sum(weight * F.col("factor")).over(table_window),
    )
    return (
        days.join(global_seasonality, "weekday")
        .withColumns(
            {"mean_files": table_mean, "factor": F.coalesce(weekday_factor, "common")}
        )
        .withColumn("predicted_files", F.coalesce(level * F.col("factor"), F.lit(0.0)))
        .where(age_days < 0)
        .select(*daily_counts.columns, "predicted_files", "mean_files")
    )
